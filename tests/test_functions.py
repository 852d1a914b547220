import math

import pytest
from pyspark.sql import functions as F

from shelfrank.functions import dates, numbers, text, vectors
from shelfrank.session import create_small_dataframe


def evaluate(spark, expression, data_type, values):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, expression, data_type, cases):
    assert evaluate(spark, expression, data_type, list(cases)) == list(cases.values())


def test_year_month_uses_utc_in_any_time_zone(either):
    cases = {
        0: 197001,
        1706745599: 202401,
        1706745600: 202402,
        dates.LAST_SECOND: 999912,
    }
    invalid_cases = dict.fromkeys(
        [None, -1, dates.LAST_SECOND + 1, 2**63 - 1, -(2**63)], 0
    )
    assert_maps(either, dates.year_month("x"), "BIGINT", cases | invalid_cases)


def test_next_month_handles_year_rollover(spark):
    assert_maps(spark, dates.next_month("x"), "INT", {202311: 202312, 202312: 202401})


def test_tokenization_drops_only_trailing_empty_tokens(spark):
    cases = {
        "|A b||a|": ["", "a", "b", "", "a"],
        "a\tb\nc\vd\fe\rf": list("abcdef"),
        "no\u00a0break\u3000here": ["no\u00a0break\u3000here"],
        "İ|ΟΔΟΣ|ЧАЙ": ["i̇", "οδος", "чай"],
        "| |": [],
        "": [],
        None: [],
    }
    assert_maps(spark, text.tag_words("x"), "STRING", cases)


def test_murmur_hash_buckets_are_stable(spark):
    cases = {
        "mouse": 0,
        "kettle": 163,
        "good": 44,
        "小说": 11,
        "书": 127,
        "wireless": 172,
        "travel": 172,
    }
    assert_maps(spark, text.hash_bucket("x", 189), "STRING", cases)


def test_trim_preserves_unicode_spaces(spark):
    assert_maps(
        spark,
        text.trim_text(F.col("x")),
        "STRING",
        {"\x00\t a b \r": "a b", "\u00a0a ": "\u00a0a"},
    )


def test_rounds_half_away_from_zero_and_preserves_large_values(spark):
    cases = {
        1 / 1024: 0.000976563,
        -1 / 1024: -0.000976563,
        0.1 + 0.2: 0.3,
        4e-10: 0.0,
        1e300: 1e300,
        None: None,
    }
    assert_maps(spark, numbers.rounded("x"), "DOUBLE", cases)


def test_valid_vector_requires_expected_dimension_and_finite_values(spark):
    invalid_vectors = [
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    results = evaluate(
        spark,
        vectors.is_valid_vector("x", 2),
        "ARRAY<DOUBLE>",
        [[0.0, -1e308], *invalid_vectors],
    )
    assert [bool(result) for result in results] == [True] + [False] * len(
        invalid_vectors
    )


def test_cosine_with_zero_vector_is_zero(spark):
    cosines = evaluate(
        spark,
        vectors.cosine("x", F.lit([3.0, 4.0])),
        "ARRAY<DOUBLE>",
        [[2.0, 0.0], [0.0, 0.0]],
    )
    assert cosines == pytest.approx([0.6, 0.0])
