import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfrank.llm.inputs import read_corpus
from shelfrank.llm.isolation_forest import IsolationForest
from shelfrank.llm.quality import fit_model, with_statistics
from shelfrank.scratch import materialize
from shelfrank.session import create_small_dataframe
from tests.llm.made_up_texts import (
    make_documents,
    has_extras,
    sorted_rows,
    edge_case_rows,
    random_text,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id BIGINT, quality INT")


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(6)
    fragments = ["a b c d e ", "a ", "\n", "\n \n", "x\r\n", "<#é> ", "x\n"]
    rows = [
        (
            doc_id,
            "".join(rng.choices(fragments, k=doc_id % 12)) + random_text(rng, doc_id),
        )
        for doc_id in range(80)
    ]
    rows += edge_case_rows()
    stats_df = materialize(
        with_statistics(
            make_documents(spark, rows).withColumn("kept", F.lit("replaced"))
        )
    )
    actual = (
        fit_model(stats_df, make_labels(spark, [(None, 1), (70, None)]))
        .judge(stats_df)
        .collect()
    )
    expected = (brute_force(*row) for row in rows)
    assert sorted_rows(
        [row[name] for name in COUNT_COLUMNS] for row in actual
    ) == sorted_rows(expected)
    assert all(has_extras(row) and row.kept != row.base_failed for row in actual)


def test_rejects_low_quality_and_keeps_clean_text_on_holdout_set(
    spark, large_sample_dir
):
    stats_df = materialize(
        with_statistics(read_corpus(spark, large_sample_dir, "documents")).drop("text")
    )
    labels_df = read_corpus(spark, large_sample_dir, "labels")
    is_held_out = F.xxhash64("doc_id") > 0
    predictions_df = (
        fit_model(stats_df, labels_df.filter(~is_held_out))
        .judge(stats_df)
        .filter(~F.col("base_failed"))
    )
    keep_rates_df = (
        predictions_df.join(labels_df.filter(is_held_out), "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1, keep_rates


def test_threshold_is_infinite_without_low_quality_labels(spark):
    rng = random.Random(7)
    stats_df = with_statistics(
        make_documents(spark, [(doc_id, random_text(rng, 40)) for doc_id in range(20)])
    )
    assert (
        fit_model(
            stats_df, make_labels(spark, [(doc_id, 1) for doc_id in range(20)] * 2)
        ).threshold
        == math.inf
    )


def test_empty_input_returns_no_rows(spark):
    stats_df = with_statistics(make_documents(spark, []))
    assert fit_model(stats_df, make_labels(spark, [])).judge(stats_df).collect() == []


def test_anomaly_score_increases_with_distance_from_mean():
    forest = IsolationForest.fit(np.random.default_rng(0).normal(size=(2_000, 3)))
    scores = forest.scores(
        np.array([[distance, 0.0, 0.0] for distance in (0, 2, 4, 50)])
    )
    assert scores[0] < 0.45 and scores[-1] > 0.7 and (np.diff(scores) > 0).all()


def test_identical_rows_get_neutral_anomaly_score():
    assert IsolationForest.fit(np.ones((50, 2))).scores(np.ones((1, 2))).round(
        9
    ).tolist() == [0.5]
