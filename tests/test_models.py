from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelfrank.operators import als, baseline, ratings
from shelfrank.operators.als import AlsSettings
from shelfrank.operators.ranking import flatten
from shelfrank.plans import tables
from shelfrank.sources.inputs import read_input
from tests.brute_force import (
    collect_vectors,
    directions,
    read_rows,
    valid_rating_triples,
)
from tests.comparison import assert_same_rows


def assert_same_vectors(actual, expected, tolerance):
    assert sorted(actual) == sorted(expected)
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        rtol=0,
        atol=tolerance,
    )


def test_als_fit_is_independent_of_hot_key_splitting(spark, strained, odd_dir):
    settings = AlsSettings(reg=0.1, iterations=2)
    unsplit_model, split_model = (
        als.fit_explicit(read_input(session, odd_dir, "ratings"), settings)
        for session in (spark, strained)
    )
    assert_same_vectors(
        collect_vectors(split_model.products),
        collect_vectors(unsplit_model.products),
        1e-5,
    )


def test_rejects_invalid_als_settings():
    with pytest.raises(ValueError, match="positive"):
        AlsSettings(reg=0)


def test_implicit_als_minimizes_loss_over_all_pairs(either, odd_dir):
    settings = AlsSettings(reg=2.0, iterations=1)
    confidence = 3.0
    model = als.fit_implicit(
        read_input(either, odd_dir, "ratings"), settings, confidence
    )
    counts = Counter(
        (row["user_id"], row["product_id"]) for row in read_rows(odd_dir, "ratings")
    )
    user_vectors = collect_vectors(model.users)
    matrix = np.array(list(user_vectors.values()))

    def solve_product_vector(product):
        interaction_counts = np.array([counts[user, product] for user in user_vectors])
        weighted = matrix.T * (1 + confidence * interaction_counts)
        return np.linalg.solve(
            weighted @ matrix + settings.reg * np.eye(50),
            weighted @ (interaction_counts > 0),
        )

    assert_same_vectors(
        collect_vectors(model.products),
        {product: solve_product_vector(product) for _, product in counts},
        1e-5,
    )


def test_biases_match_reference_implementation(either, odd_dir):
    triples = valid_rating_triples(read_rows(odd_dir, "ratings"))
    mean = np.mean([score for *_, score in triples])
    bias = defaultdict(float)
    rows = [
        (("user", user), ("product", product), score)
        for user, product, score in triples
    ]
    for target_side, fixed_side in [(1, 0), (0, 1)] * 10:
        residuals = defaultdict(list)
        for row in rows:
            residuals[row[target_side]].append(row[2] - mean - bias[row[fixed_side]])
        bias.update(
            {key: sum(values) / (len(values) + 10) for key, values in residuals.items()}
        )

    fitted = baseline.fit_biases(read_input(either, odd_dir, "ratings")).collect()
    assert {(row.side, row.id): row.bias for row in fitted} == pytest.approx(
        dict(bias), abs=1e-12
    )
    assert fitted[0].global_mean == pytest.approx(mean) and sum(
        row.n_ratings for row in fitted
    ) == 2 * len(rows)


def test_split_preserves_rows_ignores_partitioning_and_assigns_duplicates_independently(
    spark, strained, odd_dir
):
    def read_ratings_with_duplicates(session):
        duplicates_df = session.range(900).selectExpr(
            "7L", "-99L", "double('nan')", "CAST(NULL AS BIGINT)"
        )
        return read_input(session, odd_dir, "ratings").union(duplicates_df)

    split_df = ratings.split(read_ratings_with_duplicates(spark))
    assert_same_rows(split_df.drop("subset"), read_ratings_with_duplicates(spark))
    assert_same_rows(
        split_df, ratings.split(read_ratings_with_duplicates(strained).repartition(5))
    )
    test_fraction = F.avg((F.col("subset") == "test").cast("double"))
    for _, n, fraction in (
        split_df.groupBy(F.col("product_id") == -99)
        .agg(F.count("*"), test_fraction)
        .collect()
    ):
        assert abs(fraction - 0.2) < 1.5 / n**0.5
    assert not split_df.exceptAll(
        ratings.split(read_ratings_with_duplicates(spark), seed=1)
    ).isEmpty()
