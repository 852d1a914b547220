"""Evaluating personalized recommendations avoids unnecessary full scans of the rating log."""

from datetime import UTC, datetime

import numpy as np
import pytest
from shelfrank.queries import comparing
from tests import made_up_shop

USERS, BASKET, PRODUCTS = 1_000, 50, 1_400


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """Write a synthetic rating log where only one user has a positive rating in the subsequent feed."""
    rng = np.random.default_rng(0)
    baskets = [
        rng.choice(PRODUCTS - 1, BASKET, replace=False).tolist() for _ in range(USERS)
    ]
    vectors = rng.normal(size=(PRODUCTS, 50)).tolist()
    tables = {
        "ratings": [
            (user, product, 5.0, 0)
            for user, basket in enumerate(baskets)
            for product in basket
        ],
        "rating_feed": [(0, 0, PRODUCTS - 1, 5.0, 0, datetime(2025, 1, 1, tzinfo=UTC))],
        "products": [(product, None, None, None, None) for product in range(PRODUCTS)],
        "user_vectors": [(0, vectors[-1])],
        "product_vectors": list(enumerate(vectors)),
    }
    return made_up_shop.write_tables(tmp_path_factory.mktemp("log"), tables)


def test_candidate_search_reads_only_ratings_of_evaluated_users(
    spark, log_dir, monkeypatch
):
    original_users_within_reach = comparing.personal.users_within_reach
    rating_counts = []

    def spy_users_within_reach(model, products, targets, rated):
        rating_counts.append(rated.count())
        return original_users_within_reach(model, products, targets, rated)

    monkeypatch.setattr(
        comparing.personal, "users_within_reach", spy_users_within_reach
    )
    metrics_df = comparing.ranking_quality(spark, log_dir).filter("method = 'factors'")
    assert [row.hit_rate for row in metrics_df.collect()] == [1.0] * 3
    assert rating_counts == [BASKET]
