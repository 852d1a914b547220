"""Check queries against hand-computed results on a small synthetic dataset."""

import math

import pytest

from shelfrank.queries import comparing
from tests import made_up_shop


def make_vector(*leading_values):
    return [*leading_values, *[0.0] * (50 - len(leading_values))]


def make_product(product_id, tags=None, name=None, categories=None):
    return product_id, name, categories, None, tags


def make_event(event_id, user_id, product_id, score=5.0, rated_at=0):
    return event_id, user_id, product_id, score, rated_at, made_up_shop.FEED_START


# Users 1 and 2 have rated product 1. User 1 has also rated product 2 and product 9, which is not in the catalog.
# Product 1 is similar to 3 by tags and to 2 by factors. User 2's predictions for products 1 to 4 are 2, 1, 3 and -2.
SHOP_TABLES = {
    "ratings": [(1, 1, 5.0, 0), (1, 2, 5.0, 0), (1, 9, 5.0, 0), (2, 1, 5.0, 0)],
    "products": [
        make_product(1, "tea"),
        make_product(2, "mouse"),
        make_product(3, "tea"),
        make_product(4),
    ],
    "product_vectors": [
        (1, make_vector(2.0)),
        (2, make_vector(1.0)),
        (3, make_vector(0.0, 1.0)),
        (4, make_vector(-2.0)),
    ],
    "user_vectors": [(2, make_vector(1.0, 3.0))],
    "rating_feed": [
        make_event(1, 2, 2),
        make_event(2, 2, 8),
        make_event(3, 2, 1),
        make_event(4, 7, 3),
    ],
}


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, input_tables, expected):
        actual = sorted(
            map(
                tuple,
                query(
                    spark, made_up_shop.write_tables(tmp_path, input_tables)
                ).collect(),
            )
        )
        assert actual == [pytest.approx(row) for row in sorted(expected)]

    return assert_query_result


def test_hybrid_neighbours(expect):
    two_source_score = 2 / 61
    one_source_score = 1 / 61
    entries = [
        (1, 1, 2, two_source_score, 2),
        (1, 2, 3, one_source_score, 1),
        (2, 1, 1, 1 / 61 + 1 / 62, 2),
        (3, 1, 1, one_source_score, 1),
    ]
    expect(comparing.hybrid_neighbours, SHOP_TABLES, entries)


def test_neighbour_coverage(expect):
    rows = [
        ("item_cf", 3, 6, 0.5, 8 / 6, 2, 2),
        ("content", 2, 2, 0.5, 1.0, 0, 0),
        ("factors", 2, 2, 0.5, 1.5, 0, 2),
    ]
    expect(comparing.neighbour_coverage, SHOP_TABLES, rows)


def test_ranking_quality(expect):
    # Only user 2 is evaluated, on products 2 and 8. Product 2 ranks second by factors and first by co-occurrence.
    rank_2_discount = 1 / math.log2(3)
    ndcg_by_method = {
        "factors": rank_2_discount / (1 + rank_2_discount),
        "item_cf": 1 / (1 + rank_2_discount),
    }
    rows = [
        (method, k, 1, 1 / k, 0.5, 1.0, ndcg)
        for method, ndcg in ndcg_by_method.items()
        for k in (5, 10, 20)
    ]
    expect(comparing.ranking_quality, SHOP_TABLES, rows)
