"""Co-occurrence is counted locally after co-locating each product's baskets, which avoids shuffling pairs."""

from datetime import UTC, datetime

import numpy as np
import pytest

from shelfrank import limits
from shelfrank.functions.numbers import rounded
from shelfrank.queries import comparing
from tests import made_up_shop
from tests.shuffles import measure_shuffle_bytes

USERS, BASKET, PRODUCTS = 20, 500, 4_000
PAIRS = USERS * BASKET**2


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write synthetic tables with few users and large baskets, so that pairs far outnumber ratings."""
    rng = np.random.default_rng(0)
    baskets = [
        rng.choice(PRODUCTS, BASKET, replace=False).tolist() for _ in range(USERS)
    ]
    ratings = [
        (user, product, 5.0, 0)
        for user, basket in enumerate(baskets)
        for product in basket
    ]
    feed = [
        (event, 0, event, 5.0, 0, datetime(2025, 1, 1, tzinfo=UTC))
        for event in range(6)
    ]
    tables = {"ratings": [*ratings, (1, 1, 9.0, 0)], "rating_feed": feed}
    return made_up_shop.write_tables(tmp_path_factory.mktemp("wide"), tables)


@pytest.fixture(scope="module")
def small_blocks(spark):
    """Create a session that splits popular products across multiple blocks."""
    session = spark.newSession()
    session.conf.set(limits.BASKET_BLOCK_PAIRS.setting, 1_000)
    return session


@pytest.mark.parametrize(
    "query",
    [
        comparing.hybrid_neighbours,
        comparing.neighbour_coverage,
    ],
)
def test_pairs_are_not_shuffled(spark, wide_dir, query):
    assert (
        measure_shuffle_bytes(spark, lambda session: query(session, wide_dir))
        < 2 * PAIRS
    )


@pytest.fixture(scope="module")
def sparse_ids_dir(tmp_path_factory):
    """Write large synthetic baskets whose product IDs span the full 64-bit range."""
    rng = np.random.default_rng(0)
    ids = rng.integers(-(2**63), 2**63, PRODUCTS)
    baskets = [rng.choice(ids, BASKET, replace=False).tolist() for _ in range(USERS)]
    ratings = [
        (user, product, 5.0, 0)
        for user, basket in enumerate(baskets)
        for product in basket
    ]
    return made_up_shop.write_tables(
        tmp_path_factory.mktemp("sparse"), {"ratings": ratings}
    )


@pytest.mark.parametrize(
    "query",
    [
        comparing.hybrid_neighbours,
        comparing.neighbour_coverage,
    ],
)
def test_replicated_baskets_omit_ids_and_totals(spark, sparse_ids_dir, query):
    num_blocks = limits.round_up_to_cores(spark.range(0), 64)
    settings = {limits.BASKET_BLOCK_PAIRS: PAIRS // num_blocks + 1}
    assert (
        measure_shuffle_bytes(
            spark, lambda session: query(session, sparse_ids_dir), settings
        )
        < 8 * num_blocks * USERS * BASKET
    )


@pytest.mark.parametrize(
    "query",
    [
        comparing.neighbour_coverage,
    ],
)
def test_basket_is_shuffled_once_per_task(spark, sparse_ids_dir, query):
    def get_shuffle_bytes(blocks_per_core):
        settings = {
            limits.BASKET_BLOCK_PAIRS: PAIRS
            // (blocks_per_core * limits.get_core_count(spark.range(0)))
            + 1
        }
        return measure_shuffle_bytes(
            spark, lambda session: query(session, sparse_ids_dir), settings
        )

    num_replicated_entries = USERS * BASKET * limits.get_core_count(spark.range(0))
    assert get_shuffle_bytes(6) - get_shuffle_bytes(1) < 2 * num_replicated_entries
