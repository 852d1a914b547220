"""Filter, split and aggregate ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.dates import is_valid_timestamp, year_month
from shelfrank.functions.numbers import is_finite, uniform_hash
from shelfrank.operators.ranking import top_k
from shelfrank.operators.skew import replicate_rows

# Minimum score at which a user is considered to like a product.
MIN_LIKED_SCORE = 4.0

RECENT_PRODUCTS = 20

SEED = 42
TEST_FRACTION = 0.2


def filter_finite_scores(ratings: DataFrame) -> DataFrame:
    """Keep the rows with a finite score."""
    return ratings.filter(is_finite("score"))


def triples(ratings: DataFrame) -> DataFrame:
    """Select ``(user_id, product_id, score)``, dropping the timestamp."""
    return ratings.select("user_id", "product_id", "score")


def with_months(ratings: DataFrame) -> DataFrame:
    """Return one ``(product_id, score, yearmonth)`` row per rating."""
    return ratings.select(
        "product_id", "score", year_month("rated_at").alias("yearmonth")
    )


def get_user_ids(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values."""
    return ratings.select("user_id").distinct()


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, product_id)`` pairs."""
    return ratings.select("user_id", "product_id").distinct()


def get_liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the user-product pairs with at least one score of ``MIN_LIKED_SCORE`` or higher."""
    return get_rated_pairs(
        filter_finite_scores(ratings).filter(F.col("score") >= MIN_LIKED_SCORE)
    )


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Drop redelivered events. Rows with the same ``event_id`` are identical, so ``distinct`` is sufficient."""
    return feed.distinct()


def aggregate_pair_scores(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the count ``n``, ``mean`` and ``variance`` of the finite scores per user and product.

    These statistics are enough to recover squared errors, so repeated ratings are not needed downstream.
    """
    return (
        filter_finite_scores(ratings)
        .groupBy("user_id", "product_id", *extra_keys)
        .agg(
            F.count("*").alias("n"),
            F.avg("score").alias("mean"),
            F.var_pop("score").alias("variance"),
        )
    )


def mean_score(pairs: DataFrame) -> float:
    """Return the global mean score from the output of ``aggregate_pair_scores``, or 0 if it is empty."""
    return pairs.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).first()[0] or 0.0


def split(
    ratings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each row a ``subset`` of 'train' or 'test', independent of partitioning and row order.

    The assignment hashes each row with its index among its duplicates. Duplicates are therefore
    assigned independently, and a heavily duplicated row cannot skew the split ratio.
    """
    columns = ratings.columns
    numbered = replicate_rows(
        ratings.groupBy(*columns).agg(F.count("*").alias("_copies")), "_copies", "_copy"
    )
    is_test = uniform_hash(seed, *columns, "_copy") < test_fraction
    return numbered.select(
        *columns, F.when(is_test, "test").otherwise("train").alias("subset")
    )


def current_scores(ratings: DataFrame) -> DataFrame:
    """Return the latest score per user and product, from rows whose ``origin`` is 'log' or 'feed'.

    Timestamp ties are broken in favour of the feed, then the higher score.
    """
    order = [
        F.desc_nulls_last("rated_at"),
        F.desc(F.col("origin") == "feed"),
        F.desc("score"),
    ]
    latest = top_k(filter_finite_scores(ratings), ["user_id", "product_id"], 1, order)
    return latest.select("user_id", "product_id", "score", "rated_at", "origin")


def recent_products(events: DataFrame, k: int = RECENT_PRODUCTS) -> DataFrame:
    """Return the latest event for each of a user's ``k`` most recently rated products, with ``rank``.

    An evicted event can never re-enter the top ``k``, so the result can be merged incrementally with later events.
    """
    order = [F.desc("rated_at"), F.desc("event_id")]
    valid_events = filter_finite_scores(events).filter(is_valid_timestamp("rated_at"))
    valid_events = valid_events.select(
        "user_id", "product_id", "score", "rated_at", "event_id"
    )
    return top_k(
        top_k(valid_events, ["user_id", "product_id"], 1, order), ["user_id"], k, order
    )
