"""Co-occurrence counts for products rated by the same users.

Ratings are first aggregated to one row per user and product. Counts over a full log use ``baskets``.
For small sets of users, pairs are generated in tiles to spread very active users across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.functions.dates import is_valid_timestamp
from shelfrank.operators.baskets import Needed, shared_sums
from shelfrank.operators.skew import GroupSizes, salted_join, build_group_tiles
from shelfrank.scratch import materialize

_PAIR_DIRECTIONS = (("product1", "product2"), ("product2", "product1"))


def similarity(co_count: Column | str, n1: str, n2: str) -> Column:
    """Return the co-occurrence count divided by the geometric mean of the two products' totals."""
    return F.try_divide(co_count, F.sqrt(F.col(n1).cast("double") * F.col(n2)))


def user_product_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per user and product, returning ``(user_id, product_id, n)`` rows."""
    return ratings.groupBy("user_id", "product_id").agg(F.count("*").alias("n"))


def basket_sizes(entries: DataFrame) -> GroupSizes:
    """Count the products per user in ``entries``."""
    return GroupSizes.of(entries, entries, ["user_id"])


def with_product_total(entries: DataFrame, total: Column) -> DataFrame:
    """Compute the aggregate ``total`` per product and join it to each row."""
    return salted_join(
        entries, entries.groupBy("product_id").agg(total.alias("total")), ["product_id"]
    )


def normalize_weights(entries: DataFrame, value_col: str, total: Column) -> DataFrame:
    """Return ``(user_id, product_id, weight)``, dividing ``value_col`` by the square root of the product's total."""
    weight = F.col(value_col) / F.sqrt("total")
    return with_product_total(entries, total).select(
        "user_id", "product_id", weight.alias("weight")
    )


def join_co_rated(entries: DataFrame) -> DataFrame:
    """Self-join ``entries`` on user, aliased as ``a`` and ``b``, keeping pairs with ``product1 < product2``."""
    left_id = F.col("a.product_id")
    right_id = F.col("b.product_id")
    tiles = build_group_tiles(
        entries, entries, ["user_id"], ["product_id"], limits.PAIR_TILE_ROWS.of(entries)
    )
    pairs = tiles.join(left_id < right_id)
    return pairs.withColumns({"product1": left_id, "product2": right_id})


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each unordered pair into two rows with ``product_id`` and ``rid``, one per direction."""
    directions = (
        F.struct(F.col(a).alias("product_id"), F.col(b).alias("rid"))
        for a, b in _PAIR_DIRECTIONS
    )
    return pairs.select(
        F.inline(F.array(*directions)), *pairs.drop("product1", "product2").columns
    )


def _co_count() -> Column:
    return F.sum(F.col("a.n") * F.col("b.n")).alias("co_count")


def pair_counts(counts: DataFrame) -> DataFrame:
    """Compute ``co_count`` for each unordered product pair from the output of ``user_product_counts``."""
    return join_co_rated(counts).groupBy("product1", "product2").agg(_co_count())


def ordered_pair_counts(counts: DataFrame, excluded_users: list[int]) -> DataFrame:
    """Return the symmetrized ``pair_counts`` without ``excluded_users``, sorted by product within partitions."""
    sums = shared_sums(counts, "n", F.lit(1), Needed(), excluded_users)
    return sums.select("product_id", "rid", F.col("shared").alias("co_count"))


def build_cooccurrence_matrix(ratings: DataFrame) -> DataFrame:
    """Build the full symmetric co-occurrence matrix, including the diagonal, with totals and similarity."""
    sums = shared_sums(
        materialize(user_product_counts(ratings)),
        "n",
        F.sum("n"),
        Needed(diagonal=True),
    )
    matrix = sums.toDF("product1", "product2", "co_count", "n1", "n2")
    return matrix.withColumn("r", similarity("co_count", "n1", "n2"))


def _union_new_and_old(new: DataFrame, old: DataFrame) -> DataFrame:
    return new.withColumn("is_old", F.lit(False)).unionByName(
        old.withColumn("is_old", F.lit(True))
    )


def _incremental_pairs(
    new: DataFrame,
    combined: DataFrame,
    keys: list[str],
    member_keys: list[str],
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Pair rows of different products within each group, once per pair, where at least one row is new."""
    left_id = F.col("a.product_id")
    right_id = F.col("b.product_id")
    tiles = build_group_tiles(
        new, combined, keys, member_keys, limits.PAIR_TILE_ROWS.of(new), sizes
    )
    pairs = tiles.join(
        (left_id < right_id) | ((left_id > right_id) & F.col("b.is_old"))
    )
    return pairs.withColumns(
        {
            "product1": F.least(left_id, right_id),
            "product2": F.greatest(left_id, right_id),
        }
    )


def pair_count_deltas(
    new: DataFrame, old: DataFrame, sizes: GroupSizes | None = None
) -> DataFrame:
    """Compute the increase in ``pair_counts`` from adding ``new`` counts to the same users' ``old`` counts."""
    pairs = _incremental_pairs(
        new, _union_new_and_old(new, old), ["user_id"], ["product_id"], sizes
    )
    return pairs.groupBy("product1", "product2").agg(_co_count())


def bucket_events_by_time(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Count events per user, product and second, adding ``slot``, a time bucket of ``gap_seconds``."""
    slot = F.floor(F.col("rated_at") / gap_seconds).alias("slot")
    valid_events = events.filter(is_valid_timestamp("rated_at"))
    return valid_events.groupBy("user_id", slot, "product_id", "rated_at").agg(
        F.count("*").alias("n")
    )


def expand_to_adjacent_slots(bucketed_events: DataFrame) -> DataFrame:
    """Replicate each row to its own slot and the two adjacent slots, the only ones that can contain a match."""
    return bucketed_events.withColumn(
        "slot", F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    )


def windowed_pair_count_deltas(
    new: DataFrame, old: DataFrame, gap_seconds: int
) -> DataFrame:
    """Count, per product pair, the same-user co-occurrences within ``gap_seconds`` added by ``new`` bucketed events."""
    timestamps = F.col("a.rated_at"), F.col("b.rated_at")
    combined = _union_new_and_old(new, old)
    pairs = _incremental_pairs(
        expand_to_adjacent_slots(new),
        combined,
        ["user_id", "slot"],
        ["product_id", "rated_at"],
    )
    return (
        pairs.filter(F.abs(timestamps[0] - timestamps[1]) <= gap_seconds)
        .groupBy("product1", "product2")
        .agg(_co_count(), F.max(F.greatest(*timestamps)).alias("last_rated_at"))
    )
