"""Ranking, top-k selection, and conversion between flat and nested recommendation lists.

*Entries* are flat rows ``(owner, rank, rid, r)``. *Lists* are rows ``(owner, recs)`` whose array
holds ``(rid, r)`` in rank order.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank import limits, schemas
from shelfrank.functions.numbers import rounded
from shelfrank.operators.skew import find_hot_keys, is_hot_key
from shelfrank.scratch import materialize

# Default list lengths: neighbours per product and recommendations per user.
NEIGHBOUR_TOP_K = 5
USER_TOP_K = 20

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_PARTITION_ID_SHIFT = 33


def ranking_order() -> list[Column]:
    """Return the sort order used by all lists: rounded score descending, then id ascending."""
    return [rounded("r").desc(), F.col("rid")]


def best_of(recs: Column, k: int) -> Column:
    """Return the top ``k`` elements of an unsorted ``(rid, r)`` array, in ``ranking_order``."""
    keyed = F.transform(
        recs,
        lambda entry: F.struct(
            (-rounded(entry.r)).alias("weakness"), entry.alias("entry")
        ),
    )
    return F.slice(F.sort_array(keyed), 1, k)["entry"]


def top_k(
    df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column] | None = None
) -> DataFrame:
    """Return the top ``k`` rows per key, with their ``rank``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so a skewed key shuffles at
    most ``k`` rows from each task.
    """
    window = Window.partitionBy(*keys).orderBy(*(order or ranking_order()))
    return df.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], output_col: str = "rank"
) -> DataFrame:
    """Number all rows from 1 using a distributed sort, adding each partition's offset to its local row indices."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _PARTITION_ID_SHIFT).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    cumulative_sizes = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offsets = F.from_json(F.lit(str(list(cumulative_sizes))), "ARRAY<BIGINT>")
    local_index = F.col("_place").bitwiseAND(2**_PARTITION_ID_SHIFT - 1)
    return sorted_df.withColumn(
        output_col, F.get(offsets, partition_id) + local_index + 1
    ).drop("_place")


def rank_all(scored: DataFrame, owner_col: str) -> DataFrame:
    """Rank all rows per owner, using a distributed sort for hot keys too large for one task."""
    rank = F.row_number().over(Window.partitionBy(owner_col).orderBy(*ranking_order()))
    hot_keys = find_hot_keys(scored, [owner_col])
    if not hot_keys:
        return scored.withColumn("rank", rank)
    numbered = with_global_row_number(
        scored.filter(is_hot_key([owner_col], hot_keys)),
        [F.col(owner_col), *ranking_order()],
    )
    starts = numbered.groupBy(owner_col).agg(F.min("rank").alias("_start"))
    hot_rows = numbered.join(F.broadcast(starts), owner_col)
    hot_rows = hot_rows.withColumn(
        "rank", (F.col("rank") - F.col("_start") + 1).cast("int")
    ).drop("_start")
    return (
        scored.filter(~is_hot_key([owner_col], hot_keys))
        .withColumn("rank", rank)
        .unionByName(hot_rows)
    )


def _collect_ranked_recs() -> Column:
    ordered = F.sort_array(F.collect_list(F.struct("rank", "rid", "r")))
    return F.transform(ordered, lambda entry: entry.dropFields("rank")).alias("recs")


def collect_lists(entries: DataFrame, owner_col: str) -> DataFrame:
    """Collect ``top_k`` entries into one list per owner."""
    return entries.groupBy(owner_col).agg(_collect_ranked_recs())


def collect_paged_lists(entries: DataFrame, owner_col: str) -> DataFrame:
    """Collect entries of unbounded lists into ``(owner, first_rank, recs)`` pages of bounded size."""
    first_rank = F.col("rank") - (F.col("rank") - 1) % limits.LIST_PAGE_ENTRIES.of(
        entries
    )
    return entries.groupBy(owner_col, first_rank.alias("first_rank")).agg(
        _collect_ranked_recs()
    )


def with_reversed_pairs(pairs: DataFrame) -> DataFrame:
    """Return each ``(id, id, score)`` row together with a copy that has the ids swapped."""
    first, second, score = pairs.columns
    directions = F.struct(first, second), F.struct(
        F.col(second).alias(first), F.col(first).alias(second)
    )
    return pairs.select(F.inline(F.array(*directions)), score)


def build_paged_lists(scored: DataFrame) -> DataFrame:
    """Rank all ``(owner, rid, r)`` rows and paginate them with ``collect_paged_lists``."""
    owner_col = scored.columns[0]
    return collect_paged_lists(rank_all(materialize(scored), owner_col), owner_col)


def with_empty_lists(lists: DataFrame, owners: DataFrame) -> DataFrame:
    """Return one list for each of the distinct ``owners``, defaulting to empty if missing from ``lists``."""
    recs = F.coalesce("recs", F.array().cast(schemas.RECS))
    return owners.join(lists, owners.columns, "left").withColumn("recs", recs)


def flatten(lists: DataFrame, owner_col: str, keep_empty: bool = False) -> DataFrame:
    """Explode paged or unpaged lists into entries. With ``keep_empty``, an empty list yields one row of rank 0."""
    first_rank = F.col("first_rank") if "first_rank" in lists.columns else F.lit(1)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = lists.select("*", explode("recs").alias("position", "entry"))
    rank = F.coalesce(first_rank + F.col("position"), F.lit(0))
    return exploded.select(owner_col, rank.alias("rank"), "entry.rid", "entry.r")
