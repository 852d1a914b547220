"""Joins that keep partitions balanced when keys are skewed.

Use ``salted_join`` for per-row lookups and ``build_group_tiles`` for pairwise operations within groups.
Neither drops rows, and both fall back to a plain shuffle when there are no hot keys.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank import files, limits
from shelfrank.scratch import materialize

# Maximum number of salted keys per shuffle task. Any further key is smaller than a fifth of an average task.
HOT_KEYS_PER_TASK = 5

# Lower bound on the task count used to cap salted keys, for shuffles with few partitions.
MIN_TASKS = 200

# Hot keys are detected by sampling. This is the expected sample count for a key exactly at the limit.
SAMPLED_ROWS_AT_LIMIT = 200

# Assumed on-disk row size, used to rule out hot keys in small inputs.
BYTES_PER_ROW = 5

# Target maximum number of full tiles and rows per task, so that its pairwise
# aggregates fit in memory.
TILES_PER_TASK = 4
ROWS_PER_TASK = 2_000_000

# Query plan operators that can turn one row into many.
_ROW_EXPANDING_OPERATORS = re.compile(
    r"Generate|Expand|Union|InArrow|Join (?!LeftSemi|LeftAnti)"
)


def _is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is too small to have a hot key, based on its input file sizes and query plan."""
    has_small_input = files.is_input_size_within(
        df, limits.HOT_KEY_ROWS.of(df) * BYTES_PER_ROW
    )
    return has_small_input and not _ROW_EXPANDING_OPERATORS.search(
        df._jdf.queryExecution().analyzed().toString()
    )


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for the table is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of keys with too many rows for one task, largest first, subject to ``HOT_KEYS_PER_TASK``."""
    if _is_small(df):
        return []
    row_limit = limits.HOT_KEY_ROWS.of(df)
    fraction = min(SAMPLED_ROWS_AT_LIMIT / row_limit, 1.0)
    key_counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = key_counts.filter(F.col("count") > row_limit * fraction).orderBy(
        F.desc("count")
    )
    n_tasks = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MIN_TASKS
    )
    return [
        row.key
        for row in hot_keys.take(HOT_KEYS_PER_TASK * min(n_tasks, limits.MAX_TASKS))
    ]


def is_hot_key(keys: Sequence[str], hot: list[int]) -> Column:
    """Return a predicate for rows whose key hash is in ``hot``, as returned by ``find_hot_keys``."""
    # Build a SQL string because ``isin`` would make one JVM call per value.
    return F.expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key}L' for key in hot)})"
        if hot
        else "false"
    )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Return ``df.join(other, keys, how)`` with hot keys salted. Supports inner and left join types.

    The salt is derived from the row's source partition ID. It separates even identical rows and, unlike
    a random salt, is stable across task retries. Detecting hot keys evaluates ``df``; pass ``hot``
    to reuse earlier results, or to supply them from a cheaper DataFrame with the same keys.
    """
    keys = list(keys)
    if hot is None and not _will_be_broadcast(other):
        hot = find_hot_keys(df, keys)
    if not hot:
        return df.join(other, keys, how)
    n_salts = limits.get_task_count(df)
    other = other.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    row_salt = F.when(
        is_hot_key(keys, hot), F.spark_partition_id() % n_salts
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key(keys, hot), n_salts - 1).otherwise(0))
    )
    joined = df.withColumn("_salt", row_salt).join(
        other.withColumn("_salt", exploded_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the distinct ``keys``. A small key set needs one scan and no shuffle."""
    return salted_join(df, keys, keys.columns, "left_semi").selectExpr(*df.columns)


def salted_lookup_joins(
    df: DataFrame, tables: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Apply ``salted_join`` to each lookup table on its own unique key, evaluating ``df`` only once.

    Small tables need no salt, because Spark broadcasts them.
    """
    shuffle_keys = (
        []
        if _is_small(df)
        else [key for key, table in tables.items() if not _will_be_broadcast(table)]
    )
    if shuffle_keys:
        df = materialize(df)
    joined = df
    for key, table in tables.items():
        joined = salted_join(
            joined,
            table,
            [key],
            how,
            find_hot_keys(df, [key]) if key in shuffle_keys else [],
        )
    return joined


@dataclass(frozen=True)
class GroupSizes:
    """Per-group counts ``(keys, n_left, n_right)``, the maximum on each side, and total row and pair counts."""

    counts: DataFrame
    most_left: int
    most_right: int
    rows: int
    pairs: float

    @classmethod
    def of(cls, left: DataFrame, right: DataFrame, keys: Sequence[str]) -> "GroupSizes":
        if left is right:
            counts = left.groupBy(*keys).agg(
                F.count("*").alias("n_left"), F.count("*").alias("n_right")
            )
        else:
            sides = left.selectExpr(*keys, "1 AS n_left", "0 AS n_right").union(
                right.selectExpr(*keys, "0", "1")
            )
            counts = sides.groupBy(*keys).agg(
                F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")
            )
        agg_exprs = (
            "max(n_left)",
            "max(n_right)",
            "sum(n_left + n_right)",
            "sum(double(n_left) * n_right)",
        )
        return cls(
            counts, *(value or 0 for value in counts.selectExpr(*agg_exprs).first())
        )


@dataclass(frozen=True)
class Tiles:
    """Two DataFrames with a bounded number of rows for each value of ``keys``."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    tasks: int
    right_was_cut: bool = False

    @property
    def right_keys(self) -> list[str]:
        """The keys that identify a tile's right block, regardless of the left block it is paired with."""
        return [key for key in self.keys if key != "_left_strip"]

    def single_and_shared(self) -> tuple["Tiles", "Tiles | None"]:
        """Split into tiles whose left rows appear in no other tile and, if any, tiles with replicated left rows."""
        if not self.right_was_cut:
            return self, None
        conditions = "_right_strips = 1", "_right_strips > 1"
        single, shared = (
            replace(self, left=self.left.filter(c), right=self.right.filter(c))
            for c in conditions
        )
        return single, shared

    def join(self, condition: Column) -> DataFrame:
        """Join the two sides of each tile, aliased as ``a`` and ``b``, and filter by ``condition``."""
        left, right = self._partitioned()
        return (
            left.alias("a")
            .join(right.hint("merge").alias("b"), self.keys)
            .filter(condition)
        )

    def apply(
        self, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the two sides by tile and apply ``function`` to each tile."""
        left, right = self._partitioned()
        return (
            left.groupBy(*self.keys)
            .cogroup(right.groupBy(*self.keys))
            .applyInArrow(function, schema)
        )

    def _partitioned(self) -> list[DataFrame]:
        # Use a fixed partition count, because AQE would coalesce small but compute-heavy tiles into few tasks.
        return [
            side.toDF(*side.columns).repartition(self.tasks, *self.keys)
            for side in (self.left, self.right)
        ]


def _block_count(side: str, block_size: int) -> Column:
    return F.greatest(F.ceil(F.col(f"n_{side}") / block_size), F.lit(1)).alias(
        f"_{side}_strips"
    )


def build_group_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    member_cols: Sequence[str],
    block_size: int,
    group_sizes: GroupSizes | None = None,
) -> Tiles:
    """Split each group into tiles of about ``block_size`` rows per side by hashing ``member_cols``.

    Each row is assigned to one block on its own side and replicated for every block on the other. Every
    left-right pair in a group therefore appears in exactly one tile, which distributes large groups
    across the cluster without dropping any pairs.
    """
    group_sizes = group_sizes or GroupSizes.of(left, right, keys)
    required_tasks = max(
        group_sizes.pairs / (TILES_PER_TASK * block_size**2),
        group_sizes.rows / ROWS_PER_TASK,
    )
    n_tasks = min(limits.round_up_to_cores(left, required_tasks), limits.MAX_TASKS)
    if max(group_sizes.most_left, group_sizes.most_right) <= block_size:
        return Tiles(left, right, list(keys), n_tasks)

    oversized = group_sizes.counts.filter(F.greatest("n_left", "n_right") > block_size)
    block_counts = materialize(
        oversized.select(
            *keys, _block_count("left", block_size), _block_count("right", block_size)
        )
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_block_counts = salted_join(df, block_counts, keys, "left").fillna(
            1, ["_left_strips", "_right_strips"]
        )
        return with_block_counts.select(
            *df.columns,
            "_right_strips",
            F.pmod(F.xxhash64(*member_cols), F.col(f"_{side}_strips")).alias(
                f"_{side}_strip"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_strips") - 1)).alias(
                f"_{other_side}_strip"
            ),
        )

    left = assign_tiles(left, "left", "right")
    right = assign_tiles(right, "right", "left")
    return Tiles(
        left,
        right,
        [*keys, "_left_strip", "_right_strip"],
        n_tasks,
        group_sizes.most_right > block_size,
    )


def replicate_rows(df: DataFrame, count_col: str, position_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 1 in ``position_col``. Large counts are split across tasks."""
    chunk_size = limits.HOT_KEY_ROWS.of(df)
    n_copies = F.col(count_col)
    single_chunk = df.filter(n_copies.between(1, chunk_size)).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    multi_chunk = df.filter(n_copies > chunk_size).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), n_copies, F.lit(chunk_size)))
    )
    chunks = single_chunk.unionByName(
        multi_chunk.repartition(limits.get_task_count(df), *multi_chunk.columns)
    )
    positions = F.sequence(
        "_first", F.least(n_copies, F.col("_first") + (chunk_size - 1))
    )
    return chunks.withColumn(position_col, F.explode(positions)).drop("_first")
