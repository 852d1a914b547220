"""Skew-tolerant alternatives to window functions, for groups that are too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.llm.columns import unique_column_name


def get_partition_count(df: DataFrame) -> int:
    """Return how many ways to split a skewed group: the larger of the shuffle partition count and the core count."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        limits.get_core_count(df),
    )


def hash_segment(df: DataFrame, *columns: Column | str) -> Column:
    """Bucket the hash of ``columns`` into ``get_partition_count`` equal ranges, preserving hash order."""
    high_bits = F.shiftright(F.xxhash64(*columns), 32) + 2**31
    return F.shiftright(high_bits * get_partition_count(df), 32).cast("int")


@dataclass(frozen=True)
class SaltedGroups:
    """Aggregates rows by ``keys`` and joins the results back with a salted join.

    Each row's salt is derived from its ``member`` columns. A group's summary is replicated only to the
    salts that occur in that group, so hot keys are spread across all tasks without a skew detection step.
    """

    rows: DataFrame
    keys: Sequence[str]
    member: Sequence[str]

    def summary(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result can be filtered or extended before calling ``attach``."""
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return (
            self._salted()
            .groupBy(*self.keys)
            .agg(*agg_exprs, F.collect_set("salt").alias("salt"))
        )

    def attach(self, summary_df: DataFrame) -> DataFrame:
        """Inner join ``summary_df`` to the rows, dropping any groups that were filtered out of it."""
        return (
            self._salted()
            .join(
                summary_df.withColumn("salt", F.explode("salt")), [*self.keys, "salt"]
            )
            .drop("salt")
        )

    def _salted(self) -> DataFrame:
        return self.rows.withColumn("salt", hash_segment(self.rows, *self.member))


def aggregate_preceding_segments(
    df: DataFrame,
    group_cols: Sequence[str],
    segment_col: str,
    agg_func: Callable[..., Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """For each group and segment, compute the sum, min or max of ``value`` over preceding segments (null if none).

    Rows are pre-aggregated, so the window only processes one row per segment.
    """
    totals_df = df.groupBy(*group_cols, segment_col).agg(
        agg_func(value).alias(output_col)
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(segment_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals_df.withColumn(output_col, agg_func(output_col).over(preceding_window))


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    segment: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, ordered by ``segment`` and then ``order_by``.

    Each segment of a group is summed in its own window partition. ``df`` is read twice.
    """
    segment_col = unique_column_name(df, "segment")
    offset_col = unique_column_name(df, "carried")
    df = df.withColumn(segment_col, segment)
    segment_window = (
        Window.partitionBy(*group_cols, segment_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = df.join(
        aggregate_preceding_segments(
            df, group_cols, segment_col, F.sum, value, offset_col
        ),
        [*group_cols, segment_col],
    )
    prefix_sum = (
        F.coalesce(offset_col, F.lit(0)) + F.sum(value).over(segment_window) - value
    )
    return joined_df.withColumn(output_col, prefix_sum).drop(segment_col, offset_col)
