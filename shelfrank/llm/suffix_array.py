"""Distributed suffix array and longest common prefix (LCP) construction using only DataFrame operations.

The input has one row per symbol: its position (``doc_id``, ``variant``, ``pos``) and its value, the two
numbers ``head`` and ``tail``. A symbol that occurs once cannot be part of a repeat, so it acts as a
sequence terminator: suffixes are taken from the runs between such symbols.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). A run leaves the loop as soon as
all its suffixes are ordered, so later iterations process only the few long repeats.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.groups import SaltedGroups, aggregate_preceding_segments
from shelfrank.scratch import materialize, materialize_with_metrics

SEQUENCE_KEYS = ["doc_id", "variant"]
POSITION_KEYS = [*SEQUENCE_KEYS, "pos"]

# The rank of the empty suffix, which sorts before all others.
_END_SENTINEL = -1


def _rank_suffixes(suffixes: DataFrame, least_copies: int = 1) -> DataFrame:
    """Replace ``(head, tail)`` with an order-preserving ``rank`` and its occurrence count, ``copies``."""
    groups = SaltedGroups(suffixes, ["head", "tail"], POSITION_KEYS)
    key_counts = groups.summary(copies=F.count("*")).filter(
        F.col("copies") >= least_copies
    )
    # The sort keys are unique, so the generated ids are deterministic across task retries.
    ranks = key_counts.orderBy("head", "tail").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    return groups.attach(ranks).drop("head", "tail")


def _with_run_ends(repeated_symbols: DataFrame) -> DataFrame:
    """Add ``stop``, the exclusive end position of each symbol's run of consecutive repeated symbols."""
    desc_window = Window.partitionBy(*SEQUENCE_KEYS).orderBy(F.desc("pos"))
    next_pos = F.col("pos") + 1
    deduped_df = repeated_symbols.repartition(*SEQUENCE_KEYS).dropDuplicates(
        POSITION_KEYS
    )
    marked_df = deduped_df.withColumn(
        "stop", F.when(~F.lag("pos").over(desc_window).eqNullSafe(next_pos), next_pos)
    )
    return marked_df.withColumn("stop", F.min("stop").over(desc_window))


def _build_rank_levels(symbols: DataFrame) -> list[DataFrame]:
    """Rank suffixes by their first ``2 ** k`` symbols at each level ``k``, accumulating the results in ``ranks``."""
    run_window = Window.partitionBy(*SEQUENCE_KEYS, "stop")
    suffixes = _with_run_ends(_rank_suffixes(symbols, least_copies=2)).withColumn(
        "ranks", F.array("rank")
    )
    levels: list[DataFrame] = []
    while True:
        width = 2 ** len(levels)
        has_tail = F.col("pos") + width < F.col("stop")
        level_cols = {
            "tail": F.lead("rank", width, _END_SENTINEL).over(
                run_window.orderBy("pos")
            ),
            "is_tied": F.bool_or(has_tail & (F.col("copies") > 1)).over(run_window),
        }
        level, (any_tied,) = materialize_with_metrics(
            suffixes.withColumns(level_cols).drop("copies"), F.bool_or("is_tied")
        )
        levels.append(level)
        if not any_tied:
            return levels
        reranked_df = _rank_suffixes(
            level.filter("is_tied").drop("is_tied").withColumnRenamed("rank", "head")
        )
        updated_ranks = F.when(
            has_tail, F.array_append("ranks", F.col("rank"))
        ).otherwise(F.col("ranks"))
        suffixes = reranked_df.withColumn("ranks", updated_ranks)


def _with_predecessors(sorted_df: DataFrame) -> DataFrame:
    """Add ``before``, a struct with the position and ranks of the preceding suffix in sort order."""
    # Small enough to broadcast: one row per sort partition.
    block_ends = F.broadcast(
        aggregate_preceding_segments(
            sorted_df, [], "block", F.max, F.col("slot"), "end_before"
        )
    )
    is_block_start = F.col("slot") == F.shiftleft(F.col("block").cast("bigint"), 33)
    previous_slot = F.when(is_block_start, F.col("end_before")).otherwise(
        F.col("slot") - 1
    )
    linked_df = sorted_df.join(block_ends, "block").withColumn(
        "previous", previous_slot
    )
    predecessors = sorted_df.select(
        F.col("slot").alias("previous"),
        F.struct(*POSITION_KEYS, "ranks").alias("before"),
    )
    return linked_df.join(predecessors, "previous", "left").drop(
        "previous", "end_before"
    )


def _rank_after_prefix(
    pairs: DataFrame, level: DataFrame, position: Column, output_col: str
) -> DataFrame:
    """Add the rank at ``level`` of the suffix that starts ``lcp`` symbols after ``position``."""
    join_keys = [f"at_{column}" for column in POSITION_KEYS]
    key_exprs = dict(
        zip(
            join_keys,
            [position["doc_id"], position["variant"], position["pos"] + F.col("lcp")],
        )
    )
    return (
        pairs.withColumns(key_exprs)
        .join(
            level.select(*POSITION_KEYS, "rank").toDF(*join_keys, output_col),
            join_keys,
            "left",
        )
        .drop(*join_keys)
    )


def _with_lcp(pairs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add ``lcp``. The number of matching rank levels gives its highest bit; each lower level resolves one more."""
    n_matching = F.size(
        F.filter(
            F.zip_with("ranks", "before.ranks", lambda left, right: left == right),
            lambda is_match: is_match,
        )
    )
    is_equal = F.col("ranks").eqNullSafe(F.col("before.ranks"))
    initial_lcp = (
        F.when(is_equal, F.col("stop") - F.col("pos"))
        .when(n_matching > 0, F.pow(2, n_matching - 1))
        .otherwise(0)
    )
    pairs = pairs.withColumn("lcp", initial_lcp.cast("int")).withColumn(
        "is_final", is_equal | (F.col("lcp") < 2)
    )
    pairs = materialize(
        pairs.withColumn("before", F.col("before").dropFields("ranks")).drop("ranks")
    )

    unresolved_df = pairs.filter(~F.col("is_final"))
    for bit, level in reversed(list(enumerate(levels[:-2]))):
        unresolved_df = _rank_after_prefix(
            unresolved_df, level, F.struct(*POSITION_KEYS), "own"
        )
        unresolved_df = _rank_after_prefix(
            unresolved_df, level, F.col("before"), "other"
        )
        increment = F.when(F.col("own") == F.col("other"), 2**bit).otherwise(0)
        unresolved_df = unresolved_df.withColumn("lcp", F.col("lcp") + increment).drop(
            "own", "other"
        )
    return (
        pairs.filter("is_final").unionByName(unresolved_df).drop("before", "is_final")
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return the suffixes that start with a repeated symbol, preserving the other columns of that symbol's row.

    ``slot`` increases in suffix order, and ``block`` splits that order into one range per shuffle partition.
    ``stop`` is the suffix's exclusive end, and ``lcp`` is the length of the prefix it shares with its predecessor.
    """
    levels = _build_rank_levels(materialize(symbols))
    resolved_df = levels[0].filter(~F.col("is_tied"))
    for level in levels[1:]:
        resolved_df = resolved_df.unionByName(level.filter(~F.col("is_tied")))
    sorted_df = resolved_df.drop("rank", "tail", "is_tied").orderBy(
        "ranks", *POSITION_KEYS
    )
    sorted_df = sorted_df.withColumns(
        {"slot": F.monotonically_increasing_id(), "block": F.spark_partition_id()}
    )
    return materialize(_with_lcp(_with_predecessors(materialize(sorted_df)), levels))


def with_lcp_intervals(suffixes: DataFrame) -> DataFrame:
    """Add ``interval``, the first slot of each group of adjacent suffixes that share their first ``depth`` symbols."""
    interval_start = F.when(F.col("lcp") < F.col("depth"), F.col("slot"))
    preceding_starts = aggregate_preceding_segments(
        suffixes, ["depth"], "block", F.max, interval_start, "carried"
    )
    block_window = Window.partitionBy("depth", "block").orderBy("slot")
    joined_df = suffixes.join(F.broadcast(preceding_starts), ["depth", "block"])
    return joined_df.withColumn(
        "interval", F.coalesce(F.max(interval_start).over(block_window), "carried")
    ).drop("carried")
