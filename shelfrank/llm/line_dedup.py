"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

Uses only DataFrame operations; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.columns import unique_column_name
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.suffix_array import (
    POSITION_KEYS,
    SEQUENCE_KEYS,
    build_suffix_array,
    with_lcp_intervals,
)
from shelfrank.llm.words import WHITESPACE

# Matches a newline that is not followed by a blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?![ \t\x0B\f\r]*+(?:\n|\z))"


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", _LINE_BREAK)).otherwise(
        F.array()
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash each non-blank line to a 128-bit id. ``variant`` distinguishes texts that share a ``doc_id``."""
    texts_df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "text", F.xxhash64("text").alias("variant")
    )
    lines_df = texts_df.select(
        *SEQUENCE_KEYS, F.posexplode(_split_lines()).alias("pos", "line")
    )
    lines_df = lines_df.withColumn(
        "line", F.btrim("line", F.lit(WHITESPACE.decode()))
    ).filter(F.col("line") != "")
    return lines_df.select(
        *POSITION_KEYS,
        F.xxhash64("line").alias("head"),
        F.xxhash64(F.lit(1), "line").alias("tail"),
        (F.substring("line", min_chars, 1) != "").alias("is_long"),
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Return each duplicate run's start (``pos``), length (``n_lines``) and ``first`` occurrence.

    Suffixes that share enough leading lines form an LCP interval of the suffix array, whose minimum LCP
    is the length of the longest run common to all of them. Duplicates contained in an earlier duplicate
    in the same document are omitted; ``new_from`` is the first line not covered by an earlier duplicate.
    """
    if min(min_lines, min_chars) < 1:
        raise ValueError("min_lines and min_chars must be positive.")
    # Compare two lines even when one is enough, so that a common line is reported with the run that it starts.
    multiline_depth = max(min_lines, 2)
    allows_single_line = F.col("is_long") | F.lit(min_lines == 1)
    depths = F.array(
        F.when(F.col("stop") - F.col("pos") >= multiline_depth, multiline_depth),
        F.when(allows_single_line, 1),
    )
    suffixes_df = build_suffix_array(_hash_lines(docs, min_chars))
    suffixes_df = with_lcp_intervals(
        suffixes_df.withColumn(
            "depth", F.explode(F.array_distinct(F.array_compact(depths)))
        )
    )

    intervals = SaltedGroups(suffixes_df, ["depth", "interval"], POSITION_KEYS)
    min_lcp = F.min(F.when(F.col("slot") != F.col("interval"), F.col("lcp")))
    repeats_df = intervals.summary(
        first=F.min(F.struct(*POSITION_KEYS)), n_lines=min_lcp
    ).filter(F.col("n_lines").isNotNull())
    duplicates_df = intervals.attach(repeats_df).filter(
        F.struct(*POSITION_KEYS) != F.col("first")
    )

    run_end = F.col("pos") + F.col("n_lines")
    doc_window = Window.partitionBy(*SEQUENCE_KEYS).orderBy(
        "pos", F.desc("n_lines"), "first"
    )
    new_from = F.greatest(
        "pos",
        F.max(run_end).over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    return duplicates_df.select(
        *POSITION_KEYS, "n_lines", "first", new_from.alias("new_from")
    ).filter(F.col("new_from") < run_end)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 50
) -> DataFrame:
    """Remove duplicate runs of lines, by default including single lines of any length.

    The first occurrence of each line is kept, ordered by ``doc_id`` and then by position in the document.
    Leading and trailing whitespace is ignored when comparing lines. Blank lines neither count toward nor
    interrupt a run; they are kept or removed with the preceding line.

    To preserve short lines, such as closing braces in source code, increase ``min_lines``: in shorter
    runs, only lines with at least ``min_chars`` characters are removed.

    Returns every row with its deduplicated ``text``, its original ``n_lines``, ``n_removed``, and
    ``removed_runs`` (structs of ``start``, ``n_lines``, ``source_id`` and ``source_start``).

    Rows with the same id and text are treated as one document and get the same result. Different texts
    that share an id are ordered by hash. Rows with a null id are left unchanged and never matched
    against. Null texts stay null.
    """
    run_struct = F.struct(
        F.col("pos").alias("start"),
        "n_lines",
        F.col("first.doc_id").alias("source_id"),
        F.col("first.pos").alias("source_start"),
    )
    positions_agg = F.flatten(
        F.collect_list(F.sequence("new_from", F.col("pos") + F.col("n_lines") - 1))
    )
    removals_agg = F.struct(
        F.array_sort(F.collect_list(run_struct)).alias("runs"),
        positions_agg.alias("deleted"),
    )
    doc_id_col, variant_col, removals_col, lines_col = (
        unique_column_name(docs, name) for name in ("owner", "variant", "cuts", "lines")
    )
    removals_df = (
        find_repeated_runs(docs, min_lines, min_chars)
        .groupBy(*SEQUENCE_KEYS)
        .agg(removals_agg)
        .toDF(doc_id_col, variant_col, removals_col)
    )

    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(variant_col)
    )
    joined_df = docs.join(removals_df, join_condition, "left").withColumn(
        lines_col, _split_lines()
    )
    removed_positions = F.col(removals_col)["deleted"]
    retained_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines_col) - 1), removed_positions),
        lambda pos: F.col(lines_col)[pos],
    )
    output_columns = {
        "text": F.when(removed_positions.isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_removed": F.coalesce(F.array_size(removed_positions), F.lit(0)).cast(
            "bigint"
        ),
        "removed_runs": F.coalesce(F.col(removals_col)["runs"], F.array()),
    }
    return joined_df.withColumns(output_columns).drop(
        doc_id_col, variant_col, removals_col, lines_col
    )
