"""Detect benchmark contamination in training text using a broadcast hash set of benchmark n-grams.

Text is tokenized on ASCII punctuation, space and control characters, and A-Z is lowercased.
Documents are only scanned, never shuffled.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.llm.columns import make_text_udf, unique_column_name, with_struct_fields
from shelfrank.llm.words import (
    NOT_ALPHANUMERIC,
    SPANS_TYPE,
    Words,
    coverage_mask,
    concat_ranges,
    find_run_starts,
    window_hashes,
)
from shelfrank.operators.arrays import as_lists, as_numpy, list_parent_indices
from shelfrank.scratch import materialize

# Maximum bytes of benchmark text per broadcast; the resulting index is about ten times as large.
# Larger benchmarks are split into blocks of this size, and the documents are scanned once per block.
BLOCK_BYTES = limits.Limit("spark.shelfrank.benchmarkBlockBytes", 8_000_000)

_MATCH_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, hit_spans {SPANS_TYPE}, item_ids ARRAY<STRING>"
)
_ITEM_OVERHEAD_BYTES = 32


def _normalize_words(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_ALPHANUMERIC, lower=True)


def _build_ngram_index(items: pa.Table, width: int) -> dict:
    """Index the items' distinct n-grams in hash order, with a bitmap over the low hash bits as a prefilter."""
    words = _normalize_words(items["text"])
    widths = np.minimum(words.counts, width)
    starts = concat_ranges(
        words.bounds[:-1], (words.counts - widths + 1) * (widths > 0)
    )
    item_rows = words.rows[starts]
    word_hashes = words.hashes()
    hashes = np.empty(len(starts), np.uint64)
    for size in np.unique(widths[item_rows]):
        hashes[widths[item_rows] == size] = window_hashes(word_hashes, size)[
            starts[widths[item_rows] == size]
        ]

    phrase_ids = as_numpy(
        words.phrases(starts, widths[item_rows]).dictionary_encode().indices
    )
    order = np.lexsort((phrase_ids, hashes))
    run_starts = np.flatnonzero(find_run_starts(phrase_ids[order]))
    distinct_indices = order[run_starts]
    hash_bitmap = np.zeros(1 << (8 * len(distinct_indices) + 2**16).bit_length(), bool)
    hash_bitmap[hashes & np.uint64(len(hash_bitmap) - 1)] = True
    return {
        "words": (words.data, words.offsets, words.edges, words.bounds),
        "present": hash_bitmap,
        "hashes": hashes[distinct_indices],
        "starts": starts[distinct_indices],
        "widths": widths[item_rows[distinct_indices]],
        "sizes": np.unique(widths[item_rows]).tolist(),
        "owner_bounds": np.append(run_starts, len(order)),
        "owners": item_rows[order],
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_ngram_matches(words: Words, index: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the word offset and n-gram id of each match. Hash matches are verified by comparing the words."""
    word_hashes = words.hashes()
    starts = [np.zeros(0, int)]
    ngram_ids = [np.zeros(0, int)]
    for size in index["sizes"]:
        window_starts = words.window_starts(size)
        hashes = window_hashes(word_hashes, size)[window_starts]
        is_candidate = index["present"][
            hashes.view(np.int64) & (len(index["present"]) - 1)
        ]
        left, right = (
            np.searchsorted(index["hashes"], hashes[is_candidate], side)
            for side in ("left", "right")
        )
        candidate_starts = np.repeat(window_starts[is_candidate], right - left)
        candidate_ids = concat_ranges(left, right - left)
        benchmark_phrases = Words(*index["words"]).phrases(
            index["starts"][candidate_ids], index["widths"][candidate_ids]
        )
        is_match = as_numpy(
            pc.equal(
                words.phrases(candidate_starts, np.full(len(candidate_starts), size)),
                benchmark_phrases,
            )
        )
        starts.append(candidate_starts[is_match])
        ngram_ids.append(candidate_ids[is_match])
    return np.concatenate(starts), np.concatenate(ngram_ids)


def _scan_texts(texts: pa.Array, previous_spans: pa.ListArray, index: dict) -> dict:
    """Match texts against one benchmark block and merge in the spans found by previous blocks."""
    words = _normalize_words(texts)
    starts, ngram_ids = _find_ngram_matches(words, index)
    previous_starts, previous_widths = map(as_numpy, previous_spans.flatten().flatten())
    span_starts = np.append(
        starts, previous_starts + words.bounds[list_parent_indices(previous_spans)]
    )
    is_hit = coverage_mask(
        len(words),
        span_starts,
        span_starts + np.append(index["widths"][ngram_ids], previous_widths),
    )

    doc_rows, ngram_ids = np.divmod(
        np.unique(words.rows[starts] << 32 | ngram_ids), 1 << 32
    )
    item_counts = (
        index["owner_bounds"][ngram_ids + 1] - index["owner_bounds"][ngram_ids]
    )
    item_rows = index["owners"][
        concat_ranges(index["owner_bounds"][ngram_ids], item_counts)
    ]
    doc_rows, item_rows = np.divmod(
        np.unique(np.repeat(doc_rows, item_counts) << 32 | item_rows), 1 << 32
    )
    return {
        "n_words": words.counts,
        "n_hit": words.per_text(np.flatnonzero(is_hit)),
        "hit_spans": words.spans(is_hit),
        "item_ids": as_lists(
            index["item_ids"].take(item_rows),
            np.bincount(doc_rows, minlength=len(texts)),
        ),
    }


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Hash-partition the benchmark until each block's measured size is within the limit or it holds a single item."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    total_bytes = F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64(F.xxhash64("text"), "item_id"), F.lit(n_blocks))
        block_stats = (
            items.groupBy(block_id.alias("number"))
            .agg(total_bytes.alias("bytes"), F.count("*").alias("n"))
            .collect()
        )
        max_size_ratio = max(
            (row.bytes / BLOCK_BYTES.of(items) for row in block_stats if row.n > 1),
            default=0,
        )
        if max_size_ratio <= 1:
            return [items.filter(block_id == row.number) for row in block_stats] or [
                items
            ]
        n_blocks = int(n_blocks * max_size_ratio * 1.1) + 1


def _match_benchmark_block(docs: DataFrame, block: DataFrame, width: int) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _build_ngram_index(block.toArrow(), width)
    )
    scan_udf = make_text_udf(
        lambda texts, spans: _scan_texts(texts, spans, broadcast_index.value),
        _MATCH_SCHEMA,
    )
    previous_ids_col = unique_column_name(docs, "earlier")
    scanned_df = with_struct_fields(
        docs.withColumnRenamed("item_ids", previous_ids_col),
        scan_udf("text", "hit_spans"),
    )
    merged_ids = F.array_sort(
        F.array_compact(F.array_union(previous_ids_col, "item_ids"))
    )
    return scanned_df.withColumn("item_ids", merged_ids).drop(previous_ids_col)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Flag the words in each text that are covered by an n-gram of a ``benchmark`` item (``item_id``, ``text``).

    An n-gram is ``width`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``, ``n_hit``, the merged ``hit_spans``, the distinct matching ``item_ids`` (sorted as
    strings) and a ``contaminated`` flag.

    Rows are scanned independently, so ids and duplicate rows have no effect. Null or empty texts and items
    have no words. Items that share an id count as one; items with a null id still match but are not listed.
    """
    if width < 1:
        raise ValueError("width must be positive.")
    flagged_df = docs.withColumns(
        {
            "hit_spans": F.array().cast(SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_index, block in enumerate(_blocks(benchmark)):
        flagged_df = _match_benchmark_block(
            materialize(flagged_df) if block_index else flagged_df, block, width
        )
    return flagged_df.withColumn("contaminated", F.col("n_hit") > 0)


def remove_hit_spans(flagged_df: DataFrame) -> DataFrame:
    """Remove the ``hit_spans`` found by ``find_contamination`` from each ``text``. Null texts stay null."""
    remove_spans_udf = make_text_udf(
        lambda texts, spans: {"text": _normalize_words(texts).cut_out(texts, spans)},
        "text STRING",
    )
    return with_struct_fields(flagged_df, remove_spans_udf("text", "hit_spans"))


def remove_contaminated_documents(flagged_df: DataFrame) -> DataFrame:
    """Drop the rows that ``find_contamination`` flagged as contaminated."""
    return flagged_df.filter(~F.col("contaminated"))
