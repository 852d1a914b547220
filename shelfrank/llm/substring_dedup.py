"""Cross-document substring deduplication using fixed-block anchors.

When the earlier document is split into blocks of ``b`` words, any repeat of at least ``2b - 1`` words
contains a full block. These blocks are indexed and probed with every rolling window of ``b`` words.

Each hit is then extended in both directions. Comparing each probe with every matching block would be
quadratic in the number of documents sharing a passage. Instead, all extensions of a hit to the minimum
length are grouped by hash, the earliest document keeps its copy, and overlapping extensions are merged
into maximal repeats. Extensions are compared on 96 hash bits and bucketed by additional bits.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.llm import parcels
from shelfrank.llm.words import (
    SPANS_TYPE,
    Words,
    coverage_mask,
    find_run_starts,
    window_hashes,
)
from shelfrank.operators.arrays import as_numpy

RESULT_SCHEMA = (
    f"text STRING, n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}"
)

# A probe packs 30 hash bits and two flag bits.
_PROBE_DTYPE = np.dtype(np.uint32)
_IS_BLOCK, _IS_REPEATED = 1, 2
_FLAG_BITS = 2

_WORD_INDEX_DTYPE = np.dtype(np.uint32)
_EXTENSION_DTYPE = np.dtype(
    [
        ("high", "u8"),
        ("low", "u4"),
        ("doc_id", "i8"),
        ("word", _WORD_INDEX_DTYPE),
        ("has_lost", "?"),
    ]
)


def _compute_anchors(
    words: Words, hashes: np.ndarray, block: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash key of every rolling window of ``block`` words."""
    starts = words.window_starts(block)
    return (
        starts,
        parcels.with_bucket_prefix(window_hashes(hashes, block)[starts], buckets)
        >> _FLAG_BITS,
    )


def _build_probes(
    docs: pa.Table, block: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket id and probe per distinct window in a batch, flagging block-aligned and repeated windows."""
    words = Words.of(docs["text"])
    starts, keys = _compute_anchors(words, words.hashes(), block, buckets)
    is_block = (starts - words.bounds[words.rows[starts]]) % block == 0
    flagged_keys = np.sort(keys << _FLAG_BITS | is_block)[::-1]
    run_starts = np.flatnonzero(find_run_starts(flagged_keys >> _FLAG_BITS))
    probes = flagged_keys[run_starts] | (
        np.diff(run_starts, append=len(flagged_keys)) > 1
    ) * np.uint64(_IS_REPEATED)
    return probes >> 32, probes.astype(_PROBE_DTYPE)


def _match_probes(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index a bucket's blocks and flag the probes whose key matches a block and occurs more than once."""
    keys = pa.array(probes >> _FLAG_BITS)
    block_keys = keys.filter(probes & _IS_BLOCK > 0).unique()
    block_indices = as_numpy(pc.index_in(keys, block_keys).fill_null(len(block_keys)))
    window_counts = np.bincount(block_indices, 1 + (probes & _IS_REPEATED > 0))
    return (block_indices < len(block_keys)) & (
        window_counts[block_indices] > 1
    ), probes


def _extend_matches(
    docs: pa.Table, hits: pa.Table, width: int, block: int, buckets: int
) -> pa.Table:
    """Emit every window of ``width`` words around a hit, bucketed by hash to co-locate duplicates."""
    words = Words.of(docs["text"])
    hashes = words.hashes()
    anchors, keys = _compute_anchors(words, hashes, block, buckets)
    hit_keys = parcels.get_sender_ids(hits, _PROBE_DTYPE).astype(
        np.uint64
    ) << 32 | parcels.unpack_records(hits, _PROBE_DTYPE)
    anchors = anchors[as_numpy(pc.is_in(keys, pa.array(hit_keys >> _FLAG_BITS)))]

    covers_hit = coverage_mask(
        len(words), np.maximum(anchors - (width - block), 0), anchors + 1
    )
    starts = words.window_starts(width)
    row_indices = words.rows
    starts = starts[
        (covers_hit & as_numpy(docs["doc_id"].is_valid())[row_indices])[starts]
    ]
    hash_high = window_hashes(hashes, width)[starts]
    hash_low = parcels.with_bucket_prefix(
        window_hashes(words.hashes(seed=1), width)[starts], buckets
    )

    records = np.zeros(len(starts), _EXTENSION_DTYPE)
    records["high"], records["low"], records["word"] = hash_high, hash_low, starts
    records["doc_id"] = as_numpy(docs["doc_id"].fill_null(0))[row_indices[starts]]

    # Duplicates found within the batch need no global check, so they can go to any bucket without a hash.
    is_duplicate = _find_duplicate_extensions(records)[0]
    local_duplicates = np.zeros(is_duplicate.sum(), _EXTENSION_DTYPE)
    local_duplicates["word"], local_duplicates["has_lost"] = starts[is_duplicate], True
    batch_id = docs["batch"][0].as_py()
    bucket_ids = np.append(
        hash_low[~is_duplicate] >> 32,
        np.full(len(local_duplicates), batch_id, np.uint64),
    )
    return parcels.pack(
        batch_id, bucket_ids, np.append(records[~is_duplicate], local_duplicates)
    )


def _find_duplicate_extensions(extensions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag the extensions that also occur in a document with a smaller id."""
    high_codes, low_codes = (
        as_numpy(pa.array(extensions[field]).dictionary_encode().indices)
        for field in ("high", "low")
    )
    passage_ids = as_numpy(
        pa.array(high_codes.astype(np.int64) << 32 | low_codes)
        .dictionary_encode()
        .indices
    )
    min_doc_ids = np.full(len(extensions), np.iinfo(np.int64).max)
    doc_ids = extensions["doc_id"].copy()
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    return (
        extensions["has_lost"] | (doc_ids > min_doc_ids[passage_ids]),
        extensions["word"],
    )


def _remove_duplicate_spans(docs: pa.Table, losers: pa.Table, width: int) -> pa.Table:
    words = Words.of(docs["text"])
    starts = parcels.unpack_records(losers, _WORD_INDEX_DTYPE).astype(np.int64)
    is_removed = coverage_mask(len(words), starts, starts + width)
    spans = words.spans(is_removed)
    return pa.table(
        {
            "others": docs["others"],
            "text": words.cut_out(docs["text"], spans),
            "n_words": words.counts,
            "n_removed": words.per_text(np.flatnonzero(is_removed)),
            "removed_spans": spans,
        }
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the original
    input, so a passage removed from one document still matches later ones. Every row is returned with its
    deduplicated ``text``, original ``n_words``, ``n_removed``, and the maximal ``removed_spans``.

    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are
    unchanged and do not affect other rows. A null text stays null.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs.drop(*result_schema.names).columns
    ]
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        F.struct(*passthrough_cols).alias("others"),
    )
    batches = parcels.Batches.of(input_df)
    anchor_kwargs = {"block": (min_words + 1) // 2, "buckets": batches.count}

    hits = batches.answer(
        batches.send(partial(_build_probes, **anchor_kwargs)),
        _PROBE_DTYPE,
        _match_probes,
    )
    extensions = batches.receive(
        hits, partial(_extend_matches, width=min_words, **anchor_kwargs), parcels.SCHEMA
    )
    duplicates = batches.answer(
        extensions, _EXTENSION_DTYPE, _find_duplicate_extensions
    )
    deduped_df = batches.receive(
        duplicates,
        partial(_remove_duplicate_spans, width=min_words),
        StructType([input_df.schema["others"], *result_schema]),
    )
    return deduped_df.select("others.*", *result_schema.names)
