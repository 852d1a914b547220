"""Exact prefix filtering for similar document pairs that are not yet in the same component.

With shingles in a global order, rarest first, the first shingle that two similar sets share lies in the
prefix of both, and the suffix from there bounds their overlap (Xiao, Wang, Lin and Yu, 2008). This prunes
the two kinds of oversized bucket without enumerating their pairs: texts that share only boilerplate, and
outliers of a large near-duplicate cluster.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import parcels
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.hyperminhash import ShingleSets
from shelfrank.llm.words import concat_ranges
from shelfrank.operators.arrays import as_numpy
from shelfrank.scratch import materialize

# The self-join salts each shingle's documents into buckets (the ``strip`` column) of about this many rows.
STRIP_ROWS = 256

_COUNT_DTYPE = np.dtype([("key", "u4"), ("count", "u4")])
_PREFIX_SCHEMA = "shingle BIGINT, doc_id BIGINT, component BIGINT, members BIGINT, size BIGINT, rest BIGINT"


def _count_shingles(
    docs: pa.Table, width: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.unique(
        parcels.with_bucket_prefix(ShingleSets.of(docs["text"], width).hashes, buckets),
        return_counts=True,
    )
    return keys >> 32, np.rec.fromarrays([keys, counts], _COUNT_DTYPE)


def _sum_shingle_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reply with the document frequency of each shingle that occurs in more than one document."""
    key_indices = np.unique(counts["key"], return_inverse=True)[1]
    totals = np.minimum(np.bincount(key_indices, counts["count"]), 2**32 - 1)[
        key_indices
    ]
    return totals > 1, np.rec.fromarrays([counts["key"], totals], _COUNT_DTYPE)


def _extract_prefixes(
    docs: pa.Table, replies: pa.Table, width: int, buckets: int, threshold: Fraction
) -> pa.Table:
    """Return the shared shingles in each set's prefix; ``rest`` is the length of the suffix starting there."""
    shingle_sets = ShingleSets.of(docs["text"], width)
    totals = parcels.unpack_records(replies, _COUNT_DTYPE)
    shared_keys = pa.array(
        parcels.get_sender_ids(replies, _COUNT_DTYPE).astype(np.uint64) << 32
        | totals["key"]
    )
    key_indices = as_numpy(
        pc.index_in(
            parcels.with_bucket_prefix(shingle_sets.hashes, buckets), shared_keys
        ).fill_null(len(shared_keys))
    )
    doc_frequencies = np.append(totals["count"], 1)[key_indices]

    rows = shingle_sets.rows
    order = np.argsort(rows << 32 | doc_frequencies, kind="stable")
    sizes = shingle_sets.sizes[rows]
    suffix_lengths = concat_ranges(shingle_sets.sizes, shingle_sets.sizes, -1)
    prefix_mask = (doc_frequencies[order] > 1) & (
        suffix_lengths * threshold.denominator >= sizes * threshold.numerator
    )
    doc_columns = {
        name: docs[name].take(rows[prefix_mask])
        for name in ("doc_id", "component", "members")
    }
    shingles = shingle_sets.hashes[order[prefix_mask]].view(np.int64)
    return pa.table(
        {
            "shingle": shingles,
            **doc_columns,
            "size": sizes[prefix_mask],
            "rest": suffix_lengths[prefix_mask],
        }
    )


def _can_meet_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


def find_cross_component_candidates(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return candidate ``(doc_id, other_id)`` pairs that include every match between different components.

    ``docs`` has ``doc_id``, ``text``, ``component`` and the component size, ``members``. For each shingle, the
    largest component is excluded from the probe side of the join, so a cluster is never paired with itself.
    """
    batches = parcels.Batches.of(docs)
    shingle_kwargs = {"width": width, "buckets": batches.count}
    totals = batches.answer(
        batches.send(partial(_count_shingles, **shingle_kwargs)),
        _COUNT_DTYPE,
        _sum_shingle_counts,
    )
    postings = materialize(
        batches.receive(
            totals,
            partial(_extract_prefixes, threshold=threshold, **shingle_kwargs),
            _PREFIX_SCHEMA,
        )
    )

    by_shingle = SaltedGroups(postings, ["shingle"], ["doc_id"])
    summary = by_shingle.summary(
        largest=F.max(F.struct("members", "component"))["component"],
        is_mixed=F.min("component") < F.max("component"),
        least_size=F.min("size"),
        strips=F.ceil(F.count("*") / STRIP_ROWS),
    )
    posting_can_match = _can_meet_threshold(
        F.col("rest"), F.col("size"), F.col("least_size"), threshold
    )
    postings = materialize(
        by_shingle.attach(summary.filter("is_mixed")).filter(posting_can_match)
    )

    index_side = postings.withColumn(
        "strip", F.pmod(F.xxhash64("doc_id"), F.col("strips"))
    ).alias("b")
    probe_side = postings.filter(F.col("component") != F.col("largest"))
    probe_side = probe_side.withColumn(
        "strip", F.explode(F.sequence(F.lit(0), F.col("strips") - 1))
    ).alias("a")
    is_canonical_order = (F.col("a.component") < F.col("b.component")) | (
        F.col("b.component") == F.col("b.largest")
    )
    pair_can_match = _can_meet_threshold(
        F.least("a.rest", "b.rest"), F.col("a.size"), F.col("b.size"), threshold
    )
    pairs = probe_side.join(index_side, ["shingle", "strip"]).filter(
        is_canonical_order & pair_can_match
    )
    return pairs.select("a.doc_id", F.col("b.doc_id").alias("other_id")).distinct()
