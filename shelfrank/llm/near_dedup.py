"""Near-duplicate grouping: HyperMinHash LSH candidates, filtered by estimated then exact Jaccard similarity.

No bucket is expanded into all its pairs. Identical shingle sets are deduplicated first. Each member of
a bucket is then compared only with the bucket's most central member, which connects a cluster of any
size in a linear number of comparisons. Where that leaves the other members of a bucket in different
components, an exact prefix filter finds the missing edges.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm import hyperminhash
from shelfrank.llm.columns import make_text_udf, unique_column_name, with_struct_fields
from shelfrank.llm.groups import SaltedGroups
from shelfrank.llm.hyperminhash import ShingleSets
from shelfrank.llm.prefix_filter import find_cross_component_candidates
from shelfrank.operators.arrays import as_binary_array, as_list_array, as_numpy
from shelfrank.operators.graph import connected_components
from shelfrank.operators.skew import find_hot_keys, salted_join
from shelfrank.scratch import materialize, materialize_with_count

# A pair is dropped without exact verification only if its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 6


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are near duplicates if the Jaccard similarity of their word shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold above 0 and at most 1."
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for comparisons in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)


def with_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Add each shingle set's size, its ``digest``, its sketch ``registers`` and the keys of its LSH ``bands``."""

    def compute_sketches(texts: pa.Array) -> dict:
        shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
        registers = shingle_sets.registers()
        unit_lengths = np.ones(len(texts), int)
        return {
            "n_shingles": shingle_sets.sizes,
            "digest": as_binary_array(shingle_sets.digests(), unit_lengths),
            "registers": as_binary_array(registers, unit_lengths),
            "bands": as_list_array(
                hyperminhash.band_keys(
                    registers, hyperminhash.band_length(similarity.threshold)
                )
            ),
        }

    schema = "n_shingles BIGINT, digest BINARY, registers BINARY, bands ARRAY<BIGINT>"
    return with_struct_fields(docs, make_text_udf(compute_sketches, schema)("text"))


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the documents that have the same shingle set as one with a smaller id, given as ``other_id``."""
    by_digest = SaltedGroups(
        sketches.select("doc_id", "digest"), ["digest"], ["doc_id"]
    )
    canonical_ids = by_digest.summary(
        other_id=F.min("doc_id"), last=F.max("doc_id")
    ).filter(F.col("other_id") < F.col("last"))
    return by_digest.attach(canonical_ids.drop("last")).filter(
        F.col("doc_id") != F.col("other_id")
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``(band, doc_id, other_id)`` for buckets of two or more; ``other_id`` is the most central member.

    That is the member whose buckets have the largest total size, and so the likeliest original of a cluster.
    """
    by_band = SaltedGroups(
        sketches.select("doc_id", F.explode("bands").alias("band")),
        ["band"],
        ["doc_id"],
    )
    members = by_band.attach(
        by_band.summary(size=F.count("*")).filter(F.col("size") > 1)
    )
    members = materialize(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("doc_id")))
    )
    buckets = SaltedGroups(members, ["band"], ["doc_id"])
    centres = buckets.summary(
        other_id=F.min(F.struct(-F.col("company"), "doc_id"))["doc_id"]
    )
    return buckets.attach(centres).select("band", "doc_id", "other_id")


def _verify_candidate_pairs(
    pairs: DataFrame, candidate_docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``(doc_id, other_id)`` pairs that pass both the estimated and the exact Jaccard check."""

    def passes_estimate(
        registers: pa.Array,
        other_registers: pa.Array,
        sizes: pa.Array,
        other_sizes: pa.Array,
    ) -> np.ndarray:
        sketches = (
            np.frombuffer(b"".join(side.to_pylist()), "<u2")
            for side in (registers, other_registers)
        )
        left, right = (flat.reshape(-1, hyperminhash.BUCKETS) for flat in sketches)
        estimates, n_buckets = hyperminhash.estimate_jaccard(
            left, right, as_numpy(sizes), as_numpy(other_sizes)
        )
        std_error = (
            np.sqrt(similarity.threshold * (1 - similarity.threshold) / n_buckets)
            + 0.5 / n_buckets
        )
        return estimates + ESTIMATE_MARGIN * std_error >= similarity.threshold

    def is_near_duplicate(
        texts: pa.Array, other_texts: pa.Array, *sketches: pa.Array
    ) -> dict:
        is_match = passes_estimate(*sketches)
        left, right = (
            ShingleSets.of(side.filter(is_match), similarity.shingle_words)
            for side in (texts, other_texts)
        )
        overlaps = left.overlaps(right)
        threshold = similarity.fraction
        is_match[is_match] = (
            overlaps * threshold.denominator
            >= (left.sizes + right.sizes - overlaps) * threshold.numerator
        )
        return {"holds": is_match}

    pairs = materialize(pairs)
    doc_features = candidate_docs.select(
        "doc_id", F.struct("text", "registers", "n_shingles")
    )
    joined = pairs
    for key, side in (("doc_id", "a"), ("other_id", "b")):
        joined = salted_join(
            joined, doc_features.toDF(key, side), [key], hot=find_hot_keys(pairs, [key])
        )
    columns = [
        f"{side}.{field}"
        for field in ("text", "registers", "n_shingles")
        for side in "ab"
    ]
    checked_pairs = joined.select(
        "doc_id",
        "other_id",
        make_text_udf(is_near_duplicate, "holds BOOLEAN")(*columns).alias("link"),
    )
    return materialize(checked_pairs.filter("link.holds").drop("link"))


def _find_unresolved_docs(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return documents in buckets that span components, with their count per ``component`` as ``members``."""
    assigned = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    assigned = assigned.select(
        "band", "doc_id", F.coalesce("root", "doc_id").alias("component")
    )
    buckets = SaltedGroups(assigned, ["band"], ["doc_id"])
    mixed_buckets = buckets.summary(
        is_mixed=F.min("component") < F.max("component")
    ).filter("is_mixed")
    docs = materialize(
        buckets.attach(mixed_buckets).select("doc_id", "component").distinct()
    )
    by_component = SaltedGroups(docs, ["component"], ["doc_id"])
    return by_component.attach(by_component.summary(members=F.count("*")))


def _find_components(
    texts: DataFrame, sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``(node, root)`` rows that map each non-root document to the smallest id in its component."""
    exact_duplicates = materialize(_find_identical_shingle_sets(sketches))
    members = materialize(
        _get_bucket_members(
            sketches.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
        )
    )
    candidate_docs = texts.join(
        members.select("doc_id").distinct(), "doc_id"
    ).distinct()
    candidate_docs = materialize(
        with_sketches(candidate_docs, similarity).drop("digest", "bands")
    )

    non_central_members = members.filter(F.col("doc_id") != F.col("other_id"))
    edges = _verify_candidate_pairs(
        non_central_members.select("doc_id", "other_id").distinct(),
        candidate_docs,
        similarity,
    )
    edges = materialize(connected_components(edges))
    unresolved = candidate_docs.select("doc_id", "text").join(
        _find_unresolved_docs(non_central_members, edges), "doc_id"
    )
    unresolved, n_unresolved = materialize_with_count(unresolved)
    if n_unresolved:
        candidate_pairs = find_cross_component_candidates(
            unresolved, similarity.shingle_words, similarity.fraction
        )
        edges = edges.union(
            _verify_candidate_pairs(candidate_pairs, candidate_docs, similarity)
        )
    return connected_components(
        edges.union(exact_duplicates.select("doc_id", "other_id"))
    )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group near duplicates, returning only ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    Words are separated by ASCII whitespace. A text without words or a row with a null id matches nothing
    and is kept. Rows that share an id are treated as one document, with the edges of all its texts.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(with_sketches(texts, similarity).drop("text"))
    components = _find_components(
        texts,
        sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)),
        similarity,
    )
    assigned = sketches.join(components.toDF("doc_id", "root"), "doc_id", "left")
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return assigned.select(
        "doc_id", "n_shingles", component_id, F.col("root").isNull().alias("kept")
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows of the documents that ``group_near_duplicates`` keeps.

    Rows that share an id are deduplicated to the one whose text sorts first. Rows with a null id are all kept.
    """
    duplicate_ids = (
        group_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    rank_col = unique_column_name(docs, "turn")
    deduped = docs.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduped = deduped.withColumn(
        rank_col,
        F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
        ),
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(
        deduped.filter(F.col(rank_col) == 1).drop(rank_col)
    )
