"""Approximate similarity self-join of unit vectors using locality-sensitive hashing (LSH).

A vector's hash code is the nearest of a set of random directions (based on Andoni et al.,
"Practical and optimal LSH for angular distance", 2015). Only vectors with the same codes in at least
one of several hash tables are compared. The probability of finding a pair depends only on its cosine
similarity, not on the rest of the data.

Each table receives only a quantized signature of one byte per element. The full vectors are joined
back only for pairs whose signatures show that they may reach the threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import rounded
from shelfrank.functions.vectors import dot
from shelfrank.operators.arrays import (
    as_binary_array,
    as_list_array,
    as_matrix,
    as_numpy,
    flatten_lists,
    chunk_slices,
)
from shelfrank.operators.search.cells import explode_cells, tile_cells
from shelfrank.operators.search.kernel import SCORE_RESOLUTION
from shelfrank.operators.skew import salted_lookup_joins
from shelfrank.scratch import materialize_with_count

# Target bucket size, at which comparing vectors costs about as much as shuffling them.
VECTORS_PER_BUCKET = 512

# Bounds on the number of random directions per hash code. More buckets require several codes per table.
MIN_DIRECTIONS = 16
MAX_DIRECTIONS = 256

# Number of random pairs sampled to estimate the collision probability.
TRIAL_PAIRS = 8_192

# Duplicates collide in every table. Each vector carries its buckets from the first N tables so later ones skip those pairs.
MAX_CARRIED_HASH_TABLES = 4

# A signature quantizes each element of a unit vector to the nearest multiple of 1 / QUANTIZATION_LEVELS.
QUANTIZATION_LEVELS = 127


@dataclass(frozen=True)
class HashTables:
    """``tables`` hash functions, each combining ``codes`` hash codes over ``directions`` random directions."""

    tables: int
    codes: int
    directions: int
    seed: int

    @classmethod
    def plan(
        cls, n_vectors: int, min_score: float, recall: float, seed: int
    ) -> "HashTables":
        """Plan enough tables for a pair with cosine ``min_score`` to share a bucket with probability ``recall``."""
        n_buckets = max(n_vectors / VECTORS_PER_BUCKET, MIN_DIRECTIONS)
        n_codes = max(math.ceil(math.log(n_buckets, MAX_DIRECTIONS)), 1)
        n_directions = round(n_buckets ** (1 / n_codes))

        # Random projections of two unit vectors are normally distributed, with correlation equal to their cosine.
        left_proj, noise = np.random.default_rng(seed).normal(
            size=(2, TRIAL_PAIRS, n_directions)
        )
        right_proj = min_score * left_proj + math.sqrt(1 - min_score**2) * noise
        collision_prob = (
            max(
                np.mean(left_proj.argmax(axis=1) == right_proj.argmax(axis=1)),
                1 / TRIAL_PAIRS,
            )
            ** n_codes
        )
        n_tables = (
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )
        return cls(n_tables, n_codes, n_directions, seed)

    def buckets(self, matrix: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Bucket ids are unique across tables."""
        rng = np.random.default_rng(self.seed)
        buckets = np.tile(np.arange(self.tables), (len(matrix), 1))
        for table in np.repeat(np.arange(self.tables), self.codes):
            nearest_direction = (
                matrix @ rng.normal(size=(matrix.shape[1], self.directions))
            ).argmax(axis=1)
            buckets[:, table] = buckets[:, table] * self.directions + nearest_direction
        return buckets

    def table_of(self, bucket: int) -> int:
        return bucket // self.directions**self.codes


def _dequantize_signatures(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the dequantized vectors and each one's contribution to the error bound of a dot product."""
    quantized = (
        np.frombuffer(b"".join(rows["signature"].to_pylist()), np.int8)
        .reshape(len(rows), -1)
        .astype(np.float32)
    )
    return quantized / QUANTIZATION_LEVELS, (np.abs(quantized) + 0.5).sum(axis=1) / (
        2 * QUANTIZATION_LEVELS**2
    )


def _find_new_candidate_pairs(
    left: pa.Table, right: pa.Table, hash_tables: HashTables, threshold: float
) -> pa.Table:
    """Return a tile's pairs that may reach ``threshold``, except those known to have collided in an earlier table."""
    results = [pa.schema({"id": pa.int64(), "rid": pa.int64()}).empty_table()]
    if not len(left) or not len(right):
        return results[0]
    ids = as_numpy(left["id"])
    rids = as_numpy(right["id"])
    (left_vectors, left_error), (right_vectors, right_error) = _dequantize_signatures(
        left
    ), _dequantize_signatures(right)
    left_buckets, right_buckets = (
        flatten_lists(side["cells"]).reshape(len(side), -1) for side in (left, right)
    )
    earlier_tables = range(
        min(hash_tables.table_of(left["cell"][0].as_py()), MAX_CARRIED_HASH_TABLES)
    )
    for chunk in chunk_slices(len(left), len(right), budget=1 << 17):
        row, column = np.nonzero(
            left_vectors[chunk] @ right_vectors.T + right_error
            >= threshold - left_error[chunk, None]
        )
        mask = ids[chunk][row] < rids[column]
        for table in earlier_tables:
            row, column = row[mask], column[mask]
            mask = left_buckets[chunk][row, table] != right_buckets[column, table]
        row, column = row[mask], column[mask]
        results.append(pa.table({"id": ids[chunk][row], "rid": rids[column]}))
    return pa.concat_tables(results).combine_chunks()


def find_similar_pairs_lsh(
    vectors: DataFrame, min_score: float, recall: float, seed: int
) -> DataFrame:
    """Return ``(id, rid, r)``, ``id < rid``, for unit vector pairs whose exact rounded cosine reaches ``min_score``.

    A pair exactly at ``min_score`` is found with probability ``recall``. Closer pairs are more likely to be
    found, and identical vectors always are. The result is deterministic for a given input and seed.
    """
    vectors, n_vectors = materialize_with_count(vectors)
    hash_tables = HashTables.plan(n_vectors, min_score, recall, seed)

    @F.arrow_udf("cells ARRAY<BIGINT>, signature BINARY")
    def hash_and_quantize(features: pa.Array) -> pa.Array:
        matrix = as_matrix(features)
        signatures = as_binary_array(
            np.rint(matrix * QUANTIZATION_LEVELS).astype(np.int8),
            np.ones(len(matrix), int),
        )
        return pa.StructArray.from_arrays(
            [as_list_array(hash_tables.buckets(matrix)), signatures],
            ["cells", "signature"],
        )

    def find_candidate_pairs(left: pa.Table, right: pa.Table) -> pa.Table:
        return _find_new_candidate_pairs(
            left, right, hash_tables, min_score - SCORE_RESOLUTION
        )

    hashed = explode_cells(
        vectors.select("id", hash_and_quantize("features").alias("summary")).select(
            "id", "summary.*"
        )
    )
    hashed = hashed.withColumn("cells", F.slice("cells", 1, MAX_CARRIED_HASH_TABLES))
    pairs = (
        tile_cells(hashed, hashed)
        .apply(find_candidate_pairs, "id BIGINT, rid BIGINT")
        .distinct()
    )
    pairs = salted_lookup_joins(
        pairs, {"id": vectors.toDF("id", "ours"), "rid": vectors.toDF("rid", "theirs")}
    )
    return pairs.select("id", "rid", rounded(dot("ours", "theirs")).alias("r")).filter(
        F.col("r") >= min_score
    )
