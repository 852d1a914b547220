"""Similarity search that is either exact or guaranteed to reach a given fraction of the optimal total score.

A candidate set that passes a size check is broadcast, and the queries are streamed against it. Larger
sets of dense vectors are compared in blocks or evenly sized tiles, each pair once: in fifty dimensions no
bound prunes enough pairs to justify an index. Sparse vectors are indexed by term: a first pass builds each
query's initial top-k list, whose k-th score prunes most other cells, and a second pass searches the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.operators.arrays import as_numpy, list_parent_indices
from shelfrank.operators.graph import contract_to_stars
from shelfrank.operators.ranking import build_paged_lists, with_reversed_pairs
from shelfrank.operators.search.cells import (
    build_cross_join_tiles,
    merge_top_k,
    search_cells,
    search_tiles,
    build_self_join_tiles,
)
from shelfrank.operators.search.kernel import (
    LISTS_SCHEMA,
    SCORE_RESOLUTION,
    MatchCriteria,
    match,
)
from shelfrank.operators.search.strips import (
    fits_in_one_band,
    search_blocks_paged,
    search_blocks,
)
from shelfrank.operators.search.terms import TermIndex
from shelfrank.scratch import materialize, materialize_with_metrics

PAIRS_SCHEMA = "id BIGINT, rid BIGINT, r DOUBLE"

# In the approximate search, if a term occurs in at most this many vectors, they are all compared pairwise.
APPROXIMATE_RARE_TERM_THRESHOLD = 32

BYTES_PER_ELEMENT = 8

# Indexing pays off sooner for sparse vectors, so they get only this fraction of the broadcast vector limit.
SPARSE_BROADCAST_SHARE = 0.25


def _is_sparse(vectors: DataFrame) -> bool:
    return "terms" in vectors.columns


@dataclass(frozen=True)
class Candidates:
    """Materialized vectors and their size metrics."""

    vectors: DataFrame
    count: int
    numbers: int
    n_bytes: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "Candidates":
        """Materialize the vectors, collecting row, element and byte counts during the write."""
        n_bytes = BYTES_PER_ELEMENT * (F.size("features") + 1)
        if _is_sparse(vectors):
            n_bytes += F.octet_length(F.col("terms").cast("string"))
        vectors, totals = materialize_with_metrics(
            vectors, F.count("*"), F.sum(F.size("features")), F.sum(n_bytes)
        )
        return cls(vectors, *(total or 0 for total in totals))

    @property
    def fit_broadcast(self) -> bool:
        """Whether the vectors are within the broadcast row and byte limits."""
        max_vectors = limits.BROADCAST_VECTORS.of(self.vectors) * (
            SPARSE_BROADCAST_SHARE if _is_sparse(self.vectors) else 1
        )
        return self.count <= max_vectors and self.n_bytes <= limits.BROADCAST_BYTES.of(
            self.vectors
        )

    def index(self, rare_term_threshold: int | None = None) -> TermIndex:
        """Build a term index over the sparse vectors."""
        return TermIndex(self.vectors, self.count, self.numbers, rare_term_threshold)


def _search_broadcast(
    queries: DataFrame,
    candidates: Candidates,
    criteria: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    # Combine into one chunk so that tasks can read the values without copying them.
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        candidates.vectors.toArrow().combine_chunks()
    )
    if excluded is not None:
        # Keep only exclusions that refer to a candidate, so each query's set is bounded by the broadcast size.
        relevant_exclusions = excluded.join(
            F.broadcast(candidates.vectors.select(F.col("id").alias("rid"))),
            "rid",
            "left_semi",
        )
        queries = queries.join(
            relevant_exclusions.groupBy("id").agg(
                F.collect_set("rid").alias("excluded")
            ),
            "id",
            "left",
        )
    # Partition by a hash of the id: after a join on id, Spark would skip a shuffle on id and size the tasks by bytes.
    queries = queries.repartition(
        limits.round_up_to_cores(queries, limits.get_task_count(queries)),
        F.xxhash64("id"),
    )
    return queries.mapInArrow(
        lambda batches: match(batches, broadcast_candidates.value, criteria),
        LISTS_SCHEMA,
    )


def _search_first_pass(
    index: TermIndex,
    queries: DataFrame,
    criteria: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Build initial top-k lists at a cost linear in the number of queries."""
    return materialize(
        merge_top_k(
            search_cells(*index.first_look(queries), criteria, excluded), criteria.k
        )
    )


def _refine_matches(
    index: TermIndex,
    queries: DataFrame,
    initial_lists: DataFrame,
    threshold: Column,
    criteria: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Refine ``initial_lists`` with all matches that reach ``threshold``, an expression over their ``recs``."""
    thresholds = initial_lists.select(
        "id", (threshold - SCORE_RESOLUTION).alias("floor")
    )
    bounded_queries = queries.join(thresholds, "id", "left").withColumn(
        "floor", F.greatest("floor", F.lit(criteria.floor))
    )
    return merge_top_k(
        initial_lists.union(
            search_cells(*index.remainder(bounded_queries), criteria, excluded)
        ),
        criteria.k,
    )


def brute_force_top_k(
    queries: DataFrame,
    candidates: Candidates,
    criteria: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Like ``find_top_k_matches``, but without an index. Also suits sparse queries with many common terms."""
    if candidates.fit_broadcast:
        return _search_broadcast(queries, candidates, criteria, excluded)
    if not _is_sparse(queries):
        # Dense vectors are already stored, and too large to copy just for a count.
        return search_blocks(
            queries,
            queries.count(),
            candidates.vectors,
            candidates.count,
            criteria,
            excluded,
        )
    query_set = candidates if queries is candidates.vectors else Candidates.of(queries)
    return search_blocks(
        query_set.vectors,
        query_set.count,
        candidates.vectors,
        candidates.count,
        criteria,
        excluded,
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: Candidates,
    criteria: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``criteria.k`` matches as ``(id, recs)``, omitting queries with no match.

    ``excluded`` holds ``(id, rid)`` pairs to leave out of the results, any number of them per query.
    Dense queries may include a ``floor`` column, a score below which matches are not needed.
    """
    if candidates.fit_broadcast or not _is_sparse(queries):
        return brute_force_top_k(queries, candidates, criteria, excluded)
    query_set = candidates if queries is candidates.vectors else Candidates.of(queries)
    index = candidates.index()
    queries = query_set.vectors
    initial_lists = _search_first_pass(index, queries, criteria, excluded)
    return _refine_matches(
        index,
        queries,
        initial_lists,
        F.get("recs.r", criteria.k - 1),
        criteria,
        excluded,
    )


def find_nearest_neighbours(
    vectors: DataFrame, criteria: MatchCriteria, excluded: DataFrame | None = None
) -> DataFrame:
    """Run ``find_top_k_matches`` with ``vectors`` as both the queries and the candidates."""
    candidates = Candidates.of(vectors)
    return find_top_k_matches(candidates.vectors, candidates, criteria, excluded)


def find_approximate_neighbours(
    vectors: DataFrame, k: int, approximation_ratio: float
) -> DataFrame:
    """Like ``find_nearest_neighbours``, but each list need only reach ``approximation_ratio`` of the optimal total score.

    The second pass uses a higher threshold, and so searches fewer cells: the highest threshold at which a
    list would still meet the ratio even if all its weaker entries could be replaced by scores just below it.
    The neighbours selected do not depend on any limit or setting.
    """
    candidates = Candidates.of(vectors)
    criteria = MatchCriteria(k, skip_self=True)
    index = candidates.index(APPROXIMATE_RARE_TERM_THRESHOLD)
    queries = candidates.vectors
    scores = [F.coalesce(F.get("recs.r", rank), F.lit(0.0)) for rank in range(k)]
    max_optimal_total = sum(scores) / approximation_ratio
    thresholds = [
        (max_optimal_total - sum(scores[:n_retained])) / (k - n_retained)
        for n_retained in range(k)
    ]
    return _refine_matches(
        index,
        queries,
        _search_first_pass(index, queries, criteria),
        F.array_min(F.array(*thresholds)),
        criteria,
    )


def _threshold_criteria(min_score: float) -> MatchCriteria:
    return MatchCriteria(k=None, least=min_score, round_scores=True, skip_self=True)


def _find_tile_pairs(
    left: pa.Table, right: pa.Table, min_score: float
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs in a self-join tile that reach ``min_score``, each once and with the lower id first."""
    for match_lists in match([left], right, _threshold_criteria(min_score)):
        ids = as_numpy(match_lists["id"])[list_parent_indices(match_lists["recs"])]
        rids, scores = map(as_numpy, match_lists["recs"].flatten().flatten())
        pairs = pa.record_batch(
            {"id": np.minimum(ids, rids), "rid": np.maximum(ids, rids), "r": scores}
        )
        yield (
            pairs.filter(ids < rids)
            if left["_left_strip"][0] == left["_right_strip"][0]
            else pairs
        )


def _find_pairs_tiled(candidates: Candidates, min_score: float) -> DataFrame:
    schema = pa.schema({"id": pa.int64(), "rid": pa.int64(), "r": pa.float64()})
    tiles = build_self_join_tiles(candidates.vectors, candidates.count)
    return tiles.apply(
        lambda left, right: pa.Table.from_batches(
            _find_tile_pairs(left, right, min_score), schema
        ),
        PAIRS_SCHEMA,
    )


def find_similar_pairs(vectors: DataFrame, min_score: float) -> DataFrame:
    """Return ``(id, rid, r)``, ``id < rid``, for all dense vector pairs whose rounded score reaches ``min_score``."""
    return _find_pairs_tiled(Candidates.of(vectors), min_score)


def find_matches_above_threshold(
    queries: DataFrame, vectors: DataFrame, min_score: float
) -> DataFrame:
    """Return ``(id, rid, r)`` for each dense query and all other ``vectors`` whose rounded score reaches ``min_score``."""
    query_set = Candidates.of(queries)
    candidates = Candidates.of(vectors)
    tiles = build_cross_join_tiles(
        query_set.vectors, query_set.count, candidates.vectors, candidates.count
    )
    return search_tiles(tiles, _threshold_criteria(min_score)).select(
        "id", F.inline("recs")
    )


def find_spanning_edges(vectors: DataFrame, min_score: float) -> DataFrame:
    """Return edges with the same connected components as ``find_similar_pairs``, at most one per vector per tile."""

    def contract_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        edges = np.empty((2, 0), np.int64)
        for pairs in _find_tile_pairs(left, right, min_score):
            edges = contract_to_stars(
                np.hstack([edges, [as_numpy(pairs["id"]), as_numpy(pairs["rid"])]])
            )
        return pa.table(list(edges), ["id", "rid"])

    candidates = Candidates.of(vectors)
    return build_self_join_tiles(candidates.vectors, candidates.count).apply(
        contract_tile, "id BIGINT, rid BIGINT"
    )


def build_paged_neighbour_lists(vectors: DataFrame, min_score: float) -> DataFrame:
    """Return the pairs from ``find_similar_pairs``, in both directions, as paged lists ``(id, first_rank, recs)``."""
    candidates = Candidates.of(vectors)
    if candidates.fit_broadcast and candidates.count <= limits.LIST_PAGE_ENTRIES.of(
        vectors
    ):
        match_lists = _search_broadcast(
            candidates.vectors, candidates, _threshold_criteria(min_score)
        )
        return match_lists.select("id", F.lit(1).alias("first_rank"), "recs")
    if fits_in_one_band(vectors, candidates.count):
        return search_blocks_paged(
            candidates.vectors, candidates.count, _threshold_criteria(min_score)
        )
    return build_paged_lists(
        with_reversed_pairs(_find_pairs_tiled(candidates, min_score))
    )
