"""Brute-force search that scores all query-candidate pairs without replicating either side per tile.

Both sides are hash-partitioned once into *blocks*: single rows holding a bounded number of serialized vectors.
Each task keeps one query block and its running results, and streams through a *band* of candidate blocks.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.operators.arrays import as_numpy
from shelfrank.operators.ranking import best_of
from shelfrank.operators.search.kernel import (
    LISTS_SCHEMA,
    PAGES_SCHEMA,
    SCORE_RESOLUTION,
    Matcher,
    Matches,
    MatchCriteria,
)
from shelfrank.operators.skew import filter_by_keys
from shelfrank.scratch import checkpoint, materialize

BLOCKS_PER_BAND = 64

# Approximate number of vectors sampled from each block and searched against it to size tasks for uncapped lists.
PROBES_PER_BLOCK = 512


def _serialize_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(pa.concat_batches(batches))
        yield pa.record_batch({"strip": [sink.getvalue().to_pybytes()]})


def _deserialize_block(block: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(block.as_buffer()).read_next_batch()


def _to_serialized_blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    partitioned = vectors.repartitionById(
        n_blocks, F.pmod(F.hash("id"), F.lit(n_blocks))
    )
    return partitioned.mapInArrow(_serialize_block, "strip BINARY")


def _cross_join_blocks(
    query_blocks: DataFrame, candidate_blocks: DataFrame
) -> DataFrame:
    """Cross join the blocks, with one task per query block. Every task reads all candidate blocks."""
    # Unlike a broadcast join, this hint gives each query block its own task.
    return (
        candidate_blocks.coalesce(1)
        .toDF("candidates")
        .crossJoin(query_blocks.toDF("queries").hint("shuffle_replicate_nl"))
    )


def _search_band(
    batches: Iterable[pa.RecordBatch], criteria: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield top-k lists from rows sharing one query block. A full list sets the minimum score for later blocks."""
    queries, top_matches, pending = None, Matches.none(), []
    for batch in batches:
        for query_block, candidate_block in zip(batch["queries"], batch["candidates"]):
            if queries is None:
                queries = _deserialize_block(query_block)
                min_scores = np.full(len(queries), criteria.floor)
                if "floor" in queries.column_names:
                    min_scores = np.maximum(min_scores, as_numpy(queries["floor"]))
                    queries = queries.drop_columns("floor")
            pending += Matcher(_deserialize_block(candidate_block), criteria).matches(
                queries.append_column("floor", pa.array(min_scores))
            )
            if 2 * sum(len(matches.r) for matches in pending) > len(top_matches.r):
                top_matches, pending = (
                    Matches.best_of([top_matches, *pending], criteria.k),
                    [],
                )
                kth_best = top_matches.take(top_matches.places() == criteria.k - 1)
                min_scores[kth_best.query] = np.maximum(
                    kth_best.r - 2 * SCORE_RESOLUTION, min_scores[kth_best.query]
                )
    if queries is not None:
        yield Matches.best_of([top_matches, *pending], criteria.k).as_lists(
            as_numpy(queries["id"])
        )


def _merge_partial_lists(partial_lists: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial lists, which cover disjoint candidates, into one top-k list."""
    return partial_lists.groupBy("id").agg(
        best_of(F.flatten(F.collect_list("recs")), k).alias("recs")
    )


def search_blocks(
    queries: DataFrame,
    n_queries: int,
    candidates: DataFrame,
    n_candidates: int,
    criteria: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each query's top ``criteria.k`` matches as ``(id, recs)``. Both sides are read once per band."""
    block_size = limits.SEARCH_TILE_ROWS.of(queries)
    n_bands = max(math.ceil(n_candidates / (BLOCKS_PER_BAND * block_size)), 1)
    n_query_blocks = limits.round_up_to_cores(queries, n_queries / block_size)
    n_band_blocks = n_candidates // (n_bands * block_size) + 1

    def hash_to_band(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n_bands))

    if excluded is None:
        query_blocks = _to_serialized_blocks(queries, n_query_blocks)
        query_blocks_by_band = [
            query_blocks if n_bands == 1 else checkpoint(query_blocks)
        ] * n_bands
    else:
        # Keep only exclusions that refer to candidates, so each query's exclusion set is bounded by the band size.
        excluded_candidates = filter_by_keys(
            excluded, candidates.select(F.col("id").alias("rid"))
        )
        grouped = excluded_candidates.groupBy("id", hash_to_band("rid").alias("band"))
        exclusions = materialize(grouped.agg(F.collect_set("rid").alias("excluded")))
        exclusions_by_band = (
            exclusions.filter(F.col("band") == band).drop("band")
            for band in range(n_bands)
        )
        query_blocks_by_band = [
            checkpoint(
                _to_serialized_blocks(queries.join(df, "id", "left"), n_query_blocks)
            )
            for df in exclusions_by_band
        ]

    def search(band: int) -> DataFrame:
        candidate_blocks = checkpoint(
            _to_serialized_blocks(
                candidates.filter(hash_to_band("id") == band), n_band_blocks
            )
        )
        return _cross_join_blocks(
            query_blocks_by_band[band], candidate_blocks
        ).mapInArrow(lambda batches: _search_band(batches, criteria), LISTS_SCHEMA)

    partial_lists = reduce(DataFrame.union, map(search, range(n_bands)))
    return (
        partial_lists
        if n_bands == 1
        else _merge_partial_lists(partial_lists, criteria.k)
    )


def _estimate_match_rates(
    batches: Iterable[pa.RecordBatch], criteria: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Estimate the fraction of pairs within each block that satisfy ``criteria``."""
    for block in (
        _deserialize_block(serialized)
        for batch in batches
        for serialized in batch["strip"]
    ):
        probes = block.take(
            np.arange(0, len(block), math.ceil(len(block) / PROBES_PER_BLOCK))
        )
        n_matches = sum(
            len(matches.r) for matches in Matcher(block, criteria).matches(probes)
        )
        yield pa.record_batch({"rate": [n_matches / (len(probes) * len(block))]})


def _search_pages(
    batches: Iterable[pa.RecordBatch], criteria: MatchCriteria, page_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield complete, paginated match lists from rows sharing one query block."""
    queries, matches = None, []
    for batch in batches:
        for query_block, candidate_block in zip(batch["queries"], batch["candidates"]):
            if queries is None:
                queries = _deserialize_block(query_block)
            matches += Matcher(_deserialize_block(candidate_block), criteria).matches(
                queries
            )
    if queries is not None:
        yield Matches.best_of(matches, None).as_pages(
            as_numpy(queries["id"]), page_size
        )


def fits_in_one_band(vectors: DataFrame, n_vectors: int) -> bool:
    """Return whether a single task can process all ``n_vectors`` vectors, one block at a time."""
    return n_vectors <= BLOCKS_PER_BAND * limits.SEARCH_TILE_ROWS.of(vectors)


def search_blocks_paged(
    vectors: DataFrame, n_vectors: int, criteria: MatchCriteria
) -> DataFrame:
    """Return all matches within ``vectors`` as pages ``(id, first_rank, recs)``. Requires ``fits_in_one_band``.

    Each list is built entirely within one task, so matches are never shuffled. The higher the
    estimated match count, the fewer queries each task receives.
    """
    n_blocks = n_vectors // limits.SEARCH_TILE_ROWS.of(vectors) + 1
    page_size = limits.LIST_PAGE_ENTRIES.of(vectors)
    candidate_blocks = checkpoint(_to_serialized_blocks(vectors, n_blocks))
    match_rates = candidate_blocks.mapInArrow(
        lambda batches: _estimate_match_rates(batches, criteria), "rate DOUBLE"
    )
    estimated_matches = (match_rates.agg(F.avg("rate")).first()[0] or 0) * n_vectors**2
    n_tasks = max(n_blocks, estimated_matches / limits.LIST_TASK_ENTRIES.of(vectors))
    query_blocks = _to_serialized_blocks(
        vectors, min(limits.round_up_to_cores(vectors, n_tasks), limits.MAX_TASKS)
    )
    return _cross_join_blocks(query_blocks, candidate_blocks).mapInArrow(
        lambda batches: _search_pages(batches, criteria, page_size), PAGES_SCHEMA
    )
