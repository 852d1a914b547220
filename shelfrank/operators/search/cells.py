"""Co-locate queries and candidates in tiles, either as a full cross join or grouped by index cell."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.operators.ranking import collect_lists, top_k
from shelfrank.operators.search.kernel import LISTS_SCHEMA, MatchCriteria, match_table
from shelfrank.operators.skew import GroupSizes, Tiles, salted_join, build_group_tiles
from shelfrank.operators.vectors import limit_duplicate_vectors
from shelfrank.scratch import materialize
from shelfrank.session import run_concurrently

# Small searches shrink their tiles to reach TILES_PER_CORE, but not below MIN_TILE_FRACTION of the size limit.
MIN_TILE_FRACTION = 0.125
TILES_PER_CORE = 8

# Ratio of candidates to queries in a tile. Tiles hold fewer queries because each one produces an output list.
CANDIDATES_PER_QUERY = 4


def explode_cells(vectors: DataFrame) -> DataFrame:
    """Explode ``cells`` to one row per vector and cell, materializing first so they are computed only once."""
    repartitioned = materialize(
        vectors.repartition(limits.get_task_count(vectors), "id")
    )
    return repartitioned.withColumn("cell", F.explode("cells"))


def _tile_rows(vectors: DataFrame, n_pairs: float) -> int:
    """Choose the most vectors per tile side that keeps all cores busy, since smaller tiles replicate more rows."""
    max_rows = limits.SEARCH_TILE_ROWS.of(vectors)
    target_rows = math.sqrt(n_pairs / (TILES_PER_CORE * limits.get_core_count(vectors)))
    return math.ceil(min(max(target_rows, MIN_TILE_FRACTION * max_rows), max_rows))


def tile_cells(left: DataFrame, right: DataFrame) -> Tiles:
    """Build per-cell tiles from the output of ``explode_cells``."""
    sizes = GroupSizes.of(left, right, ["cell"])
    return build_group_tiles(
        left, right, ["cell"], ["id"], _tile_rows(left, sizes.pairs), sizes
    )


def _hash_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _build_block_tiles(left: DataFrame, right: DataFrame, n_tiles: int) -> Tiles:
    return Tiles(
        left,
        right,
        ["_left_strip", "_right_strip"],
        min(limits.round_up_to_cores(left, n_tiles), limits.MAX_TASKS),
    )


def build_cross_join_tiles(
    queries: DataFrame, n_queries: int, candidates: DataFrame, n_candidates: int
) -> Tiles:
    """Build evenly sized tiles that cover every query-candidate pair exactly once."""
    tile_size = _tile_rows(queries, n_queries * n_candidates / CANDIDATES_PER_QUERY)
    n_left_blocks = n_queries // tile_size + 1
    n_right_blocks = n_candidates // (CANDIDATES_PER_QUERY * tile_size) + 1
    left = queries.withColumn("_left_strip", _hash_block_id(n_left_blocks)).withColumn(
        "_right_strip", _explode_block_ids(0, n_right_blocks - 1)
    )
    right = candidates.withColumn("_right_strip", _hash_block_id(n_right_blocks))
    return _build_block_tiles(
        left,
        right.withColumn("_left_strip", _explode_block_ids(0, n_left_blocks - 1)),
        n_left_blocks * n_right_blocks,
    )


def build_self_join_tiles(vectors: DataFrame, n_vectors: int) -> Tiles:
    """Build one tile per unordered pair of vector blocks, including each block paired with itself."""
    n_blocks = n_vectors // _tile_rows(vectors, n_vectors**2 / 2) + 1
    block_id = _hash_block_id(n_blocks)
    left = vectors.withColumn("_left_strip", block_id).withColumn(
        "_right_strip", _explode_block_ids(block_id, n_blocks - 1)
    )
    right = vectors.withColumn("_right_strip", block_id).withColumn(
        "_left_strip", _explode_block_ids(0, block_id)
    )
    return _build_block_tiles(left, right, n_blocks * (n_blocks + 1) // 2)


def _with_exclusions(tiles: Tiles, excluded: DataFrame) -> Tiles:
    """Attach each query's excluded ids per tile, limited to that tile's candidates."""
    candidate_tiles = tiles.right.select(
        F.col("id").alias("rid"), *tiles.right_keys
    ).distinct()
    join_keys = ["id", *tiles.right_keys]
    tile_exclusions = (
        salted_join(excluded, candidate_tiles, ["rid"])
        .groupBy(*join_keys)
        .agg(F.collect_set("rid").alias("excluded"))
    )
    return replace(tiles, left=tiles.left.join(tile_exclusions, join_keys, "left"))


def build_cell_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    criteria: MatchCriteria,
    excluded: DataFrame | None = None,
) -> Tiles:
    """Build tiles that pair each query with the candidates sharing any of its ``cells``."""
    if criteria.k and excluded is None:
        # Identical vectors tie, so only the lowest ids can rank. Keep k, plus one in case a query excludes itself.
        candidates = limit_duplicate_vectors(candidates, "id", criteria.k + 1)
    left, right = run_concurrently(
        queries.sparkSession,
        lambda: explode_cells(queries),
        lambda: explode_cells(candidates),
    )
    tiles = tile_cells(left.drop("cells"), right.drop("cells"))
    return tiles if excluded is None else _with_exclusions(tiles, excluded)


def search_tiles(tiles: Tiles, criteria: MatchCriteria) -> DataFrame:
    """Return one ``(id, recs)`` list for each query and tile with a match that meets ``criteria``."""
    return tiles.apply(
        lambda queries, candidates: match_table(queries, candidates, criteria),
        LISTS_SCHEMA,
    )


def search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    criteria: MatchCriteria,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Run ``build_cell_tiles``, then ``search_tiles``. A pair sharing multiple cells appears in multiple lists."""
    return search_tiles(
        build_cell_tiles(queries, candidates, criteria, excluded), criteria
    )


def merge_top_k(lists: DataFrame, k: int) -> DataFrame:
    """Merge partial lists into one top-``k`` list per query, keeping the highest score for duplicate matches."""
    matches = (
        lists.select("id", F.inline("recs"))
        .groupBy("id", "rid")
        .agg(F.max("r").alias("r"))
    )
    return collect_lists(top_k(matches, ["id"], k), "id")
