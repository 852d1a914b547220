"""Inverted index that assigns sparse unit vectors to cells by shared term.

Vectors that share a rare term are always compared. That would be quadratic for common terms, so those
pairs are pruned with an upper bound (after Anastasiu and Karypis, "L2AP", 2014). A vector's *prefix norm*
at a term (the ``reach`` column) is its L2 norm over that term and all more frequent ones. Two vectors score
at most the product of their prefix norms at the rarest term they share, so a query probes only the
prefix norm bands that can contain a match.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank import limits
from shelfrank.operators.ranking import top_k
from shelfrank.operators.skew import salted_join
from shelfrank.scratch import materialize

# A term is rare if its document frequency exceeds neither this count nor this fraction of the tile size.
RARE_TERM_THRESHOLD = 512
RARE_TILE_SHARE = 0.125

# Number of common terms each query probes in the first pass, in descending order of weight.
FIRST_COMMON_TERMS = 2

BANDS_PER_HALVING = 4
LAST_BAND = 40

# Sending a query to one more cell costs about as much as scoring it against this fraction of a tile.
VISIT_TILE_SHARE = 0.5

# The cell containing every candidate, for queries with so many terms that a full scan is cheaper.
WHOLE_INDEX = 0


def _to_postings(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode sparse vectors into one ``(id, term, weight)`` row per entry."""
    return vectors.select(
        "id",
        *extra_cols,
        F.inline(F.arrays_zip("terms", "features")).alias("term", "weight")
    )


def _collect_cells(bands: Column) -> Column:
    """Return an aggregate expression that collects the cell IDs for the given bands of each of a vector's terms."""
    return F.flatten(
        F.collect_list(F.transform(bands, lambda band: F.xxhash64("term", band)))
    )


def _postings_to_vectors(
    postings: DataFrame, cells: Column, *extra_cols: str
) -> DataFrame:
    """Group postings back into vectors (the inverse of ``_to_postings``) and add the ``cells`` aggregate."""
    entries = F.sort_array(F.collect_list(F.struct("term", "weight")))
    return postings.groupBy("id", *extra_cols).agg(
        entries["term"].alias("terms"),
        entries["weight"].alias("features"),
        cells.alias("cells"),
    )


class TermIndex:
    """Two-pass inverted index. Both passes return the queries and candidates with their assigned ``cells``."""

    def __init__(
        self,
        candidates: DataFrame,
        n_candidates: int,
        n_postings: int,
        rare_threshold: int | None = None,
    ):
        """Index ``n_candidates`` vectors with ``n_postings`` entries in total.

        Setting ``rare_threshold`` makes the first-pass results independent of the tile size.
        """
        self._candidates = candidates
        self._count = n_candidates
        self._tile_rows = limits.SEARCH_TILE_ROWS.of(candidates)
        self._rare_uses = rare_threshold or min(
            math.ceil(RARE_TILE_SHARE * self._tile_rows), RARE_TERM_THRESHOLD
        )
        doc_frequencies = (
            _to_postings(candidates).groupBy("term").agg(F.count("*").alias("uses"))
        )
        self._common = materialize(
            doc_frequencies.filter(F.col("uses") > self._rare_uses)
        )
        # Hash terms into buckets for the first pass, so that each cell is large enough to justify its overhead.
        self._pool = F.pmod(
            F.xxhash64("term"),
            F.lit(
                n_postings
                // (RARE_TERM_THRESHOLD if rare_threshold else self._rare_uses)
                + 1
            ),
        )

    def first_look(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Assign first-pass cells: all postings of a query's rare terms, and the top-weighted ones of its top common terms."""
        is_rare = F.isnull("uses")
        common_terms = F.collect_list(
            F.when(~is_rare, F.struct("weight", self._pool.alias("pool")))
        )
        top_common_cells = F.slice(
            F.sort_array(common_terms, asc=False)["pool"], 1, FIRST_COMMON_TERMS
        )
        cells = F.array_union(
            F.collect_set(F.when(is_rare, self._pool)), top_common_cells
        )
        query_cells = (
            salted_join(_to_postings(queries), self._common, ["term"], "left")
            .groupBy("id")
            .agg(cells.alias("cells"))
        )

        top_postings = top_k(
            _to_postings(self._candidates),
            ["term"],
            self._rare_uses,
            [F.desc("weight"), F.col("id")],
        )
        candidate_cells = top_postings.groupBy("id").agg(
            F.collect_set(self._pool).alias("cells")
        )
        return queries.join(query_cells, "id"), self._candidates.join(
            candidate_cells, "id"
        )

    def remainder(self, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Assign second-pass cells: candidates that could reach a query's ``floor`` score on common terms alone.

        Vectors are restricted to their common terms. This underestimates the score of pairs that also
        share a rare term, but the first pass already scores those exactly.
        """
        full_scan_cells = F.array(F.lit(WHOLE_INDEX))
        min_prefix_norm = F.col("floor") / F.col("reach")
        bands = F.when(
            min_prefix_norm <= 1, F.sequence(F.lit(0), self._band(min_prefix_norm))
        )
        probe_cost = F.sum(
            F.col("uses") + VISIT_TILE_SHARE * self._tile_rows * F.array_size(bands)
        )
        full_scan_cost = self._count + VISIT_TILE_SHARE * max(
            self._count, self._tile_rows
        )
        query_cells = F.when(probe_cost > full_scan_cost, full_scan_cells).otherwise(
            _collect_cells(bands)
        )
        candidate_cells = F.concat(
            _collect_cells(F.array(self._band(F.col("reach")))), full_scan_cells
        )

        routed_queries = _postings_to_vectors(
            self._reaches(queries, "floor"), query_cells, "floor"
        ).filter(F.size("cells") > 0)
        return routed_queries, _postings_to_vectors(
            self._reaches(self._candidates), candidate_cells
        )

    def _reaches(self, vectors: DataFrame, *extra_cols: str) -> DataFrame:
        """Return common-term postings with their document frequency (``uses``) and prefix norm (``reach``)."""
        common_postings = salted_join(
            _to_postings(vectors, *extra_cols), self._common, ["term"]
        ).filter(F.col("weight") > 0)
        prefix_window = (
            Window.partitionBy("id")
            .orderBy(F.desc("uses"), "term")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return common_postings.withColumn(
            "reach", F.sqrt(F.sum(F.col("weight") ** 2).over(prefix_window))
        )

    def _band(self, prefix_norm: Column) -> Column:
        """Map a prefix norm to its band. Band 0 holds the largest norms, and any posting list that fits in one tile."""
        band = F.greatest(
            F.least(
                F.floor(-BANDS_PER_HALVING * F.log2(prefix_norm)), F.lit(LAST_BAND)
            ),
            F.lit(0),
        )
        return F.when(F.col("uses") > self._tile_rows, band).otherwise(0).cast("int")
