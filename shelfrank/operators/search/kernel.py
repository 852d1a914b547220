"""Per-task search kernel that matches a bounded set of queries against a bounded set of candidates."""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank import schemas
from shelfrank.functions.numbers import DECIMALS
from shelfrank.operators.arrays import (
    as_lists,
    as_numpy,
    list_parent_indices,
    flatten_lists,
    chunk_slices,
)
from shelfrank.operators.search.scorers import (
    CANDIDATE_BLOCK_SIZE,
    GROUP_SIZE,
    DenseScorer,
    ArrowRows,
    FilteredMatches,
    SparseScorer,
)
from shelfrank.operators.search.screen import PACKED_FIELDS

LISTS_SCHEMA = f"id BIGINT, recs {schemas.RECS}"
PAGES_SCHEMA = f"id BIGINT, first_rank INT, recs {schemas.RECS}"

# Scores this close may round to the same value, so pruning bounds must not separate them.
SCORE_RESOLUTION = 10.0**-DECIMALS

# Values for ``MatchCriteria.least``.
MIN_POSITIVE_SCORE = sys.float_info.min
NO_MIN_SCORE = -sys.float_info.max

# To bound the k-th best score, groups are max-pooled into this many lanes per top-k entry, plus a few spare.
LANES_PER_ENTRY = 8
SPARE_LANES = 32

# Queries are scored in batches that stay within both limits.
QUERY_BATCH_SIZE = 256
MAX_APPROXIMATE_SCORES = 1 << 24

# Minimum number of queries in a batch that justifies quantizing the candidates for the prefilter.
MIN_PREFILTER_SIZE = 2_048

# A shortlist larger than this, which requires many tied scores, is reduced to the top k before the next block.
MOST_CONTENDERS = 1 << 19


@dataclass(frozen=True)
class MatchCriteria:
    """Selects the top ``k`` matches, or all if ``k`` is None, with a minimum score of ``least``.

    With ``round_scores``, scores are rounded before they are compared and returned.
    """

    k: int | None
    least: float = MIN_POSITIVE_SCORE
    round_scores: bool = False
    skip_self: bool = False

    @property
    def floor(self) -> float:
        """Lower bound on the unrounded score of any qualifying match."""
        if not self.round_scores:
            return self.least
        return (
            max(self.least, SCORE_RESOLUTION) if self.least > 0 else self.least
        ) - 0.6 * SCORE_RESOLUTION


def _round_scores(r: np.ndarray) -> np.ndarray:
    return np.floor(r * 10.0**DECIMALS + 0.5) / 10.0**DECIMALS


def _argsort_matches(
    query: np.ndarray, neg_score: np.ndarray, rid: np.ndarray
) -> np.ndarray:
    """Return indices that sort by ``(query, neg_score, rid)``. Multi-key sorting is slow, so it is used only for ties."""
    order = np.argsort(neg_score)
    order = order[
        np.argsort(
            query[order].astype(np.min_scalar_type(query.max(initial=0))), kind="stable"
        )
    ]
    query, neg_score = query[order], neg_score[order]
    is_tie = (query[1:] == query[:-1]) & (neg_score[1:] == neg_score[:-1])
    tie_idx = np.flatnonzero(np.r_[is_tie, False] | np.r_[False, is_tie])
    order[tie_idx] = order[
        tie_idx[np.lexsort((rid[order[tie_idx]], neg_score[tie_idx], query[tie_idx]))]
    ]
    return order


class Matches(NamedTuple):
    """Parallel arrays holding each match's query index, candidate id and score."""

    query: np.ndarray
    rid: np.ndarray
    r: np.ndarray

    @classmethod
    def none(cls) -> "Matches":
        return cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))

    @classmethod
    def best_of(cls, parts: Iterable["Matches"], k: int | None) -> "Matches":
        """Merge ``parts`` into each query's top ``k`` matches (all if ``k`` is None), sorted by query and rank."""
        combined = cls(*map(np.concatenate, zip(*parts)))
        ranked = combined.take(
            _argsort_matches(combined.query, -_round_scores(combined.r), combined.rid)
        )
        return ranked.take(ranked.places() < k) if k else ranked

    def take(self, selection: np.ndarray) -> "Matches":
        return Matches(*(column[selection] for column in self))

    def places(self) -> np.ndarray:
        """Return each match's zero-based rank within its query."""
        return np.arange(len(self.query)) - np.searchsorted(self.query, self.query)

    def as_lists(self, query_ids: np.ndarray) -> pa.RecordBatch:
        matched_queries, lengths = np.unique_counts(self.query)
        recs = pa.StructArray.from_arrays([self.rid, self.r], ["rid", "r"])
        return pa.record_batch(
            {"id": query_ids[matched_queries], "recs": as_lists(recs, lengths)}
        )

    def as_pages(self, query_ids: np.ndarray, size: int) -> pa.RecordBatch:
        """Paginate the match lists into rows of at most ``size`` entries."""
        ranks = self.places().astype(np.int32)
        page_starts = np.flatnonzero(ranks % size == 0)
        recs = pa.StructArray.from_arrays([self.rid, self.r], ["rid", "r"])
        pages = as_lists(recs, np.diff(page_starts, append=len(ranks)))
        return pa.record_batch(
            {
                "id": query_ids[self.query[page_starts]],
                "first_rank": ranks[page_starts] + 1,
                "recs": pages,
            }
        )


class Matcher:
    """Searches a fixed candidate set for matches that meet the criteria.

    Queries may include an ``excluded`` column of candidate ids to leave out, and a ``floor`` column
    with a per-query minimum score.
    """

    def __init__(self, candidates: ArrowRows, criteria: MatchCriteria):
        self._wanted = criteria
        self._scorer = (
            SparseScorer if "terms" in candidates.column_names else DenseScorer
        )(candidates)
        self._ids = as_numpy(candidates["id"])[self._scorer.order]
        self._copies = self._scorer.earlier_copies[self._scorer.order]
        self._by_id = np.argsort(self._ids)
        self._blocks = chunk_slices(len(candidates), 1, CANDIDATE_BLOCK_SIZE)
        self._lanes = (
            LANES_PER_ENTRY * min(criteria.k or 1, len(candidates)) + SPARE_LANES
        )
        self._slab_queries = min(
            max(MAX_APPROXIMATE_SCORES // max(self._scorer.width, self._lanes), 1),
            QUERY_BATCH_SIZE,
        )
        if not criteria.k:
            self._slab_queries = min(
                max(MAX_APPROXIMATE_SCORES // len(candidates), 1), self._slab_queries
            )
        self._workspace = np.empty(
            (CANDIDATE_BLOCK_SIZE + GROUP_SIZE) * self._slab_queries, np.float32
        )
        self._can_screen = (
            isinstance(self._scorer, DenseScorer)
            and bool(criteria.k)
            and len(self._blocks) > 1
        )

    def matches(self, queries: ArrowRows) -> Iterator[Matches]:
        """Yield the qualifying matches in rank order, one batch of queries at a time."""
        use_prefilter = (
            self._can_screen
            and self._slab_queries == QUERY_BATCH_SIZE
            and len(queries) >= MIN_PREFILTER_SIZE
        )
        batch_size = self._slab_queries * (PACKED_FIELDS if use_prefilter else 1)
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            top_matches = Matches.none()
            for query, position in self._contenders(batch):
                top_matches = Matches.best_of(
                    [top_matches, self._scored(batch, query, position)], self._wanted.k
                )
            yield top_matches._replace(query=top_matches.query + start)

    def lists(self, queries: ArrowRows) -> Iterator[pa.RecordBatch]:
        """Yield the queries' non-empty match lists, each sorted best first."""
        ids = as_numpy(queries["id"])
        return (batch_matches.as_lists(ids) for batch_matches in self.matches(queries))

    def _contenders(
        self, queries: ArrowRows
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query indices and candidate positions of the pairs shortlisted for exact scoring."""
        scorer, k = self._scorer, self._wanted.k
        is_top_k = bool(k) and k < len(self._ids)
        prepared, scale, query_norms = scorer.prepare(queries)
        min_score = (
            as_numpy(queries["floor"])
            if "floor" in queries.column_names
            else self._wanted.floor
        )
        with np.errstate(all="ignore"):
            min_score, tie_margin = (
                np.nan_to_num(score / scale).clip(-1e30, 1e30)
                for score in (min_score, SCORE_RESOLUTION)
            )
        thresholds = scorer.less_error(min_score)
        exclusions = self._barred(queries)
        lane_maxima = np.full((len(queries), self._lanes), -np.inf, np.float32)
        shortlist = []
        packed = scorer.pack(prepared) if len(queries) > self._slab_queries else None

        def flush_shortlist() -> tuple[np.ndarray, np.ndarray]:
            query, position, score = map(np.concatenate, zip(*shortlist))
            shortlist.clear()
            meets_threshold = score >= thresholds[query]
            return query[meets_threshold], position[meets_threshold]

        def tighten_thresholds(query_idx: np.ndarray, best_scores: np.ndarray) -> None:
            # The k-th largest maximum over disjoint lanes is a tight lower bound on the k-th best approximate score.
            best_scores.partition(-k)
            lane_maxima[query_idx] = best_scores
            lower_bound = (
                scorer.less_error(best_scores[:, -k].astype(float))
                - tie_margin[query_idx]
            )
            thresholds[query_idx] = scorer.less_error(
                np.maximum(min_score[query_idx], lower_bound)
            )

        def accept_filtered(
            filtered: FilteredMatches | None, block: slice
        ) -> FilteredMatches | None:
            if filtered is None:
                return None
            query, position, score = self._allowed(
                filtered, len(queries), block, exclusions
            )
            if is_top_k and len(query):
                np.maximum.at(
                    lane_maxima.ravel(),
                    query * self._lanes + position % (self._lanes - k),
                    score,
                )
                updated_idx = np.flatnonzero(np.bincount(query))
                tighten_thresholds(updated_idx, lane_maxima[updated_idx])
            return query, position, score

        def filter_by_group_max(query_idx: np.ndarray, block: slice) -> FilteredMatches:
            approx_scores = self._rough(prepared, query_idx, block, exclusions)
            groups = approx_scores.reshape(
                -1,
                GROUP_SIZE if 2 * len(approx_scores) >= GROUP_SIZE * self._lanes else 1,
                len(query_idx),
            )
            group_maxima = groups.max(axis=1)
            if is_top_k:
                best_scores = lane_maxima[query_idx]
                for chunk in chunk_slices(len(group_maxima), 1, self._lanes):
                    target_lanes = best_scores[:, : chunk.stop - chunk.start]
                    np.maximum(target_lanes, group_maxima[chunk].T, out=target_lanes)
                tighten_thresholds(query_idx, best_scores)
            group, column = np.nonzero(group_maxima >= thresholds[query_idx])
            scores = groups[group, :, column]
            query = query_idx[column]
            pair, offset = np.nonzero(scores >= thresholds[query, None])
            return (
                query[pair],
                block.start + group[pair] * groups.shape[1] + offset,
                scores[pair, offset],
            )

        def scan_block(
            query_idx: np.ndarray, block: slice
        ) -> Iterator[FilteredMatches]:
            # The prefilter processes all queries, at the cost of filtering half of them directly.
            use_prefilter = packed and 2 * len(query_idx) > len(queries)
            if use_prefilter and (
                accepted := accept_filtered(
                    scorer.screened(prepared, packed, block, thresholds), block
                )
            ):
                yield accepted
                return
            for batch_idx in (
                query_idx[chunk]
                for chunk in chunk_slices(len(query_idx), 1, self._slab_queries)
            ):
                yield accept_filtered(
                    scorer.few_above(prepared, batch_idx, block, thresholds), block
                ) or filter_by_group_max(batch_idx, block)

        for block, max_norm in zip(self._blocks, scorer.longest):
            query_idx = np.flatnonzero(query_norms * max_norm >= thresholds)
            if not len(query_idx):
                break
            for filtered in scan_block(query_idx, block):
                shortlist.append(filtered)
                if k and sum(len(part[0]) for part in shortlist) > MOST_CONTENDERS:
                    yield flush_shortlist()
        if shortlist:
            yield flush_shortlist()

    def _barred(self, queries: ArrowRows) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the excluded pairs' query indices and ascending candidate positions, and the maximum count per query."""
        query = np.empty(0, np.int64)
        rid = np.empty(0, np.int64)
        if "excluded" in queries.column_names:
            query = list_parent_indices(queries["excluded"])
            rid = flatten_lists(queries["excluded"])
        if self._wanted.skip_self:
            query = np.append(query, np.arange(len(queries)))
            rid = np.append(rid, as_numpy(queries["id"]))
        position = self._by_id[
            np.searchsorted(self._ids, rid, sorter=self._by_id).clip(
                max=len(self._ids) - 1
            )
        ]
        matched_idx = np.flatnonzero(self._ids[position] == rid)
        matched_idx = matched_idx[np.argsort(position[matched_idx])]
        return (
            query[matched_idx],
            position[matched_idx],
            np.bincount(query[matched_idx]).max(initial=0),
        )

    def _allowed(
        self, filtered: FilteredMatches, n_queries: int, block: slice, exclusions: tuple
    ) -> FilteredMatches:
        """Drop excluded pairs, and duplicate vectors that cannot reach the top k, from a block's filtered matches."""
        (query, position, score), (
            excluded_query,
            excluded_position,
            max_exclusions,
        ) = (filtered, exclusions)
        in_block = slice(*np.searchsorted(excluded_position, [block.start, block.stop]))
        keys = position * n_queries + query
        excluded_keys = np.sort(
            excluded_position[in_block] * n_queries + excluded_query[in_block]
        )
        is_allowed = np.searchsorted(excluded_keys, keys) == np.searchsorted(
            excluded_keys, keys, side="right"
        )
        if self._wanted.k:
            is_allowed &= self._copies[position] < self._wanted.k + max_exclusions
        return query[is_allowed], position[is_allowed], score[is_allowed]

    def _rough(
        self, prepared: object, query_idx: np.ndarray, block: slice, exclusions: tuple
    ) -> np.ndarray:
        """Return a block's approximate scores, masking padding, excluded pairs and duplicates that cannot reach the top k."""
        n_candidates = block.stop - block.start
        approx_scores = self._workspace[
            : (n_candidates + -n_candidates % GROUP_SIZE) * len(query_idx)
        ].reshape(-1, len(query_idx))
        self._scorer.rough(prepared, query_idx, block, out=approx_scores[:n_candidates])
        approx_scores[n_candidates:] = -np.inf
        query, position, max_exclusions = exclusions
        in_block = slice(*np.searchsorted(position, [block.start, block.stop]))
        column = np.searchsorted(query_idx, query[in_block]).clip(
            max=len(query_idx) - 1
        )
        is_selected = query_idx[column] == query[in_block]
        approx_scores[
            position[in_block][is_selected] - block.start, column[is_selected]
        ] = -np.inf
        if self._wanted.k:
            # Duplicate vectors tie, so only those with the lowest ids can reach the top k.
            approx_scores[
                np.flatnonzero(self._copies[block] >= self._wanted.k + max_exclusions)
            ] = -np.inf
        return approx_scores

    def _scored(
        self, queries: ArrowRows, query: np.ndarray, position: np.ndarray
    ) -> Matches:
        """Return the shortlisted pairs whose exact score meets the threshold."""
        r = self._scorer.exact(queries, query, self._scorer.order[position])
        if self._wanted.round_scores:
            r = _round_scores(r)
        meets_threshold = r >= self._wanted.least
        if "floor" in queries.column_names:
            meets_threshold &= r >= as_numpy(queries["floor"])[query]
        return Matches(query, self._ids[position], r).take(meets_threshold)


def match(
    batches: Iterable[ArrowRows], candidates: ArrowRows, criteria: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield the non-empty match lists for each batch of queries."""
    matcher = None
    for queries in batches:
        if len(queries) and len(candidates):
            matcher = matcher or Matcher(candidates, criteria)
            yield from matcher.lists(queries)


def match_table(
    queries: ArrowRows, candidates: ArrowRows, criteria: MatchCriteria
) -> pa.Table:
    """Run ``match`` on the two sides of a tile and return the results as one table."""
    recs_type = pa.list_(pa.struct({"rid": pa.int64(), "r": pa.float64()}))
    return pa.Table.from_batches(
        match([queries], candidates, criteria),
        pa.schema({"id": pa.int64(), "recs": recs_type}),
    )
