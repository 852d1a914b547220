"""Per-task dot product scoring: approximate scores for all pairs, and exact scores for a shortlist.

A scorer is built once per candidate set. It scans the candidates in its own ``order``, in *blocks* of
bounded size, and ``longest`` bounds the vector norms from each block onward. For a batch of queries:

- ``prepare`` returns the queries in the format that ``rough`` expects, the scale factor of each query's
  approximate scores, and each query's norm at that scale.
- ``rough`` writes approximate scores to a single-precision matrix, one row per candidate in a block and
  one column per selected query. Single precision halves the cost.
- ``few_above`` returns a block's approximate scores that reach their query's threshold, without storing
  the others. It returns None when filtering would not pay off.
- ``less_error`` subtracts the maximum possible error from approximate scores.
- ``exact`` returns the double-precision scores of selected pairs.

For large batches of dense queries, ``pack`` and ``screened`` are a cheaper alternative to ``few_above``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.operators.arrays import (
    empty_aligned,
    as_matrix,
    as_numpy,
    list_parent_indices,
    flatten_lists,
    chunk_slices,
)
from shelfrank.operators.search.screen import PackedQueries, QuantizedPrefilter

ArrowRows = pa.Table | pa.RecordBatch

# Parallel arrays of query index, candidate position in the scorer's order, and approximate score.
FilteredMatches = tuple[np.ndarray, np.ndarray, np.ndarray]

FLOAT32_EPSILON = float(np.finfo(np.float32).eps)

# Gathered elements are processed in chunks of this size, which fit in the CPU cache.
CACHE_BLOCK_ELEMENTS = 1 << 16

CANDIDATE_BLOCK_SIZE = 8_192

# Approximate scores are first filtered by group maximum, in groups of up to this many candidates.
GROUP_SIZE = 16

# Approximate scores are filtered this many candidates at a time, while they are still in the CPU cache.
FILTER_BLOCK_SIZE = 512

# Filtering pays off only if at most this fraction of the groups passes.
MOST_PASSING = 0.125

# Matrices of this many candidates are small enough to be multiplied without being repacked first.
CANDIDATE_STACK_SIZE = 64


def _count_preceding_duplicates(matrix: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Count each row's duplicates that have a lower id. Hash collisions may cause an undercount."""
    rows = np.ascontiguousarray(matrix).view(np.uint32)
    multipliers = np.random.default_rng(0).integers(
        1 << 63, size=rows.shape[1], dtype=np.uint64
    )
    chunks = chunk_slices(len(rows), rows.shape[1], CACHE_BLOCK_ELEMENTS)
    hashes = np.concatenate([rows[chunk] @ multipliers for chunk in chunks])
    order = np.lexsort((ids, hashes))
    same_hash_idx = np.flatnonzero(np.diff(hashes[order]) == 0) + 1
    run_starts = np.arange(len(rows))
    for idx in (
        same_hash_idx[chunk]
        for chunk in chunk_slices(
            len(same_hash_idx), rows.shape[1], CACHE_BLOCK_ELEMENTS
        )
    ):
        run_starts[idx[(rows[order[idx]] == rows[order[idx - 1]]).all(axis=1)]] = 0
    duplicate_counts = np.empty(len(rows), int)
    duplicate_counts[order] = np.arange(len(rows)) - np.maximum.accumulate(run_starts)
    return duplicate_counts


class DenseScorer:
    """Scores dense vectors by matrix multiplication, scaled so that the terms of a dot product sum to at most 1.

    Blocks are ordered by descending norm, so a query can stop early once the remaining norms are too small.
    """

    def __init__(self, candidates: ArrowRows):
        self._matrix = as_matrix(candidates["features"])
        self._largest = max(self._matrix.max(), -self._matrix.min()) or 1.0
        self.width = self._matrix.shape[1]
        self.earlier_copies = _count_preceding_duplicates(
            self._matrix, as_numpy(candidates["id"])
        )

        chunks = chunk_slices(len(candidates), self.width, CACHE_BLOCK_ELEMENTS)
        norms = np.concatenate(
            [
                np.linalg.norm(self._matrix[chunk] / self._largest, axis=1)
                for chunk in chunks
            ]
        )
        self.order = np.argsort(-norms)
        self.longest = norms[self.order[::CANDIDATE_BLOCK_SIZE]]
        # Restore input order within each block: if likely top matches are adjacent, the bound on the k-th score is loose.
        for block in chunk_slices(len(candidates), 1, CANDIDATE_BLOCK_SIZE):
            self.order[block].sort()
        self._rough_matrix = np.empty(self._matrix.shape, np.float32)
        for chunk in chunks:
            self._rough_matrix[chunk] = self._matrix[self.order[chunk]] / self._largest
        self._screen: QuantizedPrefilter | None = None

    def prepare(self, queries: ArrowRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_matrix = as_matrix(queries["features"])
        l1_norms = np.abs(query_matrix).sum(axis=1)
        scaled = query_matrix / np.where(l1_norms > 0, l1_norms, 1)[:, None]
        return (
            scaled.astype(np.float32),
            l1_norms * self._largest,
            np.linalg.norm(scaled, axis=1),
        )

    def rough(
        self,
        prepared: np.ndarray,
        query_idx: np.ndarray | slice,
        block: slice,
        out: np.ndarray,
    ) -> None:
        candidate_matrix, query_matrix = (
            self._rough_matrix[block],
            prepared[query_idx].T,
        )
        if (
            query_matrix.flags.c_contiguous
            and len(candidate_matrix) % CANDIDATE_STACK_SIZE == 0
        ):
            candidate_matrix, out = (
                matrix.reshape(-1, CANDIDATE_STACK_SIZE, matrix.shape[1])
                for matrix in (candidate_matrix, out)
            )
        np.matmul(candidate_matrix, query_matrix, out=out)

    def few_above(
        self,
        prepared: np.ndarray,
        query_idx: np.ndarray,
        block: slice,
        thresholds: np.ndarray,
    ) -> FilteredMatches | None:
        query_matrix = empty_aligned(self.width, len(query_idx)).T
        scores = empty_aligned(FILTER_BLOCK_SIZE, len(query_idx))
        query_matrix[:] = prepared[query_idx]
        groups = scores.reshape(GROUP_SIZE, -1)
        group_thresholds = np.tile(
            thresholds[query_idx].astype(np.float32), len(scores) // GROUP_SIZE
        )
        flat_indices, group_scores = [], []
        for start in range(block.start, block.stop, FILTER_BLOCK_SIZE):
            n_candidates = min(block.stop - start, FILTER_BLOCK_SIZE)
            self.rough(
                query_matrix,
                slice(None),
                slice(start, start + n_candidates),
                out=scores[:n_candidates],
            )
            scores[n_candidates:] = -np.inf
            passing_groups = np.flatnonzero(groups.max(axis=0) >= group_thresholds)
            if len(passing_groups) > MOST_PASSING * len(group_thresholds):
                return None
            flat_indices.append(passing_groups + start * len(query_idx))
            group_scores.append(groups.take(passing_groups, axis=1))
        (position, column), group_scores = np.divmod(
            np.concatenate(flat_indices), len(query_idx)
        ), np.hstack(group_scores)
        offset, group = np.nonzero(group_scores >= group_thresholds[column])
        return (
            query_idx[column[group]],
            position[group] + offset * (len(scores) // GROUP_SIZE),
            group_scores[offset, group],
        )

    def pack(self, prepared: np.ndarray) -> PackedQueries:
        query_matrix = np.nan_to_num(prepared)
        self._screen = self._screen or QuantizedPrefilter(
            self._rough_matrix, query_matrix
        )
        return self._screen.pack(query_matrix)

    def screened(
        self,
        prepared: np.ndarray,
        packed: PackedQueries,
        block: slice,
        thresholds: np.ndarray,
    ) -> FilteredMatches | None:
        if (prefiltered := self._screen.passing(packed, block, thresholds)) is None:
            return None
        (query, position), scores = prefiltered, np.empty(
            len(prefiltered[0]), np.float32
        )
        for chunk in chunk_slices(len(query), self.width, CACHE_BLOCK_ELEMENTS):
            query_matrix = prepared.take(query[chunk], axis=0)
            candidate_matrix = self._rough_matrix.take(position[chunk], axis=0)
            np.einsum("ij,ij->i", query_matrix, candidate_matrix, out=scores[chunk])
        passing_idx = np.flatnonzero(scores >= thresholds[query])
        return query[passing_idx], position[passing_idx], scores[passing_idx]

    def less_error(self, approx_scores: np.ndarray) -> np.ndarray:
        return approx_scores - (self.width + 2) * FLOAT32_EPSILON

    def exact(
        self, queries: ArrowRows, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        query_matrix = as_matrix(queries["features"])
        scores = np.empty(len(query_idx))
        for chunk in chunk_slices(len(query_idx), 2 * self.width, CACHE_BLOCK_ELEMENTS):
            scores[chunk] = np.einsum(
                "ij,ij->i",
                query_matrix[query_idx[chunk]],
                self._matrix[candidate_idx[chunk]],
            )
        return scores


class SparseScorer:
    """Scores each sparse candidate as the weighted sum of its terms' rows in a small dense term-by-query table."""

    def __init__(self, candidates: ArrowRows):
        all_terms = pc.list_flatten(candidates["terms"])
        self._vocabulary = pc.unique(all_terms)
        self._lengths = as_numpy(pc.list_value_length(candidates["terms"]))
        self.width = int(self._lengths.max())
        self.earlier_copies = np.empty(len(candidates), int)
        ids = as_numpy(candidates["id"])
        self.order = np.argsort(self._lengths, kind="stable")
        self.longest = np.full(len(self.order[::CANDIDATE_BLOCK_SIZE]), np.inf)

        # Stack candidates with the same number of terms into term and weight matrices.
        terms = as_numpy(pc.index_in(all_terms, self._vocabulary))
        weights = flatten_lists(candidates["features"])
        offsets = np.cumsum(self._lengths) - self._lengths
        self._stacks = {}
        for length in np.unique(self._lengths):
            members = np.flatnonzero(self._lengths == length)
            element_idx = offsets[members, None] + np.arange(length)
            self._stacks[length] = members, terms[element_idx], weights[element_idx]
            dedup_keys = np.column_stack(
                [self._lengths[members], terms[element_idx], weights[element_idx]]
            )
            self.earlier_copies[members] = _count_preceding_duplicates(
                dedup_keys, ids[members]
            )

    def prepare(
        self, queries: ArrowRows
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
        return (
            self._table(queries, np.float32),
            np.ones(len(queries)),
            np.ones(len(queries)),
        )

    def rough(
        self,
        prepared: tuple[np.ndarray, np.ndarray],
        query_idx: np.ndarray,
        block: slice,
        out: np.ndarray,
    ) -> None:
        table = prepared[0].take(query_idx, axis=1)
        term_to_row = prepared[1]
        stack_start = 0
        for members, terms, weights in self._stacks.values():
            if stack_start < block.stop and stack_start + len(members) > block.start:
                in_block = slice(
                    max(block.start - stack_start, 0), block.stop - stack_start
                )
                out_view = out[max(stack_start - block.start, 0) :]
                rows = term_to_row[terms[in_block]]
                weights = weights[in_block].astype(np.float32)
                for chunk in chunk_slices(
                    len(rows), terms.shape[1] * len(query_idx), 2 * CACHE_BLOCK_ELEMENTS
                ):
                    np.einsum(
                        "ct,ctq->cq",
                        weights[chunk],
                        table.take(rows[chunk], axis=0),
                        out=out_view[chunk],
                    )
            stack_start += len(members)

    def few_above(
        self,
        prepared: tuple,
        query_idx: np.ndarray,
        block: slice,
        thresholds: np.ndarray,
    ) -> None:
        """Return None: gathering the terms costs far more than storing the scores, so filtering never pays off."""

    def less_error(self, approx_scores: np.ndarray) -> np.ndarray:
        """Subtract the error bound. These sums have no cancellation, so the error is relative and zero is exact."""
        return approx_scores * (1 - (self.width + 2) * FLOAT32_EPSILON)

    def exact(
        self, queries: ArrowRows, query_idx: np.ndarray, candidate_idx: np.ndarray
    ) -> np.ndarray:
        table, term_to_row = self._table(queries, np.float64)
        scores = np.empty(len(query_idx))
        lengths = self._lengths[candidate_idx]
        for length in np.unique(lengths):
            members, terms, weights = self._stacks[length]
            pair_idx = np.flatnonzero(lengths == length)
            for chunk in chunk_slices(len(pair_idx), length):
                stack_rows = np.searchsorted(members, candidate_idx[pair_idx[chunk]])
                query_weights = table[
                    term_to_row[terms[stack_rows]], query_idx[pair_idx[chunk], None]
                ]
                scores[pair_idx[chunk]] = np.einsum(
                    "ct,ct->c", weights[stack_rows], query_weights
                )
        return scores

    def _table(self, queries: ArrowRows, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Build the term-by-query weight table and term-to-row lookup. Terms absent from the queries map to a zero row."""
        terms = pc.list_flatten(queries["terms"])
        unique_terms = pc.unique(terms)
        table = np.zeros((len(unique_terms) + 1, len(queries)), dtype)
        table[
            as_numpy(pc.index_in(terms, unique_terms)),
            list_parent_indices(queries["terms"]),
        ] = flatten_lists(queries["features"])
        return table, as_numpy(
            pc.index_in(self._vocabulary, unique_terms).fill_null(len(unique_terms))
        )
