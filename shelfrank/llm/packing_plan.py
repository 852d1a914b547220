"""Bin packing on a length histogram: exact fits first, then best-fit decreasing for the remainder.

Pieces of equal length are interchangeable, so the plan is a list of patterns, each used many times. Its
size and the cost of computing it depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``copies`` sequences: the piece ``lengths`` and the unused capacity, ``room``."""

    room: int
    lengths: tuple[int, ...]
    copies: int


class _SumIndex:
    """Subset-sum index counting the ways that one, two or three available lengths add up to each total.

    Totals are small, so each table is indexed directly by the total.
    """

    def __init__(self, length_counts: np.ndarray):
        self.stock = length_counts
        self.singles = (length_counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: len(length_counts)]
        self.triples = np.convolve(self.pairs, self.singles)[: len(length_counts)]

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` pieces of ``length`` and, once none remain, all sums that use that length."""
        self.stock[length] -= count
        if self.stock[length] or not self.singles[length]:
            return
        old_singles = self.singles.copy()
        old_pairs = self.pairs.copy()
        n_affected = len(self.stock) - length
        self.singles[length] = 0
        self.pairs[length:] -= (old_singles + self.singles)[:n_affected]
        cross_pairs = self.pairs.copy()
        cross_pairs[length:] += self.singles[:n_affected]
        self.triples[length:] -= (old_pairs + cross_pairs + self.pairs)[:n_affected]

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest available piece lengths (at most three) that sum to ``gap``, or ``None``."""
        if gap == 0 or self.singles[gap]:
            return (gap,) if gap else ()
        if self.pairs[gap] and (pair := self._pair(gap)):
            return pair
        if not self.triples[gap]:
            return None
        candidates = np.flatnonzero(self.singles[:gap] * self.pairs[gap:0:-1])
        for first_length in candidates[
            np.argsort(abs(3 * candidates - gap), kind="stable")
        ].tolist():
            if pair := self._pair(gap - first_length, reserved=first_length):
                return first_length, *pair
        return None

    def _pair(self, total: int, reserved: int = 0) -> tuple[int, int] | None:
        """Return the most even available split of ``total``, which saves short pieces for small gaps."""
        available = self.stock[: total + 1] - (np.arange(total + 1) == reserved)
        required = 1 + (2 * np.arange(total + 1) == total)
        shorter_lengths = np.flatnonzero(
            (np.minimum(available, available[::-1]) >= required)[: total // 2 + 1]
        )
        return (
            (total - int(shorter_lengths[-1]), int(shorter_lengths[-1]))
            if len(shorter_lengths)
            else None
        )


def _find_exact_patterns(
    length_counts: np.ndarray, capacity: int
) -> tuple[list[PackingPattern], np.ndarray]:
    """Return the patterns that fill a sequence exactly, and the counts of leftover pieces by length.

    Each sequence greedily takes the longest piece that fits until its remaining gap can be filled exactly.
    """
    index = _SumIndex(length_counts.copy())
    patterns = []
    residuals = np.zeros_like(length_counts)
    while index.singles.any():
        greedy_lengths = []
        gap = capacity
        complement = None
        while complement is None and len(
            candidates := np.flatnonzero(index.singles[: gap + 1])
        ):
            greedy_lengths.append(int(candidates[-1]))
            index.take(greedy_lengths[-1], 1)
            gap -= greedy_lengths[-1]
            complement = index.complement(gap)
        for length in complement or ():
            index.take(length, 1)

        lengths = (*greedy_lengths, *(complement or ()))
        required_counts = Counter(lengths)
        copies = 1 + min(
            int(index.stock[length]) // count
            for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            index.take(length, count * (copies - 1))
        if complement is None:
            np.add.at(residuals, greedy_lengths, copies)
        else:
            patterns.append(PackingPattern(0, lengths, copies))
    return patterns, residuals


def _best_fit_decreasing(
    length_counts: np.ndarray, capacity: int
) -> list[PackingPattern]:
    """Place pieces, longest first, in the fullest sequence that fits them. Identical placements are batched."""
    patterns: list[PackingPattern] = []
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        n_remaining = int(length_counts[length])
        while n_remaining:
            position = bisect_left(patterns, (length,))
            free_space, lengths, copies = (
                patterns.pop(position)
                if position < len(patterns)
                else (capacity, (), n_remaining)
            )
            per_sequence = min(free_space // length, n_remaining)
            used_copies = min(copies, n_remaining // per_sequence)
            insort(
                patterns,
                PackingPattern(
                    free_space - per_sequence * length,
                    lengths + per_sequence * (length,),
                    used_copies,
                ),
            )
            if lengths and used_copies < copies:
                insort(
                    patterns, PackingPattern(free_space, lengths, copies - used_copies)
                )
            n_remaining -= per_sequence * used_copies
    return patterns


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that hold exactly the pieces in ``histogram``, a mapping of length to count."""
    if not all(length and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    length_counts = np.zeros(capacity + 1, np.int64)
    length_counts[list(histogram)] = list(histogram.values())
    exact_patterns, residuals = _find_exact_patterns(length_counts, capacity)
    return exact_patterns + _best_fit_decreasing(residuals, capacity)
