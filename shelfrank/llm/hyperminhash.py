"""HyperMinHash sketches of shingle sets (Yu and Weber, 2020) and LSH banding.

Each shingle is hashed to one of 256 buckets. A 16-bit register encodes each bucket's minimum hash as
its leading zero count and the ten bits after the first set bit. Zero marks an empty bucket.
"""

import math
from dataclasses import dataclass

import numpy as np

from shelfrank.llm.words import (
    Words,
    mix64,
    concat_ranges,
    find_run_starts,
    window_hashes,
)
from shelfrank.operators.arrays import ArrowColumn

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits that a double can represent exactly.
_VALUE_BITS = 53

# Target probability that a pair exactly at the threshold shares no band. The longest band that meets it is used.
FALSE_NEGATIVE_RATE = 1e-5


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for a batch of texts, sorted in ascending order within each text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: ArrowColumn, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles with A-Z lowercased. A shorter text forms a single shingle."""
        words = Words.of(texts, lower=True)
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        # Zero-pad each text so that short texts still produce one full-width shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
        hashes = window_hashes(padded, width)[
            concat_ranges(
                words.bounds[:-1] + np.arange(len(counts)) * (width - 1), counts
            )
        ]
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        rows = np.repeat(np.arange(len(counts)), counts)
        is_run_start = find_run_starts(hashes, rows)
        return cls(
            hashes[is_run_start], np.bincount(rows[is_run_start], minlength=len(counts))
        )

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per text. Equal shingle sets have equal checksums."""
        prefix_sums = [
            np.append(np.uint64(0), np.cumsum(values))
            for values in (self.hashes, mix64(self.hashes))
        ]
        return np.stack(
            [
                np.diff(prefix_sum[np.append(0, np.cumsum(self.sizes))])
                for prefix_sum in prefix_sums
            ],
            axis=1,
        )

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in ``other``."""
        pairs = zip(
            *(
                np.split(sets.hashes, np.cumsum(sets.sizes))[:-1]
                for sets in (self, other)
            )
        )
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ],
            np.int64,
        )

    def registers(self) -> np.ndarray:
        """Compute the sketch registers, with one row per text."""
        min_hashes = np.full(len(self.sizes) * BUCKETS, np.inf)
        buckets = self.rows * BUCKETS + (self.hashes >> (64 - BUCKET_BITS)).astype(
            np.int64
        )
        np.minimum.at(
            min_hashes,
            buckets,
            (self.hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(1)).astype(float),
        )
        is_nonempty = np.isfinite(min_hashes)
        fraction, bit_length = np.frexp(min_hashes[is_nonempty])
        registers = np.zeros(len(min_hashes), "<u2")
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
        registers[is_nonempty] = (
            _VALUE_BITS - bit_length + 1
        ) << MANTISSA_BITS | mantissa
        return registers.reshape(-1, BUCKETS)


def band_length(threshold: float) -> int:
    """Return the number of registers per LSH band for a similarity threshold."""
    valid_lengths = (
        length
        for length in range(1, 17)
        if (1 - threshold**length) ** math.ceil(BUCKETS / length) <= FALSE_NEGATIVE_RATE
    )
    return max(valid_lengths, default=1)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed probe sequence (Shrivastava, 2017)."""
    probe_order = np.argsort(
        mix64(np.arange(BUCKETS**2, dtype=np.uint64) + np.uint64(1)).reshape(
            BUCKETS, BUCKETS
        ),
        axis=0,
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in probe_order:
        if not len(rows):
            break
        dense[rows, buckets] = probed_values = registers[rows, source_buckets[buckets]]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return dense


def band_keys(registers: np.ndarray, length: int) -> np.ndarray:
    """Hash each band of ``length`` registers in every sketch. The last band may overlap the previous one."""
    register_hashes = mix64(
        _densify(registers).astype(np.uint64)
        | np.arange(BUCKETS, dtype=np.uint64) << 16
    )
    starts = np.minimum(np.arange(0, BUCKETS, length), BUCKETS - length)
    return (
        register_hashes[:, starts[:, None] + np.arange(length)]
        .sum(axis=2)
        .view(np.int64)
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between sketches of disjoint sets of the given sizes."""
    log_survival = np.log1p(-(0.5 ** np.arange(_VALUE_BITS + 1)) / BUCKETS)
    left_probs, right_probs = (
        np.diff(np.exp(np.outer(sizes, log_survival)))
        for sizes in (left_sizes, right_sizes)
    )
    return BUCKETS * (left_probs * right_probs).sum(axis=1) / 2**MANTISSA_BITS


def estimate_jaccard(
    left_registers: np.ndarray,
    right_registers: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate for each pair of sketches and the number of buckets used."""
    n_nonempty = np.maximum(((left_registers | right_registers) > 0).sum(axis=1), 1)
    n_matching = ((left_registers == right_registers) & (left_registers > 0)).sum(
        axis=1
    )
    return (
        n_matching - expected_collisions(left_sizes, right_sizes)
    ) / n_nonempty, n_nonempty
