"""Quantized prefilter that prunes most dense vector pairs with half the arithmetic of full scoring.

Both sides are quantized to small integers, and four queries are packed into each double, one per
*field* of its 52-bit mantissa. A matrix product then computes four scores at once, and does so exactly
because no sum overflows its field. Each field has an offset that sets its highest bit when the score
reaches the query's threshold. The threshold allows for worst-case quantization error, so no match is lost.
"""

from typing import NamedTuple

import numpy as np

from shelfrank.operators.arrays import empty_aligned, chunk_slices

PACKED_FIELDS = 4
FIELD_BITS = 13
FLAG_BIT = 1 << (FIELD_BITS - 1)
FIELD_MULTIPLIERS = 1 << FIELD_BITS * np.arange(PACKED_FIELDS)
FLAG_MASK = FLAG_BIT * FIELD_MULTIPLIERS.sum()

# Vectors are scaled to this norm before rounding. Its square leaves headroom in a field for the threshold.
QUANTIZED_NORM = 50

# Lower bound on the norm used for scaling, so that floating-point error stays negligible.
MIN_NORM = 1e-6

# Packed query columns per *panel*, and candidates per matrix product. Sized to fit in the CPU cache.
PANEL_COLUMNS = 64
PANEL_CANDIDATES = 256

# Number of packed scores whose flag bits are ORed together for the initial check.
GROUP_SIZE = 8

# Maximum fraction of pairs that can pass for prefiltering to be worthwhile.
MOST_PASSING = 0.006

# Approximate number of candidates sampled to estimate their spread. Affects performance only.
SPREAD_SAMPLE_SIZE = 2_048


class Rounded(NamedTuple):
    """Integer-quantized vectors with their scale factors, quantized norms and quantization errors."""

    numbers: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, max_norm: np.ndarray) -> "Rounded":
        scale = QUANTIZED_NORM / np.maximum(max_norm, MIN_NORM)
        scaled = vectors * scale[..., None]
        quantized = np.rint(scaled)
        return cls(
            quantized,
            scale,
            np.linalg.norm(quantized, axis=1),
            np.linalg.norm(scaled - quantized, axis=1),
        )


class PackedQueries(NamedTuple):
    """Quantized queries, packed four per column of ``panels``, and their scores against the candidate centroid."""

    rounded: Rounded
    panels: np.ndarray
    at_centre: np.ndarray


def _pack_panels(values: np.ndarray) -> np.ndarray:
    """Pack every four integer rows into one panel column. Unused fields are padded with 0, which never passes."""
    padded = np.concatenate(
        [
            values,
            np.zeros((-len(values) % (PANEL_COLUMNS * PACKED_FIELDS), values.shape[1])),
        ]
    )
    return (
        padded.reshape(-1, PANEL_COLUMNS, PACKED_FIELDS, values.shape[1]).transpose(
            0, 3, 1, 2
        )
        @ FIELD_MULTIPLIERS
    )


def _compute_axis_spread(vectors: np.ndarray) -> np.ndarray:
    """Return the root mean square along each axis, smoothed to avoid values near zero."""
    rms = np.sqrt(np.mean(vectors**2, axis=0))
    return rms + 0.01 * rms.mean() + MIN_NORM


class QuantizedPrefilter:
    """Prefilter over fixed ``candidates`` whose components are at most 1, tuned on ``sample_queries``.

    Quantization error is lowest when both sides have a similar spread. Candidates are therefore centred and
    scaled along each principal axis of the queries, and queries are scaled inversely, which preserves scores.
    """

    def __init__(self, candidates: np.ndarray, sample_queries: np.ndarray):
        self._candidates = candidates
        self._centre = candidates.mean(axis=0, dtype=float)
        axes = np.linalg.eigh(
            sample_queries.T.astype(float) @ sample_queries
        ).eigenvectors
        sample = candidates[:: len(candidates) // SPREAD_SAMPLE_SIZE + 1] - self._centre
        axis_scale = np.sqrt(
            _compute_axis_spread(sample_queries @ axes)
            / _compute_axis_spread(sample @ axes)
        )
        self._query_axes = axes / axis_scale
        self._candidate_axes = axes * axis_scale
        self._blocks: dict[int, Rounded] = {}

    def pack(self, queries: np.ndarray) -> PackedQueries:
        """Quantize and pack queries for ``passing``. The last row of each panel is reserved for the offsets."""
        projected = queries @ self._query_axes
        quantized = Rounded.of(projected, np.linalg.norm(projected, axis=1))
        packed = _pack_panels(np.pad(quantized.numbers, [(0, 0), (0, 1)]))
        panels = empty_aligned(packed.size, 1, np.float64).reshape(packed.shape)
        panels[:] = packed
        return PackedQueries(quantized, panels, queries @ self._centre)

    def passing(
        self, queries: PackedQueries, block: slice, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return query and candidate indices for a superset of the block's pairs that reach ``min_scores``.

        Return None if too many pairs would pass.
        """
        quantized_queries = queries.rounded
        quantized_block = self._rounded(block)
        panels = queries.panels
        max_error = (
            quantized_queries.error * QUANTIZED_NORM
            + quantized_queries.length * quantized_block.error
        )
        headroom = (
            FLAG_BIT - 1 - np.ceil(quantized_queries.length * quantized_block.length)
        )
        thresholds = np.minimum(
            np.floor(
                (min_scores - queries.at_centre)
                * quantized_queries.scale
                * quantized_block.scale
                - max_error
            ),
            headroom,
        )
        if not (thresholds >= -headroom).all():
            return None
        # Adding 2**52 puts the integer value directly in the low bits of the double.
        panels[:, -1:] = _pack_panels(FLAG_BIT - thresholds[:, None]) + 2.0**52

        rows = empty_aligned(PANEL_CANDIDATES, panels.shape[1], np.float64)
        scores = empty_aligned(
            len(panels) * len(rows), PANEL_COLUMNS, np.float64
        ).reshape(len(panels), len(rows), -1)
        groups, group_ids, flags, n_passed = (
            scores.view(np.int64).reshape(GROUP_SIZE, -1),
            [],
            [],
            0,
        )
        for chunk_idx, chunk in enumerate(
            chunk_slices(len(quantized_block.numbers), 1, len(rows))
        ):
            count = chunk.stop - chunk.start
            rows[:count], rows[count:] = quantized_block.numbers[chunk], 0
            np.matmul(rows, panels, out=scores)
            (passed,) = (np.bitwise_or.reduce(groups) & FLAG_MASK != 0).nonzero()
            if (n_passed := n_passed + len(passed)) > MOST_PASSING * chunk.stop * len(
                min_scores
            ):
                return None
            group_ids.append(passed + chunk_idx * groups.shape[1])
            flags.append(groups.take(passed, axis=1))

        group_ids, flags = np.concatenate(group_ids), np.hstack(flags).ravel()
        flagged = np.flatnonzero(flags & FLAG_MASK != 0)
        flagged_by_field = [
            flagged[flags[flagged] & FLAG_BIT * multiplier != 0]
            for multiplier in FIELD_MULTIPLIERS
        ]
        member_idx, group_idx = np.divmod(
            np.concatenate(flagged_by_field), len(group_ids)
        )
        chunk_idx, group_offset = np.divmod(group_ids[group_idx], groups.shape[1])
        panel, row, column = np.unravel_index(
            member_idx * groups.shape[1] + group_offset, scores.shape
        )
        field = np.repeat(np.arange(PACKED_FIELDS), list(map(len, flagged_by_field)))
        return (
            panel * PANEL_COLUMNS + column
        ) * PACKED_FIELDS + field, block.start + chunk_idx * len(rows) + row

    def _rounded(self, block: slice) -> Rounded:
        """Quantize and cache a block with a shared scale, a ones column for the offsets, and its max norm and error."""
        if block.start not in self._blocks:
            projected = (self._candidates[block] - self._centre) @ self._candidate_axes
            values, scale, norms, errors = Rounded.of(
                projected, np.linalg.norm(projected, axis=1).max()
            )
            values = np.pad(values.astype(np.int8), [(0, 0), (0, 1)], constant_values=1)
            self._blocks[block.start] = Rounded(
                values, scale, norms.max(), errors.max()
            )
        return self._blocks[block.start]
