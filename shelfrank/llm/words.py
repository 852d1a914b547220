"""Vectorized word splitting and windowing for batches of texts, using NumPy ranges over their UTF-8 bytes.

Every separator is an ASCII character, so the bytes can be split without being decoded.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.operators.arrays import ArrowColumn, as_lists, as_numpy

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Texts are processed in chunks of about this size so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, n_words: BIGINT>>"

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values starting at ``starts[i]``."""
    offsets = np.cumsum(counts) - counts
    return np.repeat(starts - offsets * step, counts) + np.arange(
        0, counts.sum() * step, step
    )


def hash_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each non-empty byte range to 64 bits by summing its 8-byte chunks, each mixed with its distance to the end.

    ``data`` must have at least seven bytes of padding after the last range.
    """
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = concat_ranges(starts, chunk_counts, 8)
    remaining_bytes = np.repeat(ends, chunk_counts) - chunk_offsets
    values = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[chunk_offsets]
    values &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    values ^= mix64((remaining_bytes + (seed << 40)).view(np.uint64))
    return np.diff(
        np.cumsum(mix64(values))[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
    )


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range. Ranges may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values in the jointly sorted ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_run_start


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a mask marking the bytes of ``data`` that are in ``byte_set``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_set)] = True
    return np.frombuffer(data.translate(lookup_table.tobytes()), bool)


def iter_text_chunks(
    texts: pa.Array, *passthrough_cols: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield consecutive slices of the columns, each with about ``size`` bytes of ``texts``. Texts are never split."""
    row_sizes = (
        as_numpy(pc.binary_length(texts).fill_null(0)).astype(np.int64) + _ROW_BYTES
    )
    chunk_starts = np.flatnonzero(
        find_run_starts(np.cumsum(row_sizes) // size)
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(row_sizes)]):
        yield [column[start:end] for column in (texts, *passthrough_cols)]


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. Words are indexed consecutively across the whole batch."""

    data: bytes
    """The concatenated texts, each followed by a line feed, plus eight line feeds of padding."""
    offsets: np.ndarray
    """The starting byte offset of each text, followed by the final end offset."""
    edges: np.ndarray
    """The interleaved start and end byte offsets of the words."""
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(
        cls, texts: ArrowColumn, separators: bytes = WHITESPACE, lower: bool = False
    ) -> "Words":
        """Split on ``separators``, which must include the line feed. ``lower`` applies to ASCII letters only."""
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"")
        data = b"\n".join([*text_bytes.to_pylist(), b"\n" * 8])
        offsets = np.concatenate(
            ([0], np.cumsum(as_numpy(pc.binary_length(text_bytes)) + 1))
        )
        edges = np.flatnonzero(np.diff(byte_mask(data, separators), prepend=True))
        return cls(
            data.lower() if lower else data,
            offsets,
            edges,
            np.searchsorted(edges, offsets) // 2,
        )

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, word_indices: np.ndarray) -> np.ndarray:
        """Count the ``word_indices`` in each text. The indices must be in ascending order."""
        return np.diff(np.searchsorted(word_indices, self.bounds))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_byte_ranges(self.data, self.starts, self.ends, seed)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, widths: np.ndarray) -> pa.Array:
        """Return the given windows as bytes, with words joined by single spaces."""
        if not len(starts):
            return pa.array([], pa.large_binary())
        buffers = [None, pa.py_buffer(self.edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self.edges) - 1, buffers
        )
        windows = as_lists(
            words_and_gaps.take(2 * concat_ranges(starts, widths)), widths
        )
        return pc.binary_join(windows, pa.scalar(b" ", pa.large_binary()))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words selected by ``mask`` as ``SPANS_TYPE``, relative to its first word."""
        word_indices = np.flatnonzero(mask)
        row_indices = np.repeat(
            np.arange(len(self.counts)), self.per_text(word_indices)
        )
        run_starts = np.flatnonzero(
            find_run_starts(word_indices - np.arange(len(word_indices)), row_indices)
        )
        fields = [
            word_indices[run_starts] - self.bounds[row_indices[run_starts]],
            np.diff(run_starts, append=len(word_indices)),
        ]
        return as_lists(
            pa.StructArray.from_arrays(fields, ["start", "n_words"]),
            self.per_text(word_indices[run_starts]),
        )

    def cut_out(self, texts: ArrowColumn, spans: pa.ListArray) -> pa.Array:
        """Remove ``spans`` and their trailing separators from the ``texts`` these words were split from."""
        text_bytes = texts.cast(pa.large_binary()).to_pylist()
        for row in np.flatnonzero(as_numpy(pc.list_value_length(spans))):
            starts = np.append(
                self.starts[self.bounds[row] : self.bounds[row + 1]]
                - self.offsets[row],
                len(text_bytes[row]),
            )
            parts, cursor = [], 0
            for span in spans[row].as_py():
                parts.append(text_bytes[row][cursor : starts[span["start"]]])
                cursor = starts[span["start"] + span["n_words"]]
            text_bytes[row] = b"".join([*parts, text_bytes[row][cursor:]])
        return pa.array(text_bytes, pa.binary()).view(pa.string())


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of every full rolling window of ``width`` words."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + n_windows]
    return mix64(hashes)
