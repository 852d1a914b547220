"""Conversions between the Arrow columns that tasks receive and NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

CACHE_LINE_BYTES = 64


def as_numpy(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def flatten_lists(column: ArrowColumn) -> np.ndarray:
    """The elements of all lists in a column, one after another."""
    return as_numpy(pc.list_flatten(column))


def list_parent_indices(column: ArrowColumn) -> np.ndarray:
    """For each element of ``list_values``, the row that holds it."""
    return np.repeat(
        np.arange(len(column)), as_numpy(pc.list_value_length(column).fill_null(0))
    )


def as_matrix(
    column: ArrowColumn, width: int = -1, dtype: type = np.float64
) -> np.ndarray:
    """A column of equally long lists as a matrix, one list per row."""
    return flatten_lists(column).astype(dtype, copy=False).reshape(len(column), width)


def _lengths_to_offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(_lengths_to_offsets(lengths), values)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The reverse of ``as_matrix``."""
    return as_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_binary_array(matrix: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Consecutive runs of ``counts`` rows as raw bytes, which the JVM passes on without decoding them."""
    offsets = _lengths_to_offsets(counts * matrix[0].nbytes).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, offsets, pa.py_buffer(matrix)]
    )


def mask_to_column_names(mask: np.ndarray, names: np.ndarray) -> pa.ListArray:
    """For each row of a boolean matrix, the ``names`` of the columns in which it is true."""
    return as_lists(names[np.nonzero(mask)[1]], mask.sum(axis=1))


def empty_aligned(rows: int, columns: int, dtype: type = np.float32) -> np.ndarray:
    """An empty matrix that begins at a cache line."""
    room = np.empty(rows * columns + CACHE_LINE_BYTES, dtype)
    return room[-room.ctypes.data % CACHE_LINE_BYTES // room.itemsize :][
        : rows * columns
    ].reshape(rows, columns)


def chunk_slices(rows: int, numbers_per_row: int, budget: int = 1 << 20) -> list[slice]:
    """Row ranges whose working arrays hold about ``budget`` numbers each."""
    step = max(budget // max(numbers_per_row, 1), 1)
    return [slice(start, min(start + step, rows)) for start in range(0, rows, step)]
