"""Conversions between Arrow columns and NumPy arrays, plus indexing helpers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unnest(lists):
    """Flatten a list column, returning the parent row indices and the elements."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(parts: pa.BinaryArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), dtype)


def row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(row_dots(matrix, matrix))


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so equal vectors give equal results."""
    return np.cumsum(left * right, axis=1)[:, -1]


def positions_in_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal keys."""
    positions = np.arange(len(sorted_keys))
    starts = np.where(np.diff(sorted_keys, prepend=sorted_keys[:1]) != 0, positions, 0)
    return positions - np.maximum.accumulate(starts)
