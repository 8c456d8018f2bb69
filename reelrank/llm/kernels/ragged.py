"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Input bytes per kernel call. Kernel memory is a fixed multiple of this plus the longest text.
SLICE_BYTES = 1 << 20

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges. Both inputs must be sorted in ascending order."""
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > stops[:-1]
    return starts[is_range_start], stops[np.roll(is_range_start, -1)]


def slice_by_size(sizes, target_size: int) -> Iterator[slice]:
    """Return consecutive row slices, each no larger than ``target_size`` plus its last row."""
    splits = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    )[1:]
    return (slice(*bounds) for bounds in pairwise([0, *splits.tolist(), len(sizes)]))


def get_row_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return np.asarray(length_fn(column).fill_null(0))


def split_by_size(
    column: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a text or list column into chunks of about ``target_size`` bytes or elements."""
    return (
        column[chunk] for chunk in slice_by_size(get_row_sizes(column), target_size)
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array) -> "Ragged":
        """Build one row of bytes per text, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, column: pa.Array, missing=0) -> "Ragged":
        values = np.asarray(pc.list_flatten(column).fill_null(missing))
        return cls(values, lengths_to_offsets(get_row_sizes(column)))

    @classmethod
    def from_rows(cls, values, rows: np.ndarray, n_rows: int) -> "Ragged":
        """Group ``values`` by row index. ``rows`` must be sorted in ascending order."""
        return cls(values, np.searchsorted(rows, np.arange(n_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def stops(self) -> np.ndarray:
        return self.offsets[1:]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def has_room(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` fits in the row."""
        fits = np.ones(len(self.values), bool)
        tail_lengths = np.minimum(self.lengths, width - 1)
        fits[concat_ranges(self.stops - tail_lengths, tail_lengths)] = False
        return fits

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``bounds``."""
        return Ragged(self.values, self.offsets[bounds])

    def cut(self, split_mask: np.ndarray) -> tuple["Ragged", np.ndarray]:
        """Split rows before each marked value; also return the bounds to undo it via ``joined``."""
        split_mask = np.append(split_mask, True)
        split_mask[self.offsets] = True
        offsets = np.flatnonzero(split_mask)
        return Ragged(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each row of integers."""
        return np.diff(np.insert(np.cumsum(self.values), 0, 0)[self.offsets])

    def bit_counts(self) -> np.ndarray:
        """Count set bits per row and bit position, LSB first. Each value must be a byte vector."""
        bin_offsets, counts = self.rows() * 256, []
        for column in self.values.T:
            histogram = np.bincount(bin_offsets + column, minlength=256 * len(self))
            counts.append(histogram.reshape(-1, 256).astype(np.float64) @ _BYTE_TO_BITS)
        return np.hstack(counts)

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Dictionary-encode byte rows, returning the distinct rows and each row's index in them."""
        encoded = self.to_binary().dictionary_encode()
        return Ragged.from_binary(encoded.dictionary), np.asarray(encoded.indices)

    def to_binary(self) -> pa.Array:
        offsets = self.offsets * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
