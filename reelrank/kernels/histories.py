"""User observations packed into compact blocks, which training reads once per iteration.

Tables have the columns ``user_id, movie_id, weight, target``. ``merge`` is the NumPy ufunc that
aggregates the values of duplicate user-movie pairs.
"""

import io
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import from_binary_array, to_binary_array
from reelrank.kernels.memory import reuse_freed_arrays
from reelrank.kernels.normal_equations import BatchLayout, build_batch_layout

_COLUMNS = ["user_id", "movie_id", "weight", "target"]


class Histories(NamedTuple):
    """One entry per user-movie pair, grouped by user. ``movies`` indexes into ``movie_ids``."""

    user_ids: np.ndarray
    lengths: np.ndarray
    movie_ids: np.ndarray
    movies: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    def users(self) -> np.ndarray:
        """Return each entry's index into ``user_ids``."""
        return np.repeat(np.arange(len(self.user_ids)), self.lengths)

    def table(self) -> pa.Table:
        ids = [np.repeat(self.user_ids, self.lengths), self.movie_ids[self.movies]]
        return pa.table([*ids, self.weights, self.targets], names=_COLUMNS)


class Block(NamedTuple):
    """User histories prepared for training, with one layout for each ALS half-step."""

    user_ids: np.ndarray
    movie_ids: np.ndarray
    by_user: BatchLayout
    by_movie: BatchLayout


def hash_partition(ids: np.ndarray, n_blocks: int) -> np.ndarray:
    """Assign ids to blocks, using SplitMix64 mixing so that patterned ids do not cause skew."""
    hashes = ids.astype(np.uint64)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return (hashes % n_blocks).astype(np.int32)


def factorize_ids(
    column: pa.ChunkedArray, n_blocks: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids sorted by block and value, and each row's index into them."""
    encoded = column.combine_chunks().dictionary_encode()
    ids = np.asarray(encoded.dictionary)
    order = np.lexsort((ids, hash_partition(ids, n_blocks)))
    positions = np.empty_like(order)
    positions[order] = np.arange(len(order))
    return ids[order], positions[np.asarray(encoded.indices)]


def _merge_observations(
    rows: pa.Table, merge: np.ufunc, n_blocks: int = 1
) -> Histories:
    user_ids, users = factorize_ids(rows["user_id"], n_blocks)
    movie_ids, movies = factorize_ids(rows["movie_id"])
    pair_keys = users * len(movie_ids) + movies
    order = np.argsort(pair_keys)
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    values = [
        merge.reduceat(np.asarray(rows[name])[order], starts) for name in _COLUMNS[2:]
    ]
    first_idx = order[starts]
    return Histories(
        user_ids, np.bincount(users[first_idx]), movie_ids, movies[first_idx], *values
    )


def chunk_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    reuse_freed_arrays()
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def partition_observations(
    batches: Iterable[pa.RecordBatch], n_blocks: int, size: int, merge: np.ufunc
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates in each chunk of ``size`` rows and emit one binary row per ``block``.

    Each weight and target takes ``width`` bytes, the size of the smallest lossless float type.
    """
    for chunk in chunk_batches(batches, size):
        merged = _merge_observations(chunk, merge, n_blocks)
        blocks, starts = np.unique(
            hash_partition(merged.user_ids, n_blocks), return_index=True
        )
        offsets = np.append(0, np.cumsum(merged.lengths))[np.append(starts, -1)]
        user_ids, movie_ids, *values = map(np.asarray, merged.table().columns)
        values = _downcast_lossless(np.stack(values))
        packed = [
            to_binary_array(col, offsets) for col in (user_ids, movie_ids, *values)
        ]
        widths = np.full(len(blocks), values.itemsize, np.int32)
        yield pa.record_batch(
            [blocks, widths, *packed], names=["block", "width", *_COLUMNS]
        )


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = np.asarray(batch["width"])
        for width in np.unique(widths):
            rows = batch.filter(widths == width)
            ids = [from_binary_array(rows[name], np.int64) for name in _COLUMNS[:2]]
            values = [
                from_binary_array(rows[name], f"f{width}").astype(float)
                for name in _COLUMNS[2:]
            ]
            yield pa.record_batch([*ids, *values], names=_COLUMNS)


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest floating-point dtype that represents all values exactly."""
    with np.errstate(over="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.float16, np.float32))
        return next(
            (candidate for candidate in candidates if (candidate == values).all()),
            values,
        )


def pack_histories(
    batches: Iterable[pa.RecordBatch], size: int, merge: np.ufunc
) -> bytes:
    """Merge one block's observations in chunks of ``size`` and serialize the block."""
    block = None
    for chunk in chunk_batches(_decode_batches(batches), size):
        rows = chunk if block is None else pa.concat_tables([block.table(), chunk])
        block = _merge_observations(rows, merge)
    users = block.users()
    values = (_downcast_lossless(block.weights), _downcast_lossless(block.targets))
    by_user = build_batch_layout(users, len(block.user_ids), block.movies, *values)
    by_movie = build_batch_layout(block.movies, len(block.movie_ids), users, *values)
    buffer = io.BytesIO()
    for array in (block.user_ids, block.movie_ids, *by_user, *by_movie):
        np.save(buffer, array)
    return buffer.getvalue()


def unpack_histories(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the blocks in the ``histories`` column."""
    for batch in batches:
        for value in batch["histories"]:
            buffer = io.BytesIO(value.as_py())
            ids = [np.load(buffer) for _ in range(2)]
            layouts = [
                BatchLayout(*(np.load(buffer) for _ in BatchLayout._fields))
                for _ in range(2)
            ]
            yield Block(*ids, *layouts)
