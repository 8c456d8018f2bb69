"""Pairs excluded from a search, shuffled to their queries in blocks rather than row by row.

``match_ids`` holds the distinct corpus ids. Each pair refers to its match by index in that array.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.kernels.arrays import from_binary_array, to_binary_array
from reelrank.kernels.histories import hash_partition, chunk_batches, factorize_ids


def _index_dtype(match_ids: pa.Array) -> np.dtype:
    return np.min_scalar_type(len(match_ids))


def _build_exclusion_lists(
    pairs: pa.Table, n_blocks: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct query ids in block order, list offsets, and deduplicated match indices."""
    ids, query_indices = factorize_ids(pairs["query_id"], n_blocks)
    keys = np.sort(query_indices << 32 | np.asarray(pairs["place"]))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return (
        ids,
        np.searchsorted(keys, np.arange(len(ids) + 1) << 32),
        keys.astype(np.uint32),
    )


def partition_queries(
    batches: Iterable[pa.RecordBatch], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "block", pa.array(hash_partition(np.asarray(batch["id"]), n_blocks))
        )


def partition_pairs(
    batches: Iterable[pa.RecordBatch], match_ids: pa.Array, n_blocks: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of ``size`` ``query_id, match_id`` rows into one binary row per ``block``."""
    for chunk in chunk_batches(batches, size):
        pairs = chunk.append_column(
            "place", pc.index_in(chunk["match_id"], match_ids)
        ).drop_null()
        ids, offsets, indices = _build_exclusion_lists(pairs, n_blocks)
        blocks, block_starts = np.unique(
            hash_partition(ids, n_blocks), return_index=True
        )
        columns = np.repeat(ids, np.diff(offsets)), indices.astype(
            _index_dtype(match_ids)
        )
        packed = [
            to_binary_array(col, offsets[np.append(block_starts, -1)])
            for col in columns
        ]
        yield pa.record_batch([blocks, *packed], names=["block", "query_ids", "places"])


def merge_block(
    batches: Iterable[pa.RecordBatch], match_ids: pa.Array, size: int
) -> pa.Table:
    """Return a block's queries as ``id, features, barred``, merging pairs in chunks of ``size``."""
    query_batches = []

    def decode_pairs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_batches.append(
                batch.select(["id", "features"]).filter(batch["places"].is_null())
            )
            ids = from_binary_array(batch["query_ids"].drop_null(), np.int64)
            indices = from_binary_array(
                batch["places"].drop_null(), _index_dtype(match_ids)
            )
            yield pa.record_batch({"query_id": ids, "place": indices.astype(np.uint32)})

    ids, offsets, indices = (
        np.empty(0, np.int64),
        np.zeros(1, np.int64),
        np.empty(0, np.uint32),
    )
    for chunk in chunk_batches(decode_pairs(), size):
        merged = pa.table(
            {"query_id": np.repeat(ids, np.diff(offsets)), "place": indices}
        )
        ids, offsets, indices = _build_exclusion_lists(
            pa.concat_tables([merged, chunk])
        )
    excluded = pa.ListArray.from_arrays(
        offsets.astype(np.int32), match_ids.take(indices)
    )
    queries = pa.Table.from_batches(query_batches)
    return queries.append_column(
        "barred", excluded.take(pc.index_in(queries["id"], pa.array(ids)))
    )
