"""Co-occurrence counts (users who like both movies), computed in tiles of the movie-movie matrix.

A movie is encoded as ``block << 32 | slot``. A cell key is ``row_code << 16 | column_code``, so its
high 32 bits identify the tile and its low 32 bits the position within that tile.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import positions_in_runs, unnest

_PRODUCTS_PER_CHUNK = 1 << 20


def count_cooccurrences(baskets: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
    """Yield sparse co-occurrence counts for the baskets as packed ``tile, cells, counts`` rows."""
    users, codes = map(np.asarray, unnest(baskets))
    basket_sizes = np.bincount(users)
    by_movie = np.argsort(codes)
    sizes = basket_sizes[users[by_movie]]
    ends = np.cumsum(basket_sizes)[users[by_movie]]
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // _PRODUCTS_PER_CHUNK)) + 1
    for rows, size, end in zip(
        *(np.split(arr, splits) for arr in (codes[by_movie], sizes, ends))
    ):
        other_idx = np.arange(size.sum()) + np.repeat(end - np.cumsum(size), size)
        keys, counts = np.unique(
            np.repeat(rows << 16, size) | codes[other_idx], return_counts=True
        )
        starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))

        def pack_by_tile(values: np.ndarray) -> list[bytes]:
            return [
                part.tobytes()
                for part in np.split(values.astype(np.uint32), starts[1:])
            ]

        yield pa.record_batch(
            {
                "tile": keys[starts] >> 32,
                "cells": pack_by_tile(keys),
                "counts": pack_by_tile(counts),
            }
        )


def select_tile_top_k(
    batches: Iterable[pa.RecordBatch],
    width: int,
    max_count: int,
    k: int,
    min_count: int,
) -> pa.RecordBatch:
    """Aggregate one tile and return each row's top ``k`` pairs by Jaccard similarity.

    Only pairs with a count of at least ``min_count`` are considered. Each input record holds packed
    partial counts, one user's ``row_slots`` and ``column_slots``, or the movies on the tile's axes.
    """
    tile = np.zeros((width, width), np.min_scalar_type(max_count))
    for record in (record for batch in batches for record in batch.to_struct_array()):
        if record["cells"].is_valid:
            cells = np.frombuffer(record["cells"].as_buffer(), np.uint32)
            counts = np.frombuffer(record["counts"].as_buffer(), np.uint32)
            tile.ravel()[(cells >> 16) * width + (cells & 0xFFFF)] += counts
        elif record["row_slots"].is_valid:
            tile[np.ix_(record["row_slots"].values, record["column_slots"].values)] += 1
        else:
            row_ids, row_likes = map(np.asarray, record["row_movies"].values.flatten())
            column_ids, column_likes = map(
                np.asarray, record["column_movies"].values.flatten()
            )

    if row_ids[0] == column_ids[0]:
        np.fill_diagonal(tile, 0)
    rows, columns = np.divmod(np.flatnonzero(tile >= max(min_count, 1)), width)
    counts = tile[rows, columns].astype(np.int64)
    jaccard = counts / (row_likes[rows] + column_likes[columns] - counts)
    # Slots are ordered by id and the sort is stable, so ties go to the lower id.
    order = np.lexsort((-jaccard, rows.astype(np.uint16)))
    top_k = order[positions_in_runs(rows) < k]
    return pa.record_batch(
        {
            "movie_id": row_ids[rows[top_k]],
            "other_id": column_ids[columns[top_k]],
            "n_common": counts[top_k],
            "jaccard": jaccard[top_k],
        }
    )
