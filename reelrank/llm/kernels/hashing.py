"""Vectorized 64-bit hashing of byte strings."""

import numpy as np

from reelrank.llm.kernels.ragged import Ragged, lengths_to_offsets, concat_ranges

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at every offset, zero-padding past the end."""
    hashed_width = min(width, 8)
    hashes = (
        sliding_uint64(np.concatenate([data, np.zeros(width, np.uint8)]))
        & LOW_BYTE_MASKS[hashed_width]
    )
    while step := min(hashed_width, width - hashed_width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        hashed_width += step
    return mix64(hashes[: len(data)])


def hash_rows(strings: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    n_chunks = (strings.lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    remaining = np.repeat(strings.lengths, n_chunks) - chunk_offsets
    chunks = sliding_uint64(strings.values)[
        np.repeat(strings.starts, n_chunks) + chunk_offsets
    ]
    chunks &= LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return Ragged(
        mix64(chunks + mix64(remaining.view(np.uint64))), lengths_to_offsets(n_chunks)
    ).sums()
