"""Locality-sensitive hashing (LSH) for edit distance, with exact verification of candidates.

The CGK embedding is a random walk over a string: each step emits the current symbol, and a random
bit, shared by all strings for that step and symbol, decides whether to advance. After an edit, two
walks diverge until they resynchronize, so a small edit distance maps to a small Hamming distance
(Chakraborty, Goldenberg and Koucký, 2016). Each LSH key samples coordinates from one embedding
(Zhang and Zhang, "EmbedJoin", 2017).
"""

from dataclasses import dataclass

import numpy as np

from reelrank.llm.kernels.ragged import Ragged


@dataclass(frozen=True)
class Walks:
    """Independent CGK embeddings of windows, each with its own sampled coordinates.

    Both arrays have one row per embedding and one column per step. A symbol's random bit is the top
    bit of its product with ``coins``. ``weights`` is zero at unsampled coordinates.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, width: int, count: int, n_sampled: int, rng: np.random.Generator
    ) -> "Walks":
        # A walk takes two steps per symbol on average; later coordinates would mostly be padding.
        shape = (count, 2 * width)
        multipliers, weights = rng.integers(
            2**64, size=(2, *shape), dtype=np.uint64
        ) | np.uint64(1)
        return cls(
            multipliers, weights * (rng.random(shape).argsort(axis=1) < n_sampled)
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash the sampled coordinates into one LSH key per embedding and window."""
        # The random bit for padding symbol 0 is always 0, so a walk never advances past it.
        padded = np.pad(windows, ((0, 0), (0, 1)))
        cursors = np.tile(
            np.arange(len(windows)) * padded.shape[1], (len(self.coins), 1)
        )
        keys = np.zeros(cursors.shape, np.uint64)
        for multipliers, weights in zip(self.coins.T, self.weights.T):
            symbols = padded.take(cursors, mode="wrap")
            sampled = np.flatnonzero(weights)
            keys[sampled] += symbols[sampled] * weights[sampled, None]
            symbols *= multipliers[:, None]
            symbols >>= np.uint64(63)
            cursors += symbols.view(np.int64)
        return keys


def extract_windows(texts: Ragged, starts: np.ndarray, width: int) -> np.ndarray:
    """Return ``width`` symbols from each start position, zero-padded past the end of the text."""
    positions = starts[:, None] + np.arange(width)
    in_bounds = positions < texts.stops[texts.row_of(starts), None]
    return texts.values.take(positions, mode="clip") * in_bounds


def find_best_fuzzy_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Each dynamic programming column is stored as two bitmasks of positive and negative deltas
    (Myers, "A fast bit-vector algorithm for approximate string matching", 1999). In the usual
    notation, ``vp``/``vn`` are the vertical deltas and ``hp``/``hn`` the horizontal ones.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    all_ones = (1 << len(pattern)) - 1
    top_bit = len(pattern) - 1
    vp = all_ones
    vn = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for stop, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & vp) + vp) ^ vp | match_mask | vn) & all_ones
        hp = vn | all_ones & ~(diag_zero | vp)
        hn = vp & diag_zero
        distance += (hp >> top_bit) - (hn >> top_bit)
        vp = (hn << 1 | ~(diag_zero | hp << 1)) & all_ones
        vn = hp << 1 & diag_zero
        if distance < best[0]:
            best = distance, stop
    return best
