"""SimHash fingerprints and vantage-point trees for Hamming radius search."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from reelrank.kernels.union_find import UnionFind
from reelrank.llm.kernels.ragged import Ragged, lengths_to_offsets, concat_ranges
from reelrank.llm.kernels.words import NON_WHITESPACE, split_words

_VANTAGE_CANDIDATES = 4
_LEAF_SIZE = 256
_PAIRS_PER_BATCH = 1 << 20

# Fraction of candidate pairs a split must prune to justify replicating points on both sides.
_MIN_SPLIT_GAIN = 0.1


def fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Compute each text's SimHash: the bitwise majority of the XXH64 hashes of its shingles."""
    words = split_words(texts, NON_WHITESPACE)
    n_words = np.diff(words.bounds)
    widths = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - widths + 1
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    starts = words.spellings.offsets[first_words].tolist()
    stops = (
        words.spellings.offsets[first_words + np.repeat(widths, n_shingles)] - 1
    ).tolist()
    data = words.spellings.values.tobytes()
    hashes = np.array(
        [xxh64_intdigest(data[a:b], seed) for a, b in zip(starts, stops)], "<u8"
    )
    bit_counts = Ragged(
        hashes.view(np.uint8).reshape(-1, 8), lengths_to_offsets(n_shingles)
    ).bit_counts()
    majority = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def hamming_distance(left: np.ndarray, right) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


@dataclass(frozen=True)
class Split:
    """A split of points into overlapping inner and outer sides by distance to a vantage point.

    By the triangle inequality, two points within ``radius`` of each other differ by at most that
    much in their distance to the vantage point. Extending the inner side to ``boundary + radius``
    therefore guarantees that both points of every such pair share a side.
    """

    vantage: np.int64
    boundary: int
    radius: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = hamming_distance(points, self.vantage)
        return distances <= self.boundary + self.radius, distances > self.boundary


def find_best_split(points: np.ndarray, radius: int) -> Split | None:
    """Try a few vantage points and return the split with the fewest candidate pairs.

    Return ``None`` if no split prunes enough pairs.
    """
    best_split = None
    min_pairs = (1 - _MIN_SPLIT_GAIN) * len(points) ** 2
    for vantage in points[:: -(-len(points) // _VANTAGE_CANDIDATES)]:
        n_within = np.cumsum(
            np.bincount(hamming_distance(points, vantage), minlength=65 + radius)
        )
        n_pairs = n_within[radius:] ** 2 + (len(points) - n_within[:65]) ** 2
        if n_pairs.min() < min_pairs:
            best_split = Split(vantage, int(n_pairs.argmin()), radius)
            min_pairs = n_pairs.min()
    return best_split


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree. A node is a shard id or a split with two subtrees."""

    shard: int = -1
    split: Split | None = None
    children: tuple["ShardTree", ...] = ()

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, points_per_shard: int) -> "ShardTree":
        shard_ids = count()

        def build_subtree(points: np.ndarray) -> ShardTree:
            split = (
                find_best_split(points, radius)
                if len(points) > points_per_shard
                else None
            )
            if split is None:
                return cls(next(shard_ids))
            return cls(
                -1,
                split,
                tuple(build_subtree(points[side]) for side in split.sides(points)),
            )

        return build_subtree(sample)

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route points down the tree, yielding each shard id reached and its points."""
        if self.split is None:
            yield self.shard, points
        elif len(points):
            for child, side in zip(self.children, self.split.sides(points)):
                yield from child.route(points[side])

    def assign(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if routes := dict(self.route(np.asarray(batch["fingerprint"]))):
            shards = np.repeat(
                list(routes), [len(points) for points in routes.values()]
            )
            points = np.concatenate(list(routes.values()))
            yield pa.record_batch({"shard": shards, "fingerprint": points})


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``radius`` in batches. Pairs may be duplicated."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        subset = points[indices]
        if len(indices) > _LEAF_SIZE and (split := find_best_split(subset, radius)):
            stack += [indices[side] for side in split.sides(subset)]
            continue
        step = max(1, _PAIRS_PER_BATCH // max(len(indices), 1))
        for start in range(0, len(indices), step):
            distances = hamming_distance(
                subset[start : start + step, None], subset[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            yield indices[start + left[left < right]], indices[
                start + right[left < right]
            ]


def all_links(tile: pa.Table, radius: int) -> pa.Table:
    """Return every pair ``a < b`` of a shard's fingerprints within ``radius``."""
    points = np.sort(tile["fingerprint"])
    left, right = map(np.concatenate, zip(*find_pairs_within_radius(points, radius)))
    return pa.table({"a": points[left], "b": points[right]})


def spanning_links(tile: pa.Table, radius: int) -> pa.Table:
    """Return the edges of a forest with the same connected components as ``all_links``."""
    points = np.sort(tile["fingerprint"])
    union_find = UnionFind(len(points))
    for left, right in find_pairs_within_radius(points, radius):
        union_find.join(left, right)
    roots = points[union_find.roots]
    return pa.table({"a": roots[roots != points], "b": points[roots != points]})
