"""Connected components of a graph that is small enough for one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


class UnionFind:
    """Disjoint sets over ``range(size)``; ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def find_roots(edges: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map every ``node`` of the edges ``a, b`` to the root of its component, as ``target``."""
    pairs = [np.stack([batch["a"], batch["b"]]) for batch in edges]
    if pairs:
        nodes, endpoints = np.unique(np.hstack(pairs), return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.join(*endpoints.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "target": nodes[union_find.roots]})
