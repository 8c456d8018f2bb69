"""An inverted multi-index (Babenko and Lempitsky, 2012) with exact candidate verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import row_dots, to_lists, to_matrix
from reelrank.kernels.union_find import UnionFind
from reelrank.llm.kernels.ragged import Ragged, mark_run_starts

_KMEANS_ITERATIONS = 10
_ENTRIES_PER_BATCH = 1 << 21
_RECALL_TRIALS = 2_000

# Similarities this close to the threshold are recomputed so that matrix blocking cannot affect them.
_ROUNDING_TOLERANCE = 1e-9


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows, leaving zero rows unchanged. Rescales first to avoid overflow."""
    scaled = _rescale_rows(matrix)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.25)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents)


def pad_and_normalize(vectors: pa.Array, dimension: int) -> np.ndarray:
    lists = Ragged.from_lists(vectors)
    matrix = np.zeros((len(lists), dimension))
    matrix[lists.rows(), lists.places()] = lists.values
    return normalize_rows(matrix)


def _codebook_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances from points to codewords, up to an additive constant per row."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_kmeans(points: np.ndarray, size: int) -> np.ndarray:
    codebook = points[:size].copy()
    batches = np.array_split(points, 1 + len(points) * size // _ENTRIES_PER_BATCH)
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_codebook_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=len(codebook))
        np.add.at(sums, labels, points)
        codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """One codebook per vector half. A cell is a pair of codewords, numbered in row-major order."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "MultiIndex":
        """Fit both codebooks on a sample of unit vectors, which must be in random order."""
        return cls(
            *(_fit_kmeans(half, size) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def nearest_cells(self, unit_vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's ``count`` nearest cells in order, using multi-sequence traversal.

        With both codebooks sorted by distance, each grid row is traversed from left to right. Each
        step picks the nearest cell on the frontier, which holds every row's first unvisited cell.
        """
        half_dists = map(
            _codebook_distances,
            np.array_split(unit_vectors, 2, axis=1),
            (self.first, self.second),
        )
        (row_dists, rows), (column_dists, columns) = (
            (np.sort(dists)[:, :count], np.argsort(dists, kind="stable")[:, :count])
            for dists in half_dists
        )
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, np.int64)
        queries = np.arange(len(unit_vectors))
        cells = np.empty((len(unit_vectors), count), np.int32)
        for step in range(count):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[queries, row]
            cells[:, step] = (
                rows[queries, row] * len(self.second) + columns[queries, column]
            )
            next_column[queries, row] = column + 1
            frontier[queries, row] = (
                row_dists[queries, row] + column_dists[queries, column + 1]
            )
        return cells

    def probe_lists(self, vectors: pa.Array, count: int) -> pa.Array:
        dimension = self.first.shape[1] + self.second.shape[1]
        return to_lists(
            self.nearest_cells(pad_and_normalize(vectors, dimension), count)
        )

    def probes_for_recall(
        self, sample: np.ndarray, threshold: float, recall: float
    ) -> int:
        """Estimate the minimum probe count that reaches ``recall`` for pairs at the threshold.

        Synthetic neighbors are built by rotating sampled vectors toward others by the threshold angle.
        """
        rng = np.random.default_rng(0)
        points, targets = sample[rng.integers(len(sample), size=(2, _RECALL_TRIALS))]
        targets = targets + rng.normal(0, 1e-6, targets.shape)
        orthogonal = normalize_rows(
            targets - row_dots(points, targets)[:, None] * points
        )
        neighbors = threshold * points + np.sqrt(1 - threshold**2) * orthogonal
        n_probes = 1
        while True:
            n_probes = min(4 * n_probes, self.n_cells)
            cells = self.nearest_cells(points, n_probes)
            neighbor_cells = self.nearest_cells(neighbors, n_probes)
            hits = (cells == neighbor_cells[:, :1]) | (neighbor_cells == cells[:, :1])
            meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
            if meets_recall.any():
                return int(meets_recall.argmax()) + 1


def assign_shards(cells, n_shards, n_cells: int):
    """Range-partition cells into shards so that each vector's probes span only a few shards."""
    return cells * n_shards // n_cells


class TileEdges:
    """Computes the similarity edges for one tile of a shard.

    Each vector is assigned to its nearest cell and compared with the vectors in the cells it probes.
    If two vectors probe each other's cells, only the probe from the lower id produces an edge.
    """

    def __init__(self, tile: pa.Table, threshold: float):
        self.tile = tile.sort_by("id")
        self.threshold = threshold
        self.vectors = _rescale_rows(to_matrix(self.tile["vector"]))
        self.norms = np.sqrt(row_dots(self.vectors, self.vectors))
        self.units = self.vectors / self.norms[:, None]
        self.cells = to_matrix(self.tile["cells"]).astype(np.int32)
        self.sides = np.asarray(self.tile["side"])

    def _visits(self, n_cells: int):
        """Yield batches of (query rows, member rows) for each non-empty cell in the shard."""
        shard, n_shards = (self.tile[name][0].as_py() for name in ("shard", "n_shards"))
        rows, probe_ranks = np.nonzero(
            assign_shards(self.cells.astype(np.int64), n_shards, n_cells) == shard
        )
        order = np.argsort(cells := self.cells[rows, probe_ranks], kind="stable")
        for probes in np.split(
            order, np.flatnonzero(mark_run_starts(cells[order]))[1:]
        ):
            queries = rows[probes]
            members = rows[probes[probe_ranks[probes] == 0]]
            n_entries = (
                len(queries)
                * len(members)
                * max(self.cells.shape[1], self.units.shape[1])
            )
            if len(members):
                for query_batch in np.array_split(
                    queries, 1 + n_entries // _ENTRIES_PER_BATCH
                ):
                    yield query_batch, members

    def _links(
        self, queries: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cosines = self.units[queries] @ self.units[members].T
        rows, columns = np.nonzero(cosines >= self.threshold - _ROUNDING_TOLERANCE)
        src = queries[rows]
        dst = members[columns]
        cosines = cosines[rows, columns]
        is_edge = self.sides[src] + self.sides[dst] == 0
        reverse_pairs = np.flatnonzero(is_edge & (src >= dst))
        is_edge[reverse_pairs] = (
            self.cells[dst[reverse_pairs]] != self.cells[src[reverse_pairs], :1]
        ).all(axis=1)
        if len(
            borderline := np.flatnonzero(cosines < self.threshold + _ROUNDING_TOLERANCE)
        ):
            a, b = src[borderline], dst[borderline]
            dot_products = row_dots(self.vectors[a], self.vectors[b])
            cosines[borderline] = dot_products / (self.norms[a] * self.norms[b])
        is_edge &= cosines >= self.threshold
        return src[is_edge], dst[is_edge]

    def summary(self, n_cells: int) -> pa.Table:
        """Return the degree and connected-component ``root`` of each ``id`` that has an edge.

        The degree, ``n_links``, counts every copy of a neighbor.
        """
        ids = np.asarray(self.tile["id"])
        copies = np.asarray(self.tile["copies"])
        n_links = np.zeros(len(ids), np.int64)
        union_find = UnionFind(len(ids))
        for queries, members in self._visits(n_cells):
            src, dst = self._links(queries, members)
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            union_find.join(src, dst)
        table = pa.table({"id": ids, "n_links": n_links, "root": ids[union_find.roots]})
        return table.filter(n_links > 0)
