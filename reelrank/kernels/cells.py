"""A k-d tree that partitions unit-normalized vectors into cells with equal point counts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import row_norms, to_matrix


class KdTree(NamedTuple):
    """A PCA rotation and, for each level, every node's split axis and threshold."""

    rotation: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / row_norms(vectors)[:, None]


def _fit_median_splits(
    points: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split ``points`` at the median of each node's highest-variance axis, for ``depth`` levels."""
    # Truncate the points, or repeat them if there are too few, so that every split is even.
    nodes = np.resize(
        points, (1, max(len(points) >> depth, 1) << depth, points.shape[1])
    )
    levels = []
    for _ in range(depth):
        n_nodes, node_size, rank = nodes.shape
        node_indices = np.arange(n_nodes)
        axes = nodes.var(axis=1).argmax(axis=1)
        nodes = nodes[
            node_indices[:, None], np.argsort(nodes[node_indices, :, axes], axis=1)
        ]
        levels.append((axes, nodes[node_indices, node_size // 2, axes]))
        nodes = nodes.reshape(2 * n_nodes, node_size // 2, rank)
    return levels


def fit_tree(sample: np.ndarray, depth: int) -> KdTree:
    points = _normalize_rows(sample)
    centred = points - points.mean(axis=0)
    rotation = np.linalg.eigh(centred.T @ centred).eigenvectors
    return KdTree(rotation, _fit_median_splits(points @ rotation, depth))


def fit_subtree(sample: pa.Table, rotation: np.ndarray, depth: int) -> pa.Table:
    """Fit a subtree for one ``cell``, returning one row of ``axes`` and ``cuts`` in level order."""
    points = _normalize_rows(to_matrix(sample.sort_by("draw")["features"])) @ rotation
    axes, thresholds = map(np.concatenate, zip(*_fit_median_splits(points, depth)))
    return pa.table({"cell": sample["cell"][:1], "axes": [axes], "cuts": [thresholds]})


def attach_subtrees(tree: KdTree, subtrees: pa.Table, depth: int) -> KdTree:
    """Extend ``tree`` with each cell's subtree. Cells without one get split thresholds of zero."""
    shape = (1 << len(tree.levels), (1 << depth) - 1)
    cells = np.asarray(subtrees["cell"])
    axes = np.zeros(shape, np.int64)
    thresholds = np.zeros(shape)
    axes[cells], thresholds[cells] = to_matrix(subtrees["axes"]), to_matrix(
        subtrees["cuts"]
    )
    spans = [slice((1 << level) - 1, (2 << level) - 1) for level in range(depth)]
    new_levels = [
        (axes[:, span].ravel(), thresholds[:, span].ravel()) for span in spans
    ]
    return KdTree(tree.rotation, tree.levels + new_levels)


def find_cells_within_radius(tree: KdTree, vectors: np.ndarray, radii: np.ndarray):
    """Return row and cell indices for each vector's containing cell and all cells in its radius.

    Distances are between unit vectors. The first ``len(vectors)`` entries are the containing cells.
    """
    rotation, levels = tree
    points = _normalize_rows(vectors) @ rotation
    rows = np.arange(len(points))
    nodes = np.zeros(len(points), np.int32)
    sq_distances = np.zeros_like(points)
    for axes, thresholds in levels:
        offsets = points[rows, axes[nodes]] - thresholds[nodes]
        far_sq_distances = sq_distances.copy()
        far_sq_distances[np.arange(len(rows)), axes[nodes]] = offsets**2
        in_radius = far_sq_distances.sum(axis=1) < radii[rows] ** 2
        near_children = 2 * nodes + (offsets >= 0)
        rows = np.concatenate([rows, rows[in_radius]])
        nodes = np.concatenate([near_children, near_children[in_radius] ^ 1])
        sq_distances = np.concatenate([sq_distances, far_sq_distances[in_radius]])
    return rows, nodes
