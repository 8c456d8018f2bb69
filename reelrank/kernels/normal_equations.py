"""Batched ridge regression using the normal equations.

Each id's ``(y, weight, target)`` observations reduce to one row of sufficient statistics: the total
weight, then ``sum(target * y)``, then the upper triangle of ``sum(weight * y * y')``. These rows
are additive, so the observations for one id can be split across any number of tasks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import to_lists

_ENTRIES_PER_SOLVE = 1 << 22

# Small enough for the operands of a batched matrix product to fit in the CPU cache.
_OBSERVATIONS_PER_PRODUCT = 1 << 13


def sums_width(rank: int) -> int:
    return 1 + rank + rank * (rank + 1) // 2


def _batch_owners_by_count(counts: np.ndarray) -> list[np.ndarray]:
    """Bucket owners by observation count so that each bucket shares one padded, batched product."""
    owners = np.argsort(counts, kind="stable")
    size_buckets = np.frexp(counts[owners] ** 2)[1]
    chunk_ids = np.cumsum(counts[owners]) // _OBSERVATIONS_PER_PRODUCT
    return np.split(owners, np.flatnonzero(np.diff(size_buckets + chunk_ids)) + 1)


class BatchLayout(NamedTuple):
    """Observations arranged for batched matrix products, reusable with any factor vectors.

    ``owners`` indexes the side being solved, and ``partners`` indexes the fixed side (1-based, with
    0 as padding). Each row of ``shapes`` holds a batch's owner count and padded length per owner.
    Entries have weight ``unit``, except those at ``odd_places``, which use ``odd_weights``.
    ``totals`` holds the total weight per owner.
    """

    owners: np.ndarray
    shapes: np.ndarray
    partners: np.ndarray
    targets: np.ndarray
    unit: np.ndarray
    odd_places: np.ndarray
    odd_weights: np.ndarray
    totals: np.ndarray

    def _products(
        self, factors: np.ndarray, start: int, n_owners: int, length: int
    ) -> np.ndarray:
        """Return one flattened matrix product per owner for the batch at entry offset ``start``."""
        rank = factors.shape[1] - 1
        end = start + n_owners * length
        y = factors.take(self.partners[start:end], axis=0)
        y[:, rank] = self.targets[start:end]
        overrides = slice(*self.odd_places.searchsorted(np.uint32([start, end])))
        weighted = y.copy()
        scales = self.odd_weights[overrides].astype(np.float64) / self.unit
        weighted[self.odd_places[overrides] - start, :rank] *= scales[:, None]
        shape = n_owners, length, rank + 1
        products = y.reshape(shape)[:, :, :rank].transpose(0, 2, 1) @ weighted.reshape(
            shape
        )
        return products.reshape(n_owners, rank * (rank + 1))

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """Compute one row of sufficient statistics per owner, given all partner vectors."""
        rank = vectors.shape[1]
        i, j = np.triu_indices(rank)
        # Append the target to each vector so one product gives both moments and the Gram matrix.
        stat_idx = np.append(np.arange(rank) * (rank + 1) + rank, i * (rank + 1) + j)
        factors = np.pad(vectors, ((1, 0), (0, 1)))
        sums = np.empty((len(self.owners), sums_width(rank)))
        owner_start = start = 0
        for n_owners, length in self.shapes.tolist():
            batch = self.owners[owner_start : owner_start + n_owners]
            sums[batch, 1:] = self._products(factors, start, n_owners, length)[
                :, stat_idx
            ]
            owner_start = owner_start + n_owners
            start = start + n_owners * length
        sums[:, 0] = self.totals
        sums[:, rank + 1 :] *= self.unit
        return sums


def build_batch_layout(
    owners, n_owners: int, partners, weights, targets
) -> BatchLayout:
    """Precompute the sorting and padding, which do not depend on the factor vectors."""
    owner_dtype = np.min_scalar_type(n_owners)
    by_owner = np.argsort(owners.astype(owner_dtype), kind="stable").astype(np.uint32)
    counts = np.bincount(owners, minlength=n_owners)
    starts = np.cumsum(counts) - counts
    batches = _batch_owners_by_count(counts)
    shapes = np.array([(len(batch), counts[batch].max(initial=0)) for batch in batches])
    valid_mask, indices = [], []
    for batch, length in zip(batches, shapes[:, 1]):
        positions = np.arange(length)
        valid_mask.append(positions < counts[batch, None])
        indices.append(by_owner.take(starts[batch, None] + positions, mode="clip"))
    valid_mask = np.concatenate(valid_mask, axis=None)
    indices = np.concatenate(indices, axis=None)
    partner_codes = (
        partners.astype(np.min_scalar_type(int(partners.max(initial=0)) + 1)) + 1
    )
    base_weight = np.float64(weights.min() if weights.size and weights.all() else 1)
    override_idx = np.flatnonzero(
        valid_mask & (weights != base_weight)[indices]
    ).astype(np.uint32)
    return BatchLayout(
        np.concatenate(batches).astype(owner_dtype),
        shapes,
        partner_codes[indices] * valid_mask,
        targets[indices],
        base_weight,
        override_idx,
        weights[indices[override_idx]],
        np.bincount(owners, weights, n_owners),
    )


def sum_observations(
    owners, n_owners: int, vectors, partners, weights, targets
) -> np.ndarray:
    """Compute one row of sufficient statistics per owner.

    Observation ``n`` has ``y = vectors[partners[n]]``.
    """
    return build_batch_layout(owners, n_owners, partners, weights, targets).sums(
        vectors
    )


def solve_normal_equations(
    ids, sums: np.ndarray, rank: int, reg: float, gram=0.0
) -> pa.RecordBatch:
    """Solve each row of ``sums``, returning its factor vector and the reduction in squared error.

    The L2 penalty is ``reg`` times the total weight. ``gram`` is a shared Gram matrix term that is
    added to every upper triangle.
    """
    i, j = np.triu_indices(rank)
    triu_idx = np.empty((rank, rank), np.intp)
    triu_idx[i, j] = triu_idx[j, i] = np.arange(len(i))
    penalties = reg * sums[:, 0]
    moments = sums[:, 1 : rank + 1]
    triangles = sums[:, rank + 1 :]
    vectors = np.empty_like(moments)
    chunk_size = max(1, _ENTRIES_PER_SOLVE // rank**2)
    for start in range(0, len(sums), chunk_size):
        chunk = slice(start, start + chunk_size)
        matrices = (triangles[chunk] + gram + penalties[chunk, None] * (i == j))[
            :, triu_idx
        ]
        vectors[chunk] = np.linalg.solve(matrices, moments[chunk, :, None])[:, :, 0]
    explained = (vectors * (moments + penalties[:, None] * vectors)).sum(axis=1)
    return pa.record_batch(
        {
            "id": ids,
            "features": to_lists(vectors),
            "weight": sums[:, 0],
            "explained": explained,
        }
    )
