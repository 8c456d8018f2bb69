"""Per-task work for one alternating least squares (ALS) iteration with broadcast movie factors."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import to_matrix
from reelrank.kernels.histories import Block
from reelrank.kernels.memory import reuse_freed_arrays
from reelrank.kernels.normal_equations import solve_normal_equations, sums_width


class Objective(NamedTuple):
    """ALS objective. With ``implicit``, every user-movie pair also counts once as a zero rating."""

    rank: int
    reg: float
    implicit: bool = False


class AlsSweep:
    """Runs ALS updates on user history blocks, given all movies' ``id, features`` sorted by id."""

    def __init__(self, movies: pa.Table, objective: Objective):
        reuse_freed_arrays()
        self.ids = np.asarray(movies["id"])
        self.vectors = to_matrix(movies["features"])
        self.rank, self.reg, self.implicit = objective

    def _background(self, vectors: np.ndarray) -> np.ndarray:
        return self.implicit * (vectors.T @ vectors)[np.triu_indices(self.rank)]

    def solve_users(self, block: Block) -> pa.RecordBatch:
        movie_factors = self.vectors[np.searchsorted(self.ids, block.movie_ids)]
        sums = block.by_user.sums(movie_factors)
        return solve_normal_equations(
            block.user_ids, sums, self.rank, self.reg, self._background(self.vectors)
        )

    def movie_shares(self, histories: Iterable[Block], n_blocks: int) -> pa.RecordBatch:
        """Pack these users' partial sums per movie block, prefixed with the shared Gram term."""
        sums = np.zeros((len(self.ids), sums_width(self.rank)))
        gram = self._background(self.vectors[:0])
        for block in histories:
            user_factors = to_matrix(self.solve_users(block)["features"])
            movie_idx = np.searchsorted(self.ids, block.movie_ids)
            sums[movie_idx] += block.by_movie.sums(user_factors)
            gram += self._background(user_factors)
        packed = [
            np.append(gram, part).tobytes() for part in np.array_split(sums, n_blocks)
        ]
        return pa.record_batch(
            {"block": np.arange(n_blocks, dtype=np.int32), "sums": packed}
        )

    def solve_movies(
        self, partials: Iterable[pa.RecordBatch], block: int, n_blocks: int
    ) -> pa.RecordBatch:
        total = sum(
            np.frombuffer(part.as_buffer())
            for batch in partials
            for part in batch["sums"]
        )
        gram, sums = np.split(total, [self.rank * (self.rank + 1) // 2])
        ids = np.array_split(self.ids, n_blocks)[block]
        sums = sums.reshape(len(ids), sums_width(self.rank))
        return solve_normal_equations(ids, sums, self.rank, self.reg, gram)
