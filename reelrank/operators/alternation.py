"""Join-based and broadcast-based ALS solvers that produce the same factors.

MLlib's trainer supports only 32-bit ids, cannot warm-start, and keeps all ratings for an id in one
task. These solvers merge duplicate observations first and sum each movie's normal equations across
tasks.
"""

import math
from collections.abc import Iterator
from contextlib import closing, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.kernels.histories import (
    partition_observations,
    pack_histories,
    unpack_histories,
)
from reelrank.kernels.normal_equations import sums_width
from reelrank.kernels.sweep import Objective, AlsSweep
from reelrank.operators import least_squares
from reelrank.sources.scratch import cached, materialize, release, scratch_scope

# Each task shuffles sums for the whole catalog per iteration, so amortize that over many ratings.
_BLOCKS_PER_TASK = 16

_PARTITIONED_SCHEMA = "block int, width int, user_id binary, movie_id binary, weight binary, target binary"


class JoinAlsSolver:
    """Solver for any catalog size; each half-step joins the rating pairs with the fixed factors."""

    def __init__(self, pairs: DataFrame, objective: Objective):
        self._pairs = pairs
        self._objective = objective
        self._latest: list[DataFrame] = []

    def _fit(self, key: str, fixed_factors: DataFrame) -> DataFrame:
        rank, reg, implicit = self._objective
        gram = (
            least_squares.compute_gram_triangle(fixed_factors, rank)
            if implicit
            else 0.0
        )
        return least_squares.fit_factors(
            self._pairs, key, fixed_factors, rank, reg, gram
        )

    def users(self, movies: DataFrame) -> DataFrame:
        """Solve for the user factors with ``movies`` held fixed."""
        return self._fit("user_id", movies)

    def next_movies(self, movies: DataFrame) -> DataFrame:
        """Solve for the movie factors given ``users(movies)``, invalidating the previous result."""
        with scratch_scope(movies.sparkSession) as keep:
            updated_movies = keep(
                self._fit("movie_id", materialize(self.users(movies)))
            )
        release(*self._latest)
        self._latest = [updated_movies]
        return updated_movies

    def close(self) -> None:
        release(self._pairs, *self._latest)


class BroadcastAlsSolver:
    """Solver for catalogs known to fit in memory; iterations do not shuffle ratings.

    Each task solves its users against the broadcast movie factors and accumulates per-movie partial
    sums in the same pass. A user history has at most one entry per movie, so it is also bounded.
    """

    def __init__(self, histories: DataFrame, n_movies: int, objective: Objective):
        self._histories = histories
        self._n_movies = n_movies
        self._objective = objective
        self._shared: Broadcast | None = None

    def _share(self, movies: DataFrame) -> Broadcast:
        table = movies.select("id", "features").toArrow().sort_by("id")
        self.close()
        self._shared = movies.sparkSession.sparkContext.broadcast(table)
        return self._shared

    def close(self) -> None:
        if self._shared is not None:
            self._shared.destroy()
            self._shared = None

    def users(self, movies: DataFrame) -> DataFrame:
        broadcast_movies = self._share(movies)
        objective = self._objective

        def solve_users(batches):
            sweep = AlsSweep(broadcast_movies.value, objective)
            return map(sweep.solve_users, unpack_histories(batches))

        return self._histories.mapInArrow(solve_users, least_squares.SOLUTION_SCHEMA)

    def next_movies(self, movies: DataFrame) -> DataFrame:
        broadcast_movies = self._share(movies)
        objective = self._objective
        n_blocks = min(
            movies.sparkSession.sparkContext.defaultParallelism, self._n_movies
        )

        def compute_partial_sums(batches):
            yield AlsSweep(broadcast_movies.value, objective).movie_shares(
                unpack_histories(batches), n_blocks
            )

        def solve_block(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield AlsSweep(broadcast_movies.value, objective).solve_movies(
                batches, key[0].as_py(), n_blocks
            )

        partial_sums = self._histories.mapInArrow(
            compute_partial_sums, "block int, sums binary"
        )
        blocks = partial_sums.repartitionById(n_blocks, "block").groupBy("block")
        return blocks.applyInArrow(solve_block, least_squares.SOLUTION_SCHEMA)


def _build_history_blocks(
    observations: DataFrame, n_rows: int, merge_func: np.ufunc
) -> DataFrame:
    """Build one ``histories`` row per user block, balanced across full waves of tasks.

    Small inputs use only as many tasks as they have blocks, so the volume of shuffled partial sums
    scales with the number of ratings rather than the cluster size.
    """
    block_size = limits.RATINGS_IN_MEMORY.of(observations)
    n_cores = observations.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _BLOCKS_PER_TASK * block_size))
    n_tasks = min(n_cores * n_waves, math.ceil(n_rows / block_size))
    n_blocks = n_tasks * math.ceil(n_rows / (n_tasks * block_size))

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"histories": [pack_histories(batches, block_size, merge_func)]}
        )

    rows = observations.withColumns(
        {name: F.col(name).cast("long") for name in USER_MOVIE_KEY}
    )
    partitioned = rows.mapInArrow(
        lambda batches: partition_observations(
            batches, n_blocks, block_size, merge_func
        ),
        _PARTITIONED_SCHEMA,
    )
    blocks = partitioned.repartitionById(n_tasks, "block").groupBy("block")
    return blocks.applyInArrow(pack_block, "histories binary")


@contextmanager
def alternation(
    observations: DataFrame, n_movies: int, n_rows: int, objective: Objective
) -> Iterator[JoinAlsSolver | BroadcastAlsSolver]:
    """Yield a reusable solver for ``n_rows`` ``observations`` of ``n_movies`` distinct movies.

    Duplicate user-movie pairs are summed, or deduplicated if the objective is implicit.
    Materialize results before the context exits, because their dependencies are released on exit.
    """
    if (
        not 0
        < n_movies * sums_width(objective.rank)
        <= limits.SUMS_IN_MEMORY.of(observations)
    ):
        interactions = observations.distinct() if objective.implicit else observations
        pairs = least_squares.merge_duplicate_observations(interactions)
        with closing(JoinAlsSolver(materialize(pairs), objective)) as solver:
            yield solver
        return
    merge_func = np.maximum if objective.implicit else np.add
    with cached(_build_history_blocks(observations, n_rows, merge_func)) as histories:
        with closing(BroadcastAlsSolver(histories, n_movies, objective)) as solver:
            yield solver
        histories_rdd = histories.rdd
        # Traverse the lineage first: Spark only cleans up dependencies it has already resolved.
        histories_rdd.toDebugString()
    # No query owns the shuffle behind a cache, so its files are not removed on query completion.
    histories_rdd.cleanShuffleDependencies(blocking=True)
