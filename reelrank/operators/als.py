"""Factor model training with alternating least squares (ALS).

The objective is the squared error plus ``reg`` times each vector's squared L2 norm, weighted by its
rating count (Zhou et al., "Large-scale Parallel Collaborative Filtering", 2008). The implicit form
follows Hu et al., "Collaborative Filtering for Implicit Feedback Datasets", 2008.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelrank.functions.draws import DEFAULT_SEED, deterministic_uniform
from reelrank.functions.ratings import USER_MOVIE_KEY, has_ids
from reelrank.kernels.sweep import Objective
from reelrank.model import FactorModel, to_single_precision, create_metadata
from reelrank.operators.alternation import alternation
from reelrank.operators.least_squares import (
    DEFAULT_REG,
    as_observations,
    with_rating_counts,
)
from reelrank.sources.scratch import materialize, prompt_shuffle_cleanup, scratch_scope
from reelrank.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. With ``implicit``, rating values are ignored: rated pairs have
    preference 1 and confidence ``1 + alpha``; all others have preference 0 and confidence 1.
    """

    rank: int = 10
    iterations: int = 10
    reg: float = DEFAULT_REG
    seed: int = DEFAULT_SEED
    implicit: bool = False
    alpha: float = 10.0

    def __post_init__(self):
        if min(self.rank, self.iterations) < 1 or min(self.reg, self.alpha) <= 0:
            raise ValueError(
                f"rank, iterations, reg and alpha must be positive: {self}"
            )


def train_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train a model on the valid rows of ``ratings``; user factors are solved last.

    Up to rounding, the model depends only on the rows and ``settings``, not on the data layout or
    the cluster. Both factor tables include an ``n_ratings`` column.
    """
    rating_weight = settings.alpha if settings.implicit else 1.0
    objective = Objective(
        settings.rank, settings.reg / rating_weight, settings.implicit
    )
    with prompt_shuffle_cleanup(ratings.sparkSession), scratch_scope(
        ratings.sparkSession
    ) as keep:
        observations = _build_observations(ratings, settings)
        movies = materialize(_init_random_factors(observations, settings))
        n_movies, n_rows = movies.agg(F.count("*"), F.sum("n")).first()
        with alternation(observations, n_movies, n_rows, objective) as solver:
            for _ in range(settings.iterations):
                movies = solver.next_movies(movies)
            movies = keep(
                to_single_precision(with_rating_counts(movies, rating_weight))
            )
            users = keep(
                to_single_precision(
                    with_rating_counts(solver.users(movies), rating_weight)
                )
            )
    return _build_model(users, movies, settings)


def _init_random_factors(observations: DataFrame, settings: AlsSettings) -> DataFrame:
    # A constant first factor lets the first half-step fit each user's mean rating.
    noise = [
        deterministic_uniform(["id"], f"start {i}", settings.seed) - 0.5
        for i in range(1, settings.rank)
    ]
    movie_counts = observations.groupBy(F.col("movie_id").alias("id")).agg(
        F.count("*").alias("n")
    )
    return movie_counts.withColumn("features", F.array(F.lit(1.0), *noise))


def _build_observations(ratings: DataFrame, settings: AlsSettings) -> DataFrame:
    if not settings.implicit:
        return as_observations(ratings)
    alpha = float(settings.alpha)
    interactions = ratings.filter(has_ids()).select(*USER_MOVIE_KEY)
    return interactions.withColumns(
        {"weight": F.lit(alpha), "target": F.lit(1.0 + alpha)}
    )


def _build_model(
    users: DataFrame, movies: DataFrame, settings: AlsSettings, **metrics
) -> FactorModel:
    metadata = create_metadata(
        users.sparkSession,
        settings.rank,
        maxIter=settings.iterations,
        regParam=settings.reg,
        implicitPrefs=settings.implicit,
    )
    return FactorModel(users, movies, metadata | metrics)


def continue_als(
    ratings: DataFrame,
    initial_factors: DataFrame,
    checkpoint_dir: str,
    settings: AlsSettings = AlsSettings(),
) -> FactorModel:
    """Warm-start ALS in double precision from the movie vectors in ``initial_factors``.

    Missing movies are initialized to zero. Movie factors are solved last and checkpointed under
    ``checkpoint_dir`` after each iteration, so an interrupted run with the same inputs resumes
    after its last completed iteration. Each iteration's training RMSE is logged and recorded under
    ``trainRmse`` in the metadata.
    """
    if settings.implicit:
        raise ValueError("Only a fit of explicit ratings can be continued")
    observations = as_observations(ratings)
    initial_movies = _init_movie_factors(observations, initial_factors, settings.rank)
    n_movies, n_ratings, sum_squares, checksum = initial_movies.agg(
        F.count("*"),
        F.sum("n"),
        F.sum("squares"),
        F.bit_xor(F.xxhash64("checksum", "features")),
    ).first()
    run_id = uuid.uuid5(uuid.NAMESPACE_OID, f"{checksum} {settings.reg}")
    checkpoints = Table(ratings.sparkSession, f"{checkpoint_dir}/{run_id}")

    def load_movie_factors(iteration: int) -> DataFrame:
        return (
            checkpoints.read().filter(F.col("iteration") == iteration)
            if iteration
            else initial_movies
        )

    squared_error = F.greatest(F.lit(sum_squares) - F.sum("explained"), F.lit(0.0))
    rmse = F.sqrt(squared_error / (n_ratings or 1)).alias("rmse")
    completed = (
        checkpoints.read().groupBy("iteration").agg(rmse).collect()
        if checkpoints.exists()
        else []
    )
    rmse_history = [row.rmse for row in sorted(completed)[: settings.iterations]]
    movies = load_movie_factors(len(rmse_history))
    objective = Objective(settings.rank, settings.reg)
    with alternation(observations, n_movies, n_ratings, objective) as solver:
        for iteration in range(len(rmse_history) + 1, settings.iterations + 1):
            metrics = Observation()
            updated_movies = solver.next_movies(movies).withColumn(
                "iteration", F.lit(iteration)
            )
            movies = checkpoints.append(updated_movies.observe(metrics, rmse))
            rmse_history.append(metrics.get["rmse"])
            log.info("Iteration %d: training RMSE %.6f", iteration, rmse_history[-1])
        users = materialize(
            with_rating_counts(
                solver.users(load_movie_factors(settings.iterations - 1))
            )
        )
    return _build_model(
        users, with_rating_counts(movies), settings, trainRmse=rmse_history
    )


def _init_movie_factors(
    observations: DataFrame, initial_factors: DataFrame, rank: int
) -> DataFrame:
    """Return the initial vector and rating aggregates for each rated movie."""
    movie_stats = observations.groupBy(F.col("movie_id").alias("id")).agg(
        F.count("*").alias("n"),
        F.sum(F.pow("target", 2)).alias("squares"),
        F.sum(F.hash(*USER_MOVIE_KEY, "target") % (1 << 16)).alias("checksum"),
    )
    vector = F.coalesce("features", F.array_repeat(F.lit(0.0), rank))
    joined = movie_stats.join(initial_factors.select("id", "features"), "id", "left")
    return materialize(joined.withColumn("features", vector))
