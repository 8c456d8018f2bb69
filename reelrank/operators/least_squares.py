"""Fit user or movie factors by least squares while holding the other side fixed.

Each id's normal equations are built with a regular Spark aggregation, so its ratings never have to
be collected in one task. Python only solves the resulting small linear systems.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid
from reelrank.kernels.arrays import to_matrix
from reelrank.kernels.normal_equations import solve_normal_equations
from reelrank.model import FactorModel
from reelrank.operators.skew import repartition_with_salt, skew_join, vector_join
from reelrank.sources.scratch import materialize

DEFAULT_REG = 0.01

SOLUTION_SCHEMA = "id bigint, features array<double>, weight double, explained double"


def as_observations(ratings: DataFrame) -> DataFrame:
    """Return the valid ratings as ``user_id, movie_id, weight, target``."""
    return ratings.filter(is_valid()).select(
        *USER_MOVIE_KEY, F.lit(1.0).alias("weight"), F.col("rating").alias("target")
    )


def merge_duplicate_observations(observations: DataFrame) -> DataFrame:
    """Sum duplicate observations into one row per user-movie pair without changing the fit."""
    return observations.groupBy(*USER_MOVIE_KEY).agg(
        F.sum("weight").alias("weight"), F.sum("target").alias("target")
    )


def _upper_triangle_terms(rank: int, weight_expr: str) -> list[str]:
    return [
        f"{weight_expr} * features[{i}] * features[{j}]"
        for i, j in zip(*np.triu_indices(rank))
    ]


def _sum_terms(terms: list[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias("sums")


def normal_equations(rank: int) -> Column:
    """Build an expression that aggregates ``features, weight, target`` rows into ``sums``."""
    moments = [f"target * features[{i}]" for i in range(rank)]
    return _sum_terms(["weight", *moments, *_upper_triangle_terms(rank, "weight")])


def compute_gram_triangle(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the upper triangle of the Gram matrix (the sum of the vectors' outer products)."""
    return np.array(
        vectors.agg(_sum_terms(_upper_triangle_terms(rank, "1D"))).first().sums,
        dtype=np.float64,
    )


def solve(sums: DataFrame, rank: int, reg: float, background=0.0) -> DataFrame:
    """Solve the normal equations in ``id, sums``, returning ``id, features, weight, explained``.

    ``explained`` is the reduction in squared error compared with predicting zero.
    """

    def solve_partition(batches):
        for batch in batches:
            yield solve_normal_equations(
                batch["id"], to_matrix(batch["sums"]), rank, reg, background
            )

    return sums.select("id", "sums").mapInArrow(solve_partition, SOLUTION_SCHEMA)


def fit_factors(
    observations: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    rank: int,
    reg: float,
    background=0.0,
) -> DataFrame:
    """Fit a vector for every value of ``key``, given the other side's ``fixed_factors``.

    Each vector minimises its squared error plus ``reg`` times its weight times its squared norm.
    Observations with no matching vector in ``fixed_factors`` are dropped.
    """
    (join_key,) = set(USER_MOVIE_KEY) - {key}
    vectors = fixed_factors.select(F.col("id").alias(join_key), "features")
    if limits.fits_broadcast(vectors):
        joined = repartition_with_salt(observations, key).join(
            F.broadcast(vectors), join_key
        )
    else:
        joined = repartition_with_salt(skew_join(observations, vectors, join_key), key)
    sums = joined.groupBy(F.col(key).alias("id")).agg(normal_equations(rank))
    return solve(sums, rank, reg, background)


def _cold_observations(
    observations: DataFrame, key: str, known_factors: DataFrame
) -> DataFrame:
    """Return the observations whose ``key`` has no vector in ``known_factors``."""
    known_ids = known_factors.select(F.col("id").alias(key))
    if limits.fits_broadcast(known_ids):
        return skew_join(observations, known_ids, key, "left_anti")
    # Cold-start ids are usually far fewer than known ids, and finding them shuffles ids, not ratings.
    rated_ids = observations.select(key).distinct()
    cold_ids = materialize(
        skew_join(rated_ids, known_ids, key, "left_anti", costly=True)
    )
    return vector_join(observations, cold_ids, key, "left_semi")


def fold_in(
    model: FactorModel, ratings: DataFrame, reg: float = DEFAULT_REG
) -> FactorModel:
    """Fit only the users and movies missing from ``model``, holding its existing factors fixed."""
    observations = as_observations(ratings)

    def fit_cold_start(
        key: str, known_factors: DataFrame, fixed_factors: DataFrame
    ) -> DataFrame:
        # Materialize so that each hot-key check during the fit does not rescan all ratings.
        cold_rows = materialize(_cold_observations(observations, key, known_factors))
        return materialize(
            with_rating_counts(
                fit_factors(cold_rows, key, fixed_factors, model.rank, reg)
            )
        )

    return FactorModel(
        fit_cold_start("user_id", model.users, model.movies),
        fit_cold_start("movie_id", model.movies, model.users),
        model.metadata,
    )


def with_rating_counts(
    solutions: DataFrame, weight_per_rating: float = 1.0
) -> DataFrame:
    """Convert solution weights to rating counts, returning ``id, n_ratings, features``."""
    n_ratings = F.rint(F.col("weight") / weight_per_rating).cast("long")
    return solutions.select("id", n_ratings.alias("n_ratings"), "features")
