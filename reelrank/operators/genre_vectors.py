"""Predict cold-start movie vectors from genres, using ridge regression on existing vectors."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.operators.catalog import get_genre_sets
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize

# The intercept is fitted as a genre shared by every movie. No real genre has an empty name.
_INTERCEPT_KEY = ""

_WEIGHTS_SCHEMA = "genre string, pos int, weight double"
_RESIDUAL_TOLERANCE = 1e-24


def predict_vectors_from_genres(
    movies: DataFrame, vectors: DataFrame, reg: float = 0.01
) -> DataFrame:
    """Predict vectors for catalog movies missing from ``vectors``, as ``movie_id, pos, value``.

    A prediction is an intercept plus one vector per genre; ``reg`` does not apply to the intercept.
    """
    movie_genres = get_genre_sets(movies).withColumn(
        "genre_set", F.array_prepend("genre_set", _INTERCEPT_KEY)
    )
    known_vectors = vectors.selectExpr("id AS movie_id", "features")
    entries = movie_genres.join(known_vectors, "movie_id").select(
        "genre_set", F.posexplode("features")
    )
    # Aggregate movies with the same genre set into one weighted training example.
    by_genre_set = entries.groupBy("genre_set", "pos")
    examples = materialize(
        by_genre_set.agg(F.count("*").alias("n"), F.sum("col").alias("total"))
    )
    terms = examples.withColumn("genre", F.explode("genre_set"))
    n_genres = terms.select("genre").distinct().count()
    fits_memory = n_genres**2 <= limits.SUMS_IN_MEMORY.of(movies)
    weights = (_solve_directly if fits_memory else _solve_conjugate_gradient)(
        terms, reg
    )

    cold_movies = movie_genres.join(known_vectors, "movie_id", "left_anti")
    cold_genres = (
        cold_movies.select("genre_set")
        .distinct()
        .withColumn("genre", F.explode("genre_set"))
    )
    predictions = (
        skew_join(cold_genres, weights, "genre")
        .groupBy(F.array_join("genre_set", "|").alias("genres"), "pos")
        .agg(F.sum("weight").alias("value"))
    )
    cold_movies = cold_movies.select(
        "movie_id", F.array_join("genre_set", "|").alias("genres")
    )
    return skew_join(cold_movies, materialize(predictions), "genres").drop("genres")


def _aggregate_moments(terms: DataFrame) -> DataFrame:
    return terms.groupBy("genre", "pos").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def _solve_directly(terms: DataFrame, reg: float) -> DataFrame:
    """Aggregate the normal equations in Spark and solve in NumPy; they must fit on the driver."""
    spark = terms.sparkSession
    moments = _aggregate_moments(terms).toArrow().to_pandas()
    if moments.empty:
        return spark.createDataFrame([], _WEIGHTS_SCHEMA)
    genre_pairs = terms.where("pos = 0").withColumn("other", F.explode("genre_set"))
    counts = (
        genre_pairs.groupBy("genre", "other")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    targets = moments.pivot(index="genre", columns="pos", values="total")
    genres = targets.index
    gram = (
        counts.pivot(index="genre", columns="other", values="n")
        .loc[genres, genres]
        .fillna(0)
    )
    solution = np.linalg.solve(gram + reg * np.diag(genres != _INTERCEPT_KEY), targets)
    weights = (
        pd.DataFrame(solution, genres, targets.columns)
        .stack()
        .reset_index(name="weight")
    )
    return spark.createDataFrame(pa.Table.from_pandas(weights), _WEIGHTS_SCHEMA)


def _solve_conjugate_gradient(terms: DataFrame, reg: float) -> DataFrame:
    """Solve all vector positions by distributed conjugate gradient, for any number of genres."""
    key_cols = ["genre", "pos"]
    penalty = F.when(F.col("genre") == _INTERCEPT_KEY, 0.0).otherwise(reg)
    scaled_residual = F.col("residual") / F.col("diagonal")

    def sum_column(state: DataFrame, column: Column) -> float:
        return state.agg(F.sum(column)).first()[0]

    def with_matvec_product(state: DataFrame) -> DataFrame:
        """Add ``image``, the product of the normal-equation matrix and ``direction``."""
        join_key = F.concat_ws("|", *key_cols).alias("term")
        joined = skew_join(
            terms.select("*", join_key), state.select(join_key, "direction"), "term"
        )
        fitted = joined.groupBy("genre_set", "pos").agg(
            F.expr("sum(n * direction) AS fitted")
        )
        exploded = fitted.withColumn("genre", F.explode("genre_set"))
        products = exploded.groupBy(key_cols).agg(F.sum("fitted").alias("image"))
        penalised_product = F.col("image") + penalty * F.col("direction")
        return materialize(
            state.join(products, key_cols).withColumn("image", penalised_product)
        )

    state = _aggregate_moments(terms).select(
        *key_cols,
        (F.col("n") + penalty).alias("diagonal"),
        F.lit(0.0).alias("weight"),
        F.col("total").alias("residual"),
    )
    state = materialize(state.withColumn("direction", scaled_residual))
    sq_norm = initial_sq_norm = sum_column(state, F.col("residual") * scaled_residual)
    while sq_norm > _RESIDUAL_TOLERANCE * initial_sq_norm:
        state = with_matvec_product(state)
        step_size = sq_norm / sum_column(state, F.col("direction") * F.col("image"))
        state = state.withColumns(
            {
                "weight": F.col("weight") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("image"),
            }
        ).drop("image")
        prev_sq_norm = sq_norm
        sq_norm = sum_column(state, F.col("residual") * scaled_residual)
        state = state.withColumn(
            "direction", scaled_residual + sq_norm / prev_sq_norm * F.col("direction")
        )
    return state.select(*key_cols, "weight")
