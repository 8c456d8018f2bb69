"""Rating prediction for user-movie pairs, and error metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import dot
from reelrank.model import FactorModel
from reelrank.operators.skew import skew_join, vector_join


def score_pairs(
    model: FactorModel, pairs: DataFrame, keep_cold: bool = False, costly: bool = False
) -> DataFrame:
    """Add ``score``, the unclipped dot product, to rows with ``user_id`` and ``movie_id``.

    Rows missing a user or movie vector are dropped. With ``keep_cold`` they are kept with a null
    score, and the columns ``cold_user`` and ``cold_movie`` flag which vector is missing.
    ``costly`` is passed to ``skew_join``.
    """
    how = "left" if keep_cold else "inner"
    users = model.users.selectExpr("id AS user_id", "features AS user_vector")
    movies = model.movies.selectExpr("id AS movie_id", "features AS movie_vector")
    # Join users first, while the rows are still narrow: that join is more likely to shuffle.
    joined = vector_join(
        skew_join(pairs, users, "user_id", how, costly), movies, "movie_id", how
    )
    score = dot("user_vector", "movie_vector", model.rank)
    if not keep_cold:
        return joined.select(*pairs.columns, score.alias("score"))
    cold_user = F.col("user_vector").isNull()
    cold_movie = F.col("movie_vector").isNull()
    return joined.select(
        *pairs.columns,
        F.when(~cold_user & ~cold_movie, score).alias("score"),
        cold_user.alias("cold_user"),
        cold_movie.alias("cold_movie"),
    )


def prediction_error(prediction: Column | None = None) -> Column:
    """Return ``prediction`` minus the rating; ``prediction`` defaults to the ``score`` column."""
    return (F.col("score") if prediction is None else prediction) - F.col("rating")


def rmse(errors: Column) -> Column:
    """Return the root mean square of the non-null errors, or null if there are none."""
    return F.sqrt(F.avg(errors * errors))


def mae(errors: Column) -> Column:
    return F.avg(F.abs(errors))


def coverage_counts() -> list[Column]:
    """Return aggregates counting rows with a score (``n_scored``) and without (``n_dropped``)."""
    return [
        F.count("score").alias("n_scored"),
        F.count_if(F.col("score").isNull()).alias("n_dropped"),
    ]
