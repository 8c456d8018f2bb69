"""A baseline predictor: the global mean plus per-user and per-movie biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid
from reelrank.model import union_sides
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import cached, materialize, scratch_scope


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Alternately fit movie and user biases; return ``side, id, n_ratings, bias, global_mean``.

    Each bias is ``sum(residuals) / (n_ratings + damping)``, which shrinks the biases of ids with
    few ratings towards zero.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    valid_ratings = ratings.filter(is_valid())
    mean, n_movies = valid_ratings.agg(
        F.avg("rating"), F.approx_count_distinct("movie_id")
    ).first()
    global_mean = F.lit(mean).cast("double")
    pairs = valid_ratings.groupBy(*USER_MOVIE_KEY).agg(
        F.count("*").alias("n"), F.sum(F.col("rating") - global_mean).alias("excess")
    )

    # Each user has at most one pair per movie, so a small catalog bounds the skew. The pairs can
    # then stay partitioned by user, which avoids reshuffling them on each iteration.
    with scratch_scope(ratings.sparkSession) as keep:
        if n_movies <= limits.HOT_KEY_ROWS.of(ratings):
            with cached(
                pairs.repartition(
                    limits.estimate_cpu_bound_tasks(valid_ratings), "user_id"
                )
            ) as pairs_by_user:
                biases = keep(
                    _fit_alternating(
                        pairs_by_user, iterations, damping, _join_shuffle_hash
                    )
                )
        else:
            biases = keep(
                _fit_alternating(materialize(pairs), iterations, damping, _join_salted)
            )
    return biases.withColumn("global_mean", global_mean)


def _join_shuffle_hash(pairs: DataFrame, users: DataFrame) -> DataFrame:
    return pairs.join(users.hint("shuffle_hash"), "user_id")


def _join_salted(pairs: DataFrame, users: DataFrame) -> DataFrame:
    return skew_join(pairs, materialize(users), "user_id")


def _fit_alternating(
    pairs: DataFrame, iterations: int, damping: float, join_users
) -> DataFrame:
    def update_biases(key: str, with_fixed_bias: DataFrame) -> DataFrame:
        residual = F.sum(F.col("excess") - F.col("n") * F.col("bias"))
        return with_fixed_bias.groupBy(key).agg(
            F.sum("n").alias("n_ratings"),
            (residual / (F.sum("n") + damping)).alias("bias"),
        )

    users = None
    for _ in range(iterations):
        with_user_bias = (
            pairs.withColumn("bias", F.lit(0.0))
            if users is None
            else join_users(pairs, users)
        )
        movies = materialize(update_biases("movie_id", with_user_bias))
        users = update_biases("user_id", skew_join(pairs, movies, "movie_id"))
    columns = ["id", "n_ratings", "bias"]
    return union_sides(users.toDF(*columns), movies.toDF(*columns))
