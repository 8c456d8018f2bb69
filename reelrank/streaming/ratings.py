"""Streaming aggregations over ratings: model error, trending movies and user vectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.ratings import USER_MOVIE_KEY, is_like, is_valid, to_utc_date
from reelrank.model import FactorModel, explode_vectors, get_vector_length
from reelrank.operators import least_squares
from reelrank.operators.catalog import movie_ids
from reelrank.operators.ranking import top_k
from reelrank.operators.scoring import coverage_counts, prediction_error, score_pairs
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import output_folder
from reelrank.sources.table import Table
from reelrank.streaming.runner import (
    micro_batch_marker,
    start_foreach_batch,
    stream_static_join,
    deduplicate_within_blocks,
)

TRENDING_DAYS = 7
TRENDING_TOP_K = 10

# A movie's counts for this many consecutive windows are packed into one row, so most likes update
# one state row instead of seven. The checkpoint's state schema depends on this value.
_WINDOWS_PER_PERIOD = 4 * TRENDING_DAYS

DAILY_ERRORS_SCHEMA = (
    "day date, n_scored bigint, n_dropped bigint, mean_error double, rmse double, "
    "errors double, squares double"
)
TRENDING_SCHEMA = "window_start date, rank int, movie_id bigint, n_fans bigint"
USER_VECTORS_SCHEMA = "id bigint, n_ratings bigint, features array<double>"


def start_daily_errors(
    ratings: DataFrame, model: FactorModel, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the model's error and coverage metrics per UTC day in ``daily_errors``."""

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        table = Table(batch.sparkSession, f"{output_dir}/daily_errors")
        # Score per micro-batch, because skewed user keys could not be salted in the streaming plan.
        batch_metrics = (
            score_pairs(model, batch, keep_cold=True)
            .groupBy("day")
            .agg(
                *coverage_counts(),
                F.sum(prediction_error()).alias("errors"),
                F.sum(prediction_error() ** 2).alias("squares"),
            )
        )
        combined = table.read(if_absent=DAILY_ERRORS_SCHEMA).unionByName(
            batch_metrics, allowMissingColumns=True
        )
        totals = combined.groupBy("day").agg(
            F.sum("n_scored").alias("n_scored"),
            F.sum("n_dropped").alias("n_dropped"),
            F.try_divide(F.sum("errors"), F.sum("n_scored")).alias("mean_error"),
            F.sqrt(F.try_divide(F.sum("squares"), F.sum("n_scored"))).alias("rmse"),
            F.sum("errors").alias("errors"),
            F.sum("squares").alias("squares"),
        )
        table.replace(totals, batch_id)

    valid_ratings = (
        ratings.filter(is_valid())
        .withColumn("day", to_utc_date(F.col("ts")))
        .dropna(subset="day")
    )
    return start_foreach_batch(
        valid_ratings,
        update_metrics,
        f"{output_dir}/checkpoints/daily_errors",
        interval,
    )


def _first_likes_per_window(ratings: DataFrame) -> DataFrame:
    """Emit a ``start, movie_id`` row the first time a user likes a movie within a window.

    The state holds the days on which each user liked each movie; windows are derived from them.
    ``start`` is the window's first day, in days since the Unix epoch.
    """
    day = F.unix_date(to_utc_date(F.col("ts"))).alias("day")
    likes = deduplicate_within_blocks(
        ratings.filter(is_like()).select(*USER_MOVIE_KEY, day).dropna()
    ).distinct()
    tagged_likes = likes.withColumn("stamp", micro_batch_marker())
    like_history = tagged_likes.groupBy(*USER_MOVIE_KEY).agg(
        F.collect_list(F.struct("day", "stamp")).alias("likes")
    )

    def get_window_starts(entries: Column) -> Column:
        starts = F.transform(
            entries["day"], lambda day: F.sequence(day - TRENDING_DAYS + 1, day)
        )
        return F.flatten(starts)

    previous_likes = F.filter(
        "likes", lambda like: like["stamp"] != micro_batch_marker()
    )
    new_starts = F.explode(
        F.array_except(
            get_window_starts(F.col("likes")), get_window_starts(previous_likes)
        )
    )
    return like_history.select(new_starts.alias("start"), "movie_id")


def _counts_by_period(first_likes: DataFrame) -> DataFrame:
    """Aggregate to ``period, movie_id, counts``, with one fan count per window in the period."""
    period = F.floor(F.col("start") / _WINDOWS_PER_PERIOD)
    with_period = first_likes.withColumns(
        {"period": period, "offset": F.pmod("start", _WINDOWS_PER_PERIOD)}
    )
    counts = [
        F.count_if(F.col("offset") == offset) for offset in range(_WINDOWS_PER_PERIOD)
    ]
    return with_period.groupBy("period", "movie_id").agg(
        F.array(*counts).alias("counts")
    )


def _counts_by_window(period_counts: DataFrame) -> DataFrame:
    """Explode ``period_counts`` into ``window_start, movie_id, n_fans``, dropping zero counts."""
    counts = period_counts.select(
        "period", "movie_id", F.posexplode("counts").alias("offset", "n_fans")
    )
    start = (F.col("period") * _WINDOWS_PER_PERIOD + F.col("offset")).cast("int")
    window_start = F.date_from_unix_date(start).alias("window_start")
    return counts.filter(F.col("n_fans") > 0).select(window_start, "movie_id", "n_fans")


def _top_movies_per_window(counts: DataFrame) -> DataFrame:
    top_movies = top_k(
        counts, TRENDING_TOP_K, [F.desc("n_fans"), "movie_id"], ["window_start"]
    )
    return top_movies.select("window_start", "rank", "movie_id", "n_fans")


def start_trending(
    ratings: DataFrame, movies: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the catalog movies with the most fans per 7-day sliding window in ``trending``."""
    counts = _counts_by_period(_first_likes_per_window(ratings))

    def rerank(updates: DataFrame, batch_id: int) -> None:
        table = Table(updates.sparkSession, f"{output_dir}/trending")
        in_catalog = updates.join(movie_ids(movies), "movie_id", "left_semi")
        # Counts never decrease, so only the top k of the updated movies can enter a ranking.
        combined = table.read(if_absent=TRENDING_SCHEMA).unionByName(
            _top_movies_per_window(_counts_by_window(in_catalog))
        )
        candidates = combined.groupBy("window_start", "movie_id").agg(
            F.max("n_fans").alias("n_fans")
        )
        table.replace(_top_movies_per_window(candidates), batch_id)

    return start_foreach_batch(
        counts, rerank, f"{output_dir}/checkpoints/trending", interval
    )


def start_user_vectors(
    ratings: DataFrame,
    movie_vectors: DataFrame,
    output_dir: str,
    interval: str | None = None,
    reg: float = least_squares.DEFAULT_REG,
) -> StreamingQuery:
    """Fit user vectors against fixed movie vectors and upsert them into ``user_vectors``.

    The state holds each user's normal equations, whose size is independent of their rating count.
    """
    rank = get_vector_length(movie_vectors)
    vectors = movie_vectors.selectExpr("id AS movie_id", "features")
    observations = stream_static_join(
        least_squares.as_observations(ratings), vectors, "movie_id"
    )
    equations = observations.groupBy(F.col("user_id").alias("id"))
    equations = equations.agg(least_squares.normal_equations(rank))

    def solve_and_upsert(updates: DataFrame, batch_id: int) -> None:
        user_vectors = least_squares.with_rating_counts(
            least_squares.solve(updates, rank, reg)
        )
        Table(updates.sparkSession, f"{output_dir}/user_vectors").upsert(
            user_vectors, ["id"], batch_id
        )

    return start_foreach_batch(
        equations, solve_and_upsert, f"{output_dir}/checkpoints/user_vectors", interval
    )


def stream_model_error_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's daily error and coverage on incoming ratings to monitor drift."""
    data = Dataset(spark, data_dir)
    job_dir = output_folder(spark, output_dir)
    start_daily_errors(data.stream("ratings"), data.model, job_dir).awaitTermination()
    daily_errors = Table(spark, f"{job_dir}/daily_errors").read(
        if_absent=DAILY_ERRORS_SCHEMA
    )
    return daily_errors.drop("errors", "squares")


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the ten most-liked movies per rolling week, as a fallback for cold-start users."""
    data = Dataset(spark, data_dir)
    job_dir = output_folder(spark, output_dir)
    start_trending(data.stream("ratings"), data.movies, job_dir).awaitTermination()
    return Table(spark, f"{job_dir}/trending").read(if_absent=TRENDING_SCHEMA)


def stream_user_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user vectors incrementally from ratings, so new users need not wait for retraining."""
    data = Dataset(spark, data_dir)
    job_dir = output_folder(spark, output_dir)
    start_user_vectors(
        data.stream("ratings"), data.movie_factors, job_dir
    ).awaitTermination()
    vectors = Table(spark, f"{job_dir}/user_vectors").read(
        if_absent=USER_VECTORS_SCHEMA
    )
    return explode_vectors(vectors.withColumnRenamed("id", "user_id"))
