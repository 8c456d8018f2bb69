"""Reports on how well the saved model predicts ratings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.ratings import LIKE_THRESHOLD, is_valid, is_rated_since
from reelrank.model import FactorModel
from reelrank.operators.catalog import get_genre_sets
from reelrank.operators.ranking import with_running_total
from reelrank.operators.scoring import (
    coverage_counts,
    prediction_error,
    mae,
    rmse,
    score_pairs,
)
from reelrank.operators.skew import skew_join
from reelrank.sources.dataset import MODEL_SAVED_AT, Dataset
from reelrank.sources.scratch import materialize

UNKNOWN_GENRE = "(none)"

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _scored_ratings(data: Dataset) -> DataFrame:
    return score_pairs(data.model, data.ratings.filter(is_valid()))


def _with_group_aggregate(
    key: str, df: DataFrame, source: DataFrame, agg_expr: Column
) -> DataFrame:
    """Join a per-``key`` aggregate of ``source`` onto ``df``, avoiding a skewed window."""
    return skew_join(df, materialize(source.groupBy(key).agg(agg_expr)), key, "left")


def score_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rating whose user and movie have a vector, with its predicted rating."""
    data = Dataset(spark, data_dir)
    return score_pairs(data.model, data.ratings)


def evaluate(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Return one row with the model's error metrics and coverage counts on ``ratings``."""
    valid, cold = is_valid(), F.col("score").isNull()
    errors = F.when(valid, prediction_error())
    return score_pairs(model, ratings, keep_cold=True).agg(
        F.count_if(~valid).alias("n_invalid"),
        F.count_if(valid & ~cold).alias("n_scored"),
        F.count_if(valid & cold).alias("n_dropped"),
        F.count_if(valid & F.col("cold_user")).alias("n_cold_user"),
        F.count_if(valid & F.col("cold_movie")).alias("n_cold_movie"),
        rmse(errors).alias("rmse"),
        mae(errors).alias("mae"),
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved model's error metrics and coverage counts on all ratings."""
    data = Dataset(spark, data_dir)
    return evaluate(data.model, data.ratings)


def _magnitude_bucket(count: Column) -> Column:
    """Round ``count`` down to a power of ten. Counting digits avoids logarithm rounding errors."""
    return F.rpad(F.lit("1"), F.length(count.cast("string")), "0").cast("long")


def error_by_activity_and_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction error by user activity and movie popularity, bucketed by powers of ten."""
    data = Dataset(spark, data_dir)
    valid = data.ratings.filter(is_valid())
    scored = score_pairs(data.model, valid, keep_cold=True)
    scored = _with_group_aggregate(
        "movie_id", scored, valid, _magnitude_bucket(F.count("*")).alias("movie_band")
    )
    per_user = scored.groupBy("user_id", "movie_band").agg(
        *coverage_counts(),
        F.sum(prediction_error()).alias("errors"),
        F.sum(prediction_error() ** 2).alias("squares"),
    )
    # Each user now has one row per movie band, so the window partitions are small.
    activity = F.sum(F.col("n_scored") + F.col("n_dropped")).over(
        Window.partitionBy("user_id")
    )
    by_band = per_user.withColumn("user_band", _magnitude_bucket(activity)).groupBy(
        "user_band", "movie_band"
    )
    return by_band.agg(
        F.sum("n_scored").alias("n_scored"),
        F.sum("n_dropped").alias("n_dropped"),
        F.try_divide(F.sum("errors"), F.sum("n_scored")).alias("mean_error"),
        F.sqrt(F.try_divide(F.sum("squares"), F.sum("n_scored"))).alias("rmse"),
    )


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean rating, mean score and RMSE by genre; a rating counts in all its movie's genres."""
    data = Dataset(spark, data_dir)
    scored = skew_join(
        _scored_ratings(data), get_genre_sets(data.movies), "movie_id", "left"
    )
    scored = scored.withColumn("genre", F.explode_outer("genre_set")).fillna(
        UNKNOWN_GENRE, "genre"
    )
    return scored.groupBy("genre").agg(
        F.count("*").alias("n_scored"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.avg("score").alias("mean_score"),
        rmse(prediction_error()).alias("rmse"),
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted ratings in half-star bins of the prediction."""
    half_stars = F.floor(2 * F.col("score")).alias("half_stars")
    bins = materialize(
        _scored_ratings(Dataset(spark, data_dir))
        .groupBy(half_stars)
        .agg(
            F.count("*").alias("n_ratings"),
            F.avg("score").alias("mean_score"),
            F.avg("rating").alias("mean_rating"),
            F.avg((F.col("rating") >= LIKE_THRESHOLD).cast("int")).alias("liked_share"),
        )
    )
    share = F.col("n_ratings") / bins.agg(F.sum("n_ratings")).scalar()
    return bins.select(
        "half_stars",
        "n_ratings",
        share.alias("share"),
        "mean_score",
        "mean_rating",
        "liked_share",
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report absolute error quantiles and maximum per star level, which a single RMSE hides."""
    abs_error = F.abs(prediction_error())
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        abs_error, list(percentiles.values()), QUANTILE_ACCURACY
    )
    stars = F.ceil("rating").cast("int").alias("stars")
    return (
        _scored_ratings(Dataset(spark, data_dir))
        .groupBy(stars)
        .agg(
            F.count("*").alias("n_scored"),
            *[quantiles[i].alias(name) for i, name in enumerate(percentiles)],
            F.max(abs_error).alias("max_error"),
        )
    )


def user_ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user AUC: how often liked ratings outscore the rest, counting ties as half.

    Covers every pair of ratings with a running total over scores instead of a pairwise comparison.
    """
    is_liked = F.col("rating") >= LIKE_THRESHOLD
    counts_by_score = materialize(
        _scored_ratings(Dataset(spark, data_dir))
        .groupBy("user_id", "score")
        .agg(F.count_if(is_liked).alias("liked"), F.count_if(~is_liked).alias("other"))
    )
    u_statistic = F.sum(F.col("liked") * (F.col("running") - F.col("other") / 2))
    return (
        with_running_total(counts_by_score, "other", ["score"], "user_id")
        .groupBy("user_id")
        .agg(
            F.sum("liked").alias("n_liked"),
            F.sum("other").alias("n_other"),
            F.try_divide(
                u_statistic, F.sum("liked").cast("double") * F.sum("other")
            ).alias("auc"),
        )
    )


def compare_with_mean_baselines(
    spark: SparkSession, data_dir: str, since: int = MODEL_SAVED_AT
) -> DataFrame:
    """Compare the model with global, user and movie mean baselines on ratings from ``since`` on."""
    data = Dataset(spark, data_dir)
    valid = data.ratings.filter(is_valid())
    train_df = valid.filter(~is_rated_since(since))
    global_mean = F.lit(train_df.agg(F.avg("rating")).first()[0] or 0.0)
    test_df = score_pairs(data.model, valid.filter(is_rated_since(since)))
    test_df = _with_group_aggregate(
        "user_id", test_df, train_df, F.avg("rating").alias("user_mean")
    )
    test_df = _with_group_aggregate(
        "movie_id", test_df, train_df, F.avg("rating").alias("movie_mean")
    )
    predictions = {
        "model": F.col("score"),
        "global_mean": global_mean,
        "user_mean": F.coalesce("user_mean", global_mean),
        "movie_mean": F.coalesce("movie_mean", global_mean),
    }
    results = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_test"),
            rmse(prediction_error(prediction)).alias("rmse"),
            mae(prediction_error(prediction)).alias("mae"),
        )
        for name, prediction in predictions.items()
    ]
    return test_df.agg(F.array(*results).alias("results")).select(F.inline("results"))
