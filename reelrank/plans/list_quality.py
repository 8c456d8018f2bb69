"""Quality reports for the saved model's recommendations."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, has_ids, is_like, is_rated_since
from reelrank.operators import catalog
from reelrank.operators.history import seen_pairs
from reelrank.operators.ranking import with_running_total
from reelrank.operators.recommend import (
    DEFAULT_TOP_K,
    recommend_movies,
    top_k_unseen,
    known_users,
)
from reelrank.operators.requests import DEFAULT_LIST_LENGTHS
from reelrank.operators.skew import skew_join
from reelrank.sources.dataset import MODEL_SAVED_AT, Dataset
from reelrank.sources.scratch import materialize


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    since: int = MODEL_SAVED_AT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute precision, recall, NDCG and reciprocal rank for each user's top k as of ``since``.

    A movie is relevant if the user had not seen it by then and later liked it.
    """
    data = Dataset(spark, data_dir)
    is_holdout = is_rated_since(since)
    ratings = data.ratings.filter(has_ids() & (~is_holdout | is_like()))
    pairs = materialize(
        ratings.groupBy(*USER_MOVIE_KEY).agg(F.every(is_holdout).alias("relevant"))
    )
    relevant = pairs.filter("relevant")
    recs = top_k_unseen(
        data.model, pairs.filter("NOT relevant"), data.movies, relevant, k
    )

    user_metrics = (
        relevant.join(recs.hint("shuffle_hash"), USER_MOVIE_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count("rank").alias("n_hits"),
            F.sum(1 / F.log2(F.col("rank") + 1)).alias("gain"),
            (1 / F.min("rank")).alias("reciprocal_rank"),
        )
        .fillna(0.0, ["gain", "reciprocal_rank"])
    )
    idcg_by_rank = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    idcg = F.element_at(idcg_by_rank, F.least("n_relevant", F.lit(k)).cast("int"))
    return user_metrics.join(known_users(data.model), "user_id", "left_semi").select(
        "user_id",
        "n_relevant",
        "n_hits",
        (F.col("n_hits") / k).alias(f"precision_at_{k}"),
        (F.col("n_hits") / F.col("n_relevant")).alias(f"recall_at_{k}"),
        (F.col("gain") / idcg).alias(f"ndcg_at_{k}"),
        "reciprocal_rank",
    )


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each catalog movie is recommended, including movies with no exposure."""
    data = Dataset(spark, data_dir)
    recs = top_k_unseen(data.model, data.ratings, data.movies)
    exposure = recs.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"), F.avg("rank").alias("mean_rank")
    )
    rater_counts = (
        seen_pairs(data.ratings).groupBy("movie_id").agg(F.count("*").alias("n_raters"))
    )
    movies = catalog.movie_ids(data.movies).join(exposure, "movie_id", "left")
    movies = movies.join(rater_counts, "movie_id", "left").fillna(
        0, ["n_lists", "n_raters"]
    )
    cumulative_share = F.try_divide("running", "total").alias("cumulative_share")
    running_totals = with_running_total(
        movies, "n_lists", [F.desc("n_lists"), "movie_id"]
    )
    return running_totals.select(*movies.columns, cumulative_share)


def page_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each user's six recommendations are already rated or not in the catalog."""
    data = Dataset(spark, data_dir)
    recs = materialize(recommend_movies(data.model, None, DEFAULT_LIST_LENGTHS.default))
    # Few movies are ever recommended, so filter first to avoid shuffling the other movies' ratings.
    recommended_ids = materialize(catalog.movie_ids(recs))
    filtered_ratings = skew_join(data.ratings, recommended_ids, "movie_id", "left_semi")
    seen = seen_pairs(filtered_ratings).withColumn("seen", F.lit(True))
    flagged_recs = catalog.flag_in_catalog(recs, data.movies).join(
        seen, USER_MOVIE_KEY, "left"
    )
    in_catalog = F.col("listed")
    is_eligible = in_catalog & F.col("seen").isNull()
    return (
        known_users(data.model)
        .join(flagged_recs, "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.count_if(~in_catalog).alias("n_unlisted"),
            F.count_if(in_catalog & F.col("seen")).alias("n_seen"),
            F.count_if(is_eligible).alias("n_fresh"),
            F.min(F.when(is_eligible, F.col("rank"))).alias("first_fresh_rank"),
        )
    )
