"""Popularity-based recommendations that rank movies by like count and need no model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalog import movie_ids
from reelrank.operators.history import (
    distinct_users,
    liked_pairs,
    filter_ratings_by_users,
    seen_pairs,
)
from reelrank.operators.ranking import with_running_total, top_k
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize


def rank_movies_by_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank catalog movies by like count, then by lowest id, as ``movie_id, n_fans, place``."""
    like_counts = (
        liked_pairs(ratings).groupBy("movie_id").agg(F.count("*").alias("n_fans"))
    )
    catalog_counts = (
        movie_ids(movies).join(like_counts, "movie_id", "left").fillna(0, "n_fans")
    )
    order_by = [F.desc("n_fans"), "movie_id"]
    ranked = with_running_total(
        catalog_counts.withColumn("one", F.lit(1)), "one", order_by
    )
    return materialize(
        ranked.select("movie_id", "n_fans", F.col("running").alias("place"))
    )


def most_liked_unseen(
    ranked_movies: DataFrame, ratings: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return each user's ``k`` most popular unseen movies, as ``user_id, rank, movie_id, n_fans``.

    For a user who has seen n of the ``ranked_movies``, only the top n + k need checking, so the
    cost scales with history size rather than with users times movies.
    """
    history = seen_pairs(filter_ratings_by_users(ratings, users))
    seen = materialize(
        skew_join(history, ranked_movies, "movie_id").select("user_id", "place")
    )
    seen_counts = distinct_users(users).join(
        seen.groupBy("user_id").count(), "user_id", "left"
    )
    max_rank = F.coalesce("count", F.lit(0)) + k
    candidates = seen_counts.select(
        "user_id", F.explode(F.sequence(F.lit(1), max_rank)).alias("place")
    )
    unseen = top_k(
        candidates.join(seen, ["user_id", "place"], "left_anti"),
        k,
        ["place"],
        ["user_id"],
    )
    recommendations = skew_join(unseen, ranked_movies, "place", costly=True)
    return recommendations.select("user_id", "rank", "movie_id", "n_fans")
