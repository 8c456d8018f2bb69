"""User history queries: rated, seen and liked movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions.ratings import USER_MOVIE_KEY, has_ids, is_like, is_valid, vote
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize


def distinct_users(users: DataFrame) -> DataFrame:
    return users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()


def filter_ratings_by_users(ratings: DataFrame, users: DataFrame | None) -> DataFrame:
    """Return the ratings of the given users, or all ratings if ``users`` is None."""
    if users is None:
        return ratings
    return skew_join(ratings, distinct_users(users), "user_id", "left_semi")


def seen_pairs(ratings: DataFrame) -> DataFrame:
    """Return distinct user-movie pairs; even an invalid rating marks a movie as seen."""
    return ratings.filter(has_ids()).select(*USER_MOVIE_KEY).distinct()


def liked_pairs(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_like()).select(*USER_MOVIE_KEY).distinct()


def find_heavy_users(likes: DataFrame) -> DataFrame:
    """Find users whose distinct ``likes`` exceed the limit and need a separate execution plan."""
    counts = likes.groupBy("user_id").count()
    return materialize(
        counts.filter(F.col("count") > limits.LIKES_PER_USER.of(likes)).drop("count")
    )


def exclude_seen(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Remove the rows of ``pairs`` whose user has already seen the movie."""
    return pairs.join(seen_pairs(ratings), USER_MOVIE_KEY, "left_anti").select(
        *pairs.columns
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user-movie pair, as ``user_id, movie_id, rating, ts``."""
    latest = (
        ratings.filter(is_valid())
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.max(vote()).alias("vote"))
    )
    return latest.select(*USER_MOVIE_KEY, "vote.rating", "vote.ts")


def detect_rating_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` current ratings that are new or supersede ``existing`` ones.

    ``change`` is ``inserted`` for new user-movie pairs and ``updated`` otherwise.
    """
    # The semi join avoids shuffling the existing table for a small batch; a large batch must anyway.
    keys = incoming.select(*USER_MOVIE_KEY)
    target = (
        existing.join(keys, USER_MOVIE_KEY, "left_semi")
        if limits.fits_broadcast(keys)
        else existing
    )
    source = incoming.select(*USER_MOVIE_KEY, vote().alias("offer"))
    joined = source.join(target.alias("rival"), USER_MOVIE_KEY, "left")
    is_new = F.col("rival.user_id").isNull()
    upserts = joined.filter(is_new | (F.col("offer") > vote()))
    change_type = F.when(is_new, "inserted").otherwise("updated")
    return upserts.select(
        *USER_MOVIE_KEY, "offer.rating", "offer.ts", change_type.alias("change")
    )


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each user-movie pair into one edge per direction, as ``side, id, partner``."""

    def make_edge(side: str, src_col: str, dst_col: str):
        return F.struct(
            F.lit(side).alias("side"),
            F.col(src_col).alias("id"),
            F.col(dst_col).alias("partner"),
        )

    edges = F.array(
        make_edge("user", "user_id", "movie_id"),
        make_edge("movie", "movie_id", "user_id"),
    )
    return pairs.select(F.inline(edges))
