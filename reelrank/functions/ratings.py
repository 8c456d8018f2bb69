"""Expressions over ``user_id, movie_id, rating, ts`` rows. Predicates never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the star rating scale, and the minimum rating that counts as a like.
MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
USER_MOVIE_KEY = ["user_id", "movie_id"]

SECONDS_PER_DAY = 86_400


def has_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def is_rating_in_range(min_rating: float = MIN_RATING) -> Column:
    return F.col("rating").isNotNull() & F.col("rating").between(min_rating, MAX_RATING)


def is_valid() -> Column:
    """Check that a row is usable for training: it has both ids and an in-range rating."""
    return has_ids() & is_rating_in_range()


def is_like() -> Column:
    return has_ids() & is_rating_in_range(LIKE_THRESHOLD)


def is_rated_since(cutoff_ts: int) -> Column:
    """Check that ``ts`` is at or after ``cutoff_ts`` (epoch seconds). False if ``ts`` is null."""
    return F.col("ts").isNotNull() & (F.col("ts") >= cutoff_ts)


def vote() -> Column:
    """Return the sort key for a user-movie pair's ratings: ``ts`` (nulls first), then rating."""
    return F.struct("ts", "rating")


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    )
