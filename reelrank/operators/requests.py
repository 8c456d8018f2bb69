"""Validate and serve web form requests, each with a raw user id string and a list length."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import parse_id
from reelrank.operators.skew import prefilter_by_keys, skew_join

OK = "ok"
BAD_USER_ID = "bad_user_id"
BAD_K = "bad_k"
SERVED, UNKNOWN_USER = "served", "unknown_user"


@dataclass(frozen=True)
class ListLengthOptions:
    """Minimum, maximum and default recommendation list lengths for the request form."""

    shortest: int = 4
    longest: int = 12
    default: int = 6


DEFAULT_LIST_LENGTHS = ListLengthOptions()


def parse_request_forms(
    requests: DataFrame, lengths: ListLengthOptions = DEFAULT_LIST_LENGTHS
) -> DataFrame:
    """Parse requests into ``request_id, requested_at, user_id, k, status``, keeping duplicates."""
    parsed = requests.select(
        "request_id",
        "requested_at",
        parse_id("user_text").alias("user_id"),
        F.coalesce("k", F.lit(lengths.default)).alias("k"),
    )
    status = (
        F.when(F.col("user_id").isNull(), BAD_USER_ID)
        .when(F.col("k").between(lengths.shortest, lengths.longest), OK)
        .otherwise(BAD_K)
    )
    return parsed.withColumn("status", status)


def deduplicate_requests(
    requests: DataFrame, lengths: ListLengthOptions = DEFAULT_LIST_LENGTHS
) -> DataFrame:
    """Parse requests with ``parse_request_forms`` and drop duplicate deliveries."""
    return parse_request_forms(requests, lengths).distinct()


def with_outcome(requests: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """Replace ``status`` with ``outcome``, resolving ``ok`` to ``served`` or ``unknown_user``."""
    known_users = user_vectors.select(
        F.col("id").alias("user_id"), F.lit(SERVED).alias("outcome")
    )
    joined = skew_join(
        requests, prefilter_by_keys(known_users, requests, "user_id"), "user_id", "left"
    )
    lookup_outcome = F.coalesce("outcome", F.lit(UNKNOWN_USER))
    outcome = F.when(F.col("status") == OK, lookup_outcome).otherwise(F.col("status"))
    return joined.select(*requests.drop("status").columns, outcome.alias("outcome"))


def served(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == SERVED).select(
        "request_id", "user_id", "k"
    )


def unserved(outcomes: DataFrame) -> DataFrame:
    """Return the rejected requests as ``request_id, user_id, k, reason``."""
    rejected = outcomes.filter(F.col("outcome") != SERVED)
    return rejected.select(
        "request_id", "user_id", "k", F.col("outcome").alias("reason")
    )


def answer(outcomes: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Join each served request to its user's top ``k`` recommendations."""
    requests = served(outcomes)
    joined = skew_join(
        requests, prefilter_by_keys(recommendations, requests, "user_id"), "user_id"
    )
    return joined.filter(F.col("rank") <= F.col("k")).select(
        "request_id", *recommendations.columns
    )
