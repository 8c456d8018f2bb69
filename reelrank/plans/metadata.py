"""Jobs for the external title search API, which supplies posters, public ratings and synopses."""

import math
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.responses import hits
from reelrank.functions.text import release_year
from reelrank.operators import cards
from reelrank.operators.ranking import compact_surrogate_key
from reelrank.operators.recommend import recommend_movies
from reelrank.operators.requests import DEFAULT_LIST_LENGTHS
from reelrank.operators.skew import skew_join
from reelrank.sources import schemas, title_search
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize, output_folder, scratch_scope
from reelrank.sources.table import Table
from reelrank.sources.title_search import CallPolicy, SearchService

RESPONSE_LOG_SCHEMA = f"{schemas.RESPONSES}, attempt bigint, status int"


def fetch_missing_metadata(
    movies: DataFrame,
    response_log: Table,
    service: SearchService,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Look up every catalog title without a usable response, and return the newly logged calls.

    Every call is logged, batch by batch, so an interrupted run keeps its responses and the next run
    fetches only the rest. Raises ``PermissionError`` if the credentials are rejected.
    """
    logged = response_log.read(if_absent=RESPONSE_LOG_SCHEMA)
    initial_max_id = max_id = logged.agg(F.max("response_id")).first()[0] or 0
    pending_keys = materialize(
        cards.find_pending_lookups(movies, logged).select("search_key")
    )
    n_batches = math.ceil(pending_keys.count() / policy.calls_per_commit)
    for batch_id in range(n_batches):
        batch_keys = pending_keys.filter(
            F.pmod(F.xxhash64("search_key"), F.lit(n_batches)) == batch_id
        )
        with scratch_scope(movies.sparkSession):
            for responses in _call_with_retries(batch_keys, service, policy):
                log_entries = responses.withColumn(
                    "response_id", compact_surrogate_key("search_key") + max_id
                )
                appended = response_log.append(log_entries.select(*logged.columns))
                max_id = appended.agg(F.max("response_id")).first()[0]
    return response_log.read(if_absent=RESPONSE_LOG_SCHEMA).filter(
        F.col("response_id") > initial_max_id
    )


def _call_with_retries(
    keys: DataFrame, service: SearchService, policy: CallPolicy
) -> Iterator[DataFrame]:
    """Yield each attempt's responses, retrying only transient failures with exponential backoff."""
    status = F.col("status")
    is_malformed = (status == title_search.OK) & hits(F.col("body")).isNull()
    is_retryable = (
        status.isNull() | status.isin(408, 429) | (status >= 500) | is_malformed
    )
    for attempt in range(1, policy.attempts + 1):
        if keys.isEmpty():
            return
        if attempt > 1:
            time.sleep(policy.first_retry_seconds * 2 ** (attempt - 2))
        responses = service(
            keys.select("search_key", F.lit(attempt).cast("long").alias("attempt"))
        )
        # Null out error bodies so they are never parsed as search results.
        success_body = F.when(status == title_search.OK, F.col("body"))
        responses = materialize(responses.withColumn("body", success_body))
        yield responses
        if not responses.filter(
            status.isin(*title_search.AUTH_ERROR_STATUSES)
        ).isEmpty():
            raise PermissionError("The title search refused the credentials.")
        keys = responses.filter(is_retryable)


def fetch_title_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch missing title metadata from ``search_service`` and append it to the response log.

    A new log is seeded from ``search_responses``. Returns this run's parsed responses.
    """
    data = Dataset(spark, data_dir)
    response_log = Table(spark, f"{output_folder(spark, output_dir)}/responses")
    if not response_log.exists():
        empty_log = response_log.read(if_absent=RESPONSE_LOG_SCHEMA)
        response_log.replace(
            empty_log.unionByName(data.responses, allowMissingColumns=True)
        )
    service = title_search.recorded_service(data.service_replies)
    new_responses = fetch_missing_metadata(
        data.movies, response_log, service, title_search.UNTHROTTLED
    )
    return cards.parse_responses(new_responses).drop("fetched_at")


def movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's poster, rating label and short synopsis, with placeholders if missing."""
    data = Dataset(spark, data_dir)
    with_cards = cards.attach_cards(
        cards.get_movies_with_search_key(data.movies), data.responses
    )
    return with_cards.select("movie_id", "search_key", *cards.CARD_COLUMNS)


def parse_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the response log into typed rows with each call's outcome and first hit."""
    return cards.parse_responses(Dataset(spark, data_dir).responses).drop("fetched_at")


def missing_metadata_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending lookups, with the number of target users' page slots that depend on each."""
    data = Dataset(spark, data_dir)
    slot_counts = (
        recommend_movies(data.model, data.target_users, DEFAULT_LIST_LENGTHS.longest)
        .groupBy("movie_id")
        .count()
    )
    slot_counts = cards.get_movies_with_search_key(data.movies).join(
        slot_counts, "movie_id"
    )
    slot_counts = slot_counts.groupBy("search_key").agg(F.sum("count").alias("n_slots"))
    lookups = cards.find_pending_lookups(data.movies, data.responses)
    return lookups.join(slot_counts, "search_key", "left").fillna(0, "n_slots")


def search_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that share a poster and synopsis because the search key omits the year."""
    movies = cards.get_movies_with_search_key(Dataset(spark, data_dir).movies)
    key_counts = movies.groupBy("search_key").agg(F.count("*").alias("n_movies"))
    collisions = skew_join(
        movies, key_counts.filter(F.col("n_movies") > 1), "search_key"
    )
    year = release_year("title").alias("release_year")
    return collisions.select("movie_id", "search_key", "title", year, "n_movies")
