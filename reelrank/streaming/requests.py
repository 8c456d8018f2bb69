"""Streaming jobs that serve and monitor recommendation requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.ratings import USER_MOVIE_KEY, to_utc_date
from reelrank.model import FactorModel
from reelrank.operators import requests as forms
from reelrank.operators.catalog import attach_titles
from reelrank.operators.recommend import top_k_unseen
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import cached, output_folder
from reelrank.sources.table import Table
from reelrank.streaming.runner import start_foreach_batch, deduplicate_within_blocks

ANSWERS_SCHEMA = "request_id bigint, user_id bigint, rank int, movie_id bigint, score double, title string"
DAILY_OUTCOMES_SCHEMA = "day date, outcome string, n_requests bigint, n_users bigint"


def deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    """Parse requests and deduplicate them by ``request_id``, however late a duplicate arrives."""
    return deduplicate_within_blocks(
        forms.parse_request_forms(requests)
    ).dropDuplicates(["request_id"])


def _checksum(*dfs: DataFrame) -> str:
    """Compute a checksum of the DataFrames' contents that is independent of row order."""
    hashes = [df.selectExpr(f"xxhash64({i}, *) AS hash") for i, df in enumerate(dfs)]
    total = (
        reduce(DataFrame.union, hashes)
        .agg(F.sum(F.col("hash").cast("decimal(20)")))
        .first()[0]
    )
    return f"{int(total or 0) % 2**64:016x}"


def start_serving(
    requests: DataFrame,
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each request's top unseen movies to ``answers``, or a rejection reason to ``refusals``.

    Recommendations are precomputed so that micro-batches never have to read the ratings. They are
    keyed by a checksum of their inputs and reused on restart unless the inputs have changed.
    """
    inputs = (
        model.users,
        model.movies,
        ratings.select(*USER_MOVIE_KEY),
        movies.select("movie_id"),
    )
    cache_table = Table(
        ratings.sparkSession, f"{output_dir}/lists/{_checksum(*inputs)}"
    )
    if not cache_table.exists():
        cache_table.replace(
            top_k_unseen(model, ratings, movies, k=forms.DEFAULT_LIST_LENGTHS.longest)
        )
    recommendations = cache_table.read()

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(batch) as cached_batch:
            outcomes = forms.with_outcome(cached_batch, model.users)
            responses = attach_titles(
                forms.answer(outcomes, recommendations), movies, costly=False
            )
            Table(spark, f"{output_dir}/answers").append(
                responses.drop("genres"), batch_id
            )
            Table(spark, f"{output_dir}/refusals").append(
                forms.unserved(outcomes), batch_id
            )

    checkpoint_dir = f"{output_dir}/checkpoints/serving"
    return start_foreach_batch(
        deduplicate_request_stream(requests), serve_batch, checkpoint_dir, interval
    )


def start_outcome_counts(
    requests: DataFrame,
    user_vectors: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain request and distinct user counts per UTC day and outcome in ``daily_outcomes``."""
    group_cols = ["day", "outcome"]
    # Each request also emits a visit event with a null request_id. The stream deduplicates both
    # kinds of event, so counting visits gives the number of distinct users.
    events = forms.parse_request_forms(requests).select(
        to_utc_date(F.unix_seconds("requested_at")).alias("day"),
        "status",
        "user_id",
        F.explode(F.array("request_id", F.lit(None))).alias("request_id"),
    )

    def update_counts(batch: DataFrame, batch_id: int) -> None:
        table = Table(batch.sparkSession, f"{output_dir}/daily_outcomes")
        visitor_id = F.when(F.col("request_id").isNull(), F.col("user_id"))
        with cached(batch) as cached_batch:
            outcomes = forms.with_outcome(cached_batch, user_vectors)
            batch_counts = outcomes.groupBy(group_cols).agg(
                F.count("request_id"), F.count(visitor_id)
            )
            combined = table.read(if_absent=DAILY_OUTCOMES_SCHEMA).union(batch_counts)
            sums = [F.sum(name).alias(name) for name in ("n_requests", "n_users")]
            table.replace(combined.groupBy(group_cols).agg(*sums), batch_id)

    checkpoint_dir = f"{output_dir}/checkpoints/daily_outcomes"
    return start_foreach_batch(
        deduplicate_within_blocks(events).distinct(),
        update_counts,
        checkpoint_dir,
        interval,
    )


def stream_serve_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve each incoming request exactly once with the user's top unseen movies."""
    data = Dataset(spark, data_dir)
    job_dir = output_folder(spark, output_dir)
    requests = data.stream("rec_requests")
    start_serving(
        requests, data.model, data.ratings, data.movies, job_dir
    ).awaitTermination()
    return Table(spark, f"{job_dir}/answers").read(if_absent=ANSWERS_SCHEMA)


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming requests per day by outcome: served, malformed or unknown user."""
    data = Dataset(spark, data_dir)
    job_dir = output_folder(spark, output_dir)
    start_outcome_counts(
        data.stream("rec_requests"), data.user_factors, job_dir
    ).awaitTermination()
    return Table(spark, f"{job_dir}/daily_outcomes").read(
        if_absent=DAILY_OUTCOMES_SCHEMA
    )
