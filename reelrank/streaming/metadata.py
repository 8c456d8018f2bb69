"""A cache of title search results. Failed requests never overwrite a cached hit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.cards import parse_responses, recency_sort_key
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import output_folder
from reelrank.sources.table import Table
from reelrank.streaming.runner import start_foreach_batch

CACHE_SCHEMA = (
    "search_key string, n_responses bigint, n_good bigint, response_id bigint, "
    "poster_path string, vote_average double, overview string"
)


def start_metadata_cache(
    responses: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the first hit of each search key's latest non-empty response into ``hit_cache``."""
    has_hits = F.col("n_hits") > 0
    hit = F.struct("response_id", "poster_path", "vote_average", "overview")
    entries = (
        parse_responses(responses)
        .groupBy("search_key")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(has_hits).alias("n_good"),
            F.max_by(hit, F.when(has_hits, recency_sort_key())).alias("hit"),
        )
        .select("search_key", "n_responses", "n_good", "hit.*")
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        cache = Table(updates.sparkSession, f"{output_dir}/hit_cache")
        cache.upsert(updates, ["search_key"], batch_id)

    return start_foreach_batch(
        entries, upsert_batch, f"{output_dir}/checkpoints/hit_cache", interval
    )


def stream_metadata_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the cache from the response stream and return the latest search hit per title."""
    job_dir = output_folder(spark, output_dir)
    responses = Dataset(spark, data_dir).stream("search_responses")
    start_metadata_cache(responses, job_dir).awaitTermination()
    return Table(spark, f"{job_dir}/hit_cache").read(if_absent=CACHE_SCHEMA)
