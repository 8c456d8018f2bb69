"""Shared utilities for streaming jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank import limits
from reelrank.sources.scratch import is_local, scratch_scope

_STATE_STORE = "spark.sql.streaming.stateStore"

# State never expires, so it must be stored on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each partition keeps a state store open, so cap their combined memory usage per executor.
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "512",
    f"{_STATE_STORE}.rocksdb.writeBufferSizeMB": "16",
    # With changelog checkpointing, commits do not flush the write buffer, so idle stores would
    # exhaust the shared memory budget.
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "false",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # This check rejects chained aggregations because a watermark could drop rows between them.
    # None of these jobs uses a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}

_query_start_lock = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows and ID to ``process_batch``.

    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; without one it stops
    after processing all available input. State is stored in RocksDB unless the session overrides it.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(batch, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").trigger(**trigger)
    # The query copies the session config at startup, so the defaults can be unset afterwards.
    with _query_start_lock, _state_defaults(stream.sparkSession):
        return writer.foreachBatch(process_with_cleanup).start(
            checkpointLocation=checkpoint_dir
        )


def run_queries_concurrently(*query_factories: Callable[[], StreamingQuery]) -> None:
    """Start the queries and wait for all to terminate. If one fails, the others are stopped."""
    with ExitStack() as stack:
        active_queries = []
        for start_query in query_factories:
            active_queries.append(start_query())
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each partition opens a state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def micro_batch_marker() -> Column:
    """Return the micro-batch timestamp in microseconds, unique per batch and stable on replay."""
    return F.unix_micros(F.current_timestamp())


def deduplicate_within_blocks(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow record batch, before the shuffle.

    A streaming ``distinct`` does no map-side deduplication, so it would send every duplicate of a
    frequently repeated row to a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            yield from arrow_table.group_by(arrow_table.column_names, False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema.toNullable())


def stream_static_join(
    stream: DataFrame, static_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join a stream with a static DataFrame, broadcasting the static side if small enough.

    Otherwise every key is salted, since a stream cannot be sampled to detect skewed keys.
    """
    if limits.fits_broadcast(static_df):
        return stream.join(F.broadcast(static_df), join_key)
    n_salts = limits.STREAM_JOIN_SALTS.of(static_df)
    salted = stream.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated = static_df.withColumn("_salt", F.explode(F.lit(list(range(n_salts)))))
    return salted.join(replicated, [join_key, "_salt"]).drop("_salt")
