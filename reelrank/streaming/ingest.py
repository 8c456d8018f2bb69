"""Streaming ingestion of rating files from a landing directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators import lines
from reelrank.sources import deliveries, folders
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import cached, output_folder
from reelrank.sources.table import Table
from reelrank.streaming.runner import start_foreach_batch

LEDGER_SCHEMA = (
    "file_name string, n_lines bigint, n_skipped bigint, n_accepted bigint, n_rejected bigint, "
    "first_ts bigint, last_ts bigint"
)
_STATUSES = (lines.SKIPPED, lines.ACCEPTED, lines.REJECTED)


def _build_ledger_entries(parsed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Merge a batch's per-file statistics with the existing ledger entries for those files.

    A file delivered in chunks can span several batches.
    """
    accepted_ts = F.when(F.col("status") == lines.ACCEPTED, F.col("ts"))
    batch_stats = parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *[
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in _STATUSES
        ],
        F.min(accepted_ts).alias("first_ts"),
        F.max(accepted_ts).alias("last_ts"),
    )
    combined = batch_stats.unionByName(
        ledger.join(batch_stats, "file_name", "left_semi")
    )
    return combined.groupBy("file_name").agg(
        *[F.sum(f"n_{kind}").alias(f"n_{kind}") for kind in ("lines", *_STATUSES)],
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def start_rating_ingest(
    raw_lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Route incoming lines to ``landed_ratings`` or its quarantine, and update ``file_ledger``.

    The ledger is written last, so it only reflects data already committed to the other two tables.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ratings, quarantine, ledger = (
            Table(batch.sparkSession, f"{output_dir}/{name}")
            for name in ("landed_ratings", "landed_ratings_quarantine", "file_ledger")
        )
        with cached(lines.parse_rating_lines(batch)) as parsed:
            ratings.append(lines.accepted(parsed), batch_id)
            quarantine.append(lines.rejected(parsed), batch_id)
            entries = _build_ledger_entries(
                parsed, ledger.read(if_absent=LEDGER_SCHEMA)
            )
            ledger.upsert(entries, ["file_name"], batch_id)

    return start_foreach_batch(
        raw_lines, ingest_batch, f"{output_dir}/checkpoints/rating_ingest", interval
    )


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each rating file in the ``landing`` directory exactly once, and return the ledger.

    Archived files are added first. They are restored to a staging directory and moved in with a
    single rename, so an interrupted job never leaves a partial archive in ``landing``.
    """
    job_dir = output_folder(spark, output_dir)
    landing_dir = f"{job_dir}/landing"
    if not folders.exists(spark, f"{landing_dir}/archive"):
        staging_dir = f"{job_dir}/staging/{uuid.uuid4().hex}"
        deliveries.restore_files(Dataset(spark, data_dir).rating_lines, staging_dir)
        folders.move(spark, staging_dir, f"{landing_dir}/archive")
    start_rating_ingest(
        deliveries.stream_lines(spark, landing_dir), job_dir
    ).awaitTermination()
    return Table(spark, f"{job_dir}/file_ledger").read(if_absent=LEDGER_SCHEMA)
