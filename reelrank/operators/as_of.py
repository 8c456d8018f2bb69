"""Point-in-time joins and aggregates that avoid loading a key's full history into one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.ranking import with_running_totals
from reelrank.sources.scratch import materialize


def as_of_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], bucket_width: int
) -> DataFrame:
    """Add an ``event`` struct holding the key's latest event at or before each row's ``time``.

    ``event`` is null if there is no match; ties go to the largest struct. Times are integers. Each
    key is split into time buckets of ``bucket_width`` that are sorted independently, with the latest
    event from earlier buckets carried forward.
    """
    partition_cols = [*keys, "_period"]
    bucket = F.floor(F.col("time") / bucket_width).alias("_period")
    event = F.struct("time", *events.drop("time", *keys).columns).alias("event")
    event_rows = events.select(*keys, bucket, "time", event)
    probe_rows = df.select(*keys, bucket, "time", F.struct("*").alias("_row"))
    combined = event_rows.unionByName(probe_rows, allowMissingColumns=True)

    bucket_window = Window.partitionBy(*keys).orderBy("_period")
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_per_bucket = combined.groupBy(*partition_cols).agg(
        F.max("event").alias("event")
    )
    carried_forward = latest_per_bucket.withColumn(
        "event", F.max("event").over(preceding_window)
    ).dropna(subset="event")
    timeline = combined.unionByName(carried_forward, allowMissingColumns=True)
    latest_event = F.max("event").over(
        Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_first("time"))
    )
    return (
        timeline.withColumn("event", latest_event)
        .dropna(subset="_row")
        .select("_row.*", "event")
    )


def compute_prior_means(ratings: DataFrame, key: str, start_ts: int) -> DataFrame:
    """Compute the ``mean`` of strictly earlier ratings for each ``key`` and ``ts >= start_ts``.

    The mean is null if there are no earlier ratings.
    """
    # Ratings before ``start_ts`` only contribute their totals, so collapse them to one row per key.
    grouped = ratings.groupBy(key, F.greatest("ts", F.lit(start_ts - 1)).alias("ts"))
    sums = materialize(
        grouped.agg(F.sum("rating").alias("stars"), F.count("*").alias("n"))
    )
    running_totals = with_running_totals(sums, ["stars", "n"], ["ts"], key).filter(
        F.col("ts") >= start_ts
    )
    return running_totals.selectExpr(
        key, "ts", "try_divide(running_stars - stars, running_n - n) AS mean"
    )
