"""Ranks, running totals and ranked lists that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.operators.skew import find_hot_keys
from reelrank.sources.scratch import materialize

_CODE_BUCKETS = 4093


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ungrouped, with a 1-based ``rank``.

    Each input partition is limited to ``k`` rows per group before the shuffle.
    """
    if not partition_by:
        df = df.orderBy(*order_by).limit(k)
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def nest_recommendations(ranked: DataFrame, users: DataFrame) -> DataFrame:
    """Collect ranked movies into one array per user; ``users`` without any get an empty array."""
    entry = F.when(F.col("rank").isNotNull(), F.struct("rank", "movie_id", "score"))
    entries = F.transform(
        F.sort_array(F.collect_list(entry)), lambda x: x.dropFields("rank")
    )
    with_all_users = ranked.unionByName(users, allowMissingColumns=True)
    return with_all_users.groupBy("user_id").agg(entries.alias("recommendations"))


def flatten_recommendations(nested: DataFrame) -> DataFrame:
    """Explode the output of ``nest_recommendations`` into ``user_id, rank, movie_id, score``."""
    entries = nested.select(
        "user_id", F.posexplode("recommendations").alias("place", "entry")
    )
    return entries.select("user_id", (F.col("place") + 1).alias("rank"), "entry.*")


def compact_surrogate_key(*key_cols: str) -> Column:
    """Generate a unique positive integer for each row of a table that is unique on ``key_cols``.

    The values stay close to the row count and depend only on the set of keys.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_CODE_BUCKETS))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy(*key_cols))
    return row_number.cast("long") * _CODE_BUCKETS + bucket


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    partition_by: str | None = None,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value_col``, and its ``total``."""
    renames = {f"running_{value_col}": "running", f"total_{value_col}": "total"}
    return with_running_totals(
        df, [value_col], order_by, partition_by
    ).withColumnsRenamed(renames)


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    partition_by: str | None = None,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each column in ``value_cols``.

    The sums restart for every value of ``partition_by``. Hot keys, or the whole table if
    ``partition_by`` is None, are range-partitioned and summed in parallel.
    """
    if partition_by is None:
        return _range_partitioned_running_totals(df, value_cols, order_by, [])
    hot_keys = find_hot_keys(df, partition_by)
    window = Window.partitionBy(partition_by).orderBy(*order_by)
    unskewed = df.filter(~hot_keys.matches()).select(
        "*",
        *[
            F.sum(name).over(_cumulative_frame(window)).alias(f"running_{name}")
            for name in value_cols
        ],
        *[
            F.sum(name).over(_unbounded_frame(window)).alias(f"total_{name}")
            for name in value_cols
        ],
    )
    if not hot_keys.values:
        return unskewed
    skewed = _range_partitioned_running_totals(
        df.filter(hot_keys.matches()), value_cols, order_by, [partition_by]
    )
    return unskewed.unionByName(skewed)


def _cumulative_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _range_partitioned_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    partition_by: list[str],
) -> DataFrame:
    range_keys = {
        "_range": F.spark_partition_id(),
        "_group": F.struct(F.lit(0), *partition_by),
    }
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumns(range_keys)
    )
    across_ranges = Window.partitionBy("_group").orderBy("_range")
    within_range = Window.partitionBy(*range_keys).orderBy(*order_by)
    offset_cols, total_cols, running_cols = {}, {}, {}
    for name in value_cols:
        offset_cols[f"_before_{name}"] = F.sum(name).over(
            _cumulative_frame(across_ranges)
        ) - F.col(name)
        total_cols[f"total_{name}"] = F.sum(name).over(_unbounded_frame(across_ranges))
        running_cols[f"running_{name}"] = F.col(f"_before_{name}") + F.sum(name).over(
            _cumulative_frame(within_range)
        )
    range_sums = partitioned.groupBy(*range_keys).agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    offsets = range_sums.withColumns(offset_cols | total_cols).drop(*value_cols)
    # Safe to broadcast: one offset per range and hot key, at most three per shuffle partition.
    with_offsets = partitioned.join(F.broadcast(offsets), list(range_keys))
    with_offsets = with_offsets.repartitionById(
        limits.estimate_cpu_bound_tasks(partitioned), "_range"
    )
    return with_offsets.withColumns(running_cols).select(
        *df.columns, *running_cols, *total_cols
    )
