"""Skew-aware joins and repartitioning that salt hot keys to keep partitions balanced."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.sources.scratch import materialize

# Expected number of sampled rows for a key right at the hot-key row threshold.
_PROBE_SAMPLE_ROWS = 500

# Salt buckets hash to arbitrary partitions, so they must be small for the load to even out.
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """The values of ``column`` too frequent for one task, and their salt bucket count, ``ways``."""

    column: str
    values: list
    ways: int

    def matches(self) -> Column:
        key = F.col(self.column)
        is_hot = key.isin([value for value in self.values if value is not None])
        return F.when(key.isNull(), None in self.values).otherwise(is_hot)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add ``_salt``, the row's salt bucket, which is 0 unless its key is hot.

        The salt hashes another id column and the input partition id, which spreads even exact
        duplicates. Unlike a random salt, it is deterministic across task retries.
        """
        id_columns = [
            name
            for name, dtype in df.dtypes
            if dtype == "bigint" and name != self.column
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *id_columns[:1]), F.lit(self.ways))
        return df.withColumn("_salt", F.when(self.matches(), salt).otherwise(0))

    def every_salt(self) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.when(self.matches(), self.ways - 1).otherwise(0))
        )


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate which keys would fill more than half of an average shuffle partition.

    There can be at most two such keys per partition. A wrong estimate affects performance, not
    correctness.
    """
    max_hot_keys = 2 * limits.get_shuffle_partitions(df)
    min_rows = limits.HOT_KEY_ROWS.of(df)
    fraction = min(1.0, _PROBE_SAMPLE_ROWS / min_rows)
    sample = df.select(key).sample(fraction, seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("_n"), F.grouping(key).alias("_is_total")
    )
    top_counts = (
        counts.orderBy(F.desc("_is_total"), F.desc("_n"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    if not top_counts:
        return HotKeys(key, [], 1)
    threshold = max(top_counts[0]["_n"] / max_hot_keys, min_rows * fraction)
    hot_values = [row[key] for row in top_counts[1:] if row["_n"] > threshold]
    return HotKeys(
        key,
        hot_values,
        _SALTS_PER_PARTITION * math.ceil(top_counts[1]["_n"] / threshold),
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", costly: bool = False
) -> DataFrame:
    """Run an inner, left, semi or anti join in which ``df`` may have hot keys.

    ``lookup`` is broadcast if it is small enough. Otherwise the hot keys of ``df`` are salted,
    which takes an extra scan. If ``df`` is expensive to recompute, set ``costly`` to materialize
    it before that scan.
    """
    if limits.fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    if costly:
        df = materialize(df)
    hot_keys = find_hot_keys(df, key)
    # A hash join avoids sorting the larger side, but each lookup partition must fit in memory.
    join_hint = "shuffle_hash" if limits.fits_hash_join(lookup) else "merge"
    if not hot_keys.values:
        return df.join(lookup.hint(join_hint), key, how)
    salted_lookup = lookup.withColumn("_salt", hot_keys.every_salt()).hint(join_hint)
    return hot_keys.salted(df).join(salted_lookup, [key, "_salt"], how).drop("_salt")


def vector_join(
    df: DataFrame, vectors: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``skew_join``, but also broadcast ``vectors`` up to ``BROADCAST_VECTORS`` rows."""
    if limits.fits_broadcast(vectors) or vectors.count() <= limits.BROADCAST_VECTORS.of(
        vectors
    ):
        return df.join(F.broadcast(vectors), key, how)
    return skew_join(df, vectors, key, how)


def prefilter_by_keys(lookup: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter a large ``lookup`` to the keys of ``df`` before a shuffle, if they can be broadcast."""
    keys = df.select(key).distinct()
    if limits.fits_broadcast(lookup) or not limits.fits_broadcast(keys):
        return lookup
    return materialize(lookup.join(F.broadcast(keys), key, "left_semi"))


def repartition_with_salt(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, spreading each hot key over several partitions.

    Use this before an aggregation whose buffer is much wider than a row, since scattered rows
    would otherwise each be shuffled as a full partial aggregation buffer.
    """
    return find_hot_keys(df, key).salted(df).repartition(key, "_salt").drop("_salt")
