"""Size thresholds that select between execution plans for small and large inputs.

Each limit is a Spark setting, so it can be tuned with ``--conf``. Exceeding a limit never drops
rows: the same job runs with a different plan.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

_BYTES_PER_CPU_BOUND_TASK = 2 * 1024 * 1024
_HASH_JOIN_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the limit's value in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum number of vectors that a search broadcasts; a larger corpus is split into tiles.
BROADCAST_VECTORS = Limit("spark.reelrank.broadcastVectors", 200_000)

# Number of vectors on each side of one search tile.
TILE_VECTORS = Limit("spark.reelrank.tileVectors", 32_768)

# Target maximum number of vectors per cell of the nearest-neighbour index.
CELL_VECTORS = Limit("spark.reelrank.cellVectors", 4_096)

# A key with fewer rows than this is never worth splitting over several tasks.
HOT_KEY_ROWS = Limit("spark.reelrank.hotKeyRows", 50_000)

# Number of salts per join key when a stream is joined with a table too large to broadcast.
STREAM_JOIN_SALTS = Limit("spark.reelrank.streamJoinSalts", 16)

# Maximum number of running sums (eight bytes each) per process in a least-squares fit.
SUMS_IN_MEMORY = Limit("spark.reelrank.sumsInMemory", 16_000_000)

# Ratings merged per batch in a fit or a search; also the block size a fit stores and aggregates.
RATINGS_IN_MEMORY = Limit("spark.reelrank.ratingsInMemory", 500_000)

# Number of likes that a task aggregates before emitting partial counts.
LIKES_IN_MEMORY = Limit("spark.reelrank.likesInMemory", 4_000_000)

# Users who like more movies than this are heavy users: their likes are never exploded into rows.
LIKES_PER_USER = Limit("spark.reelrank.likesPerUser", 4_096)

# Once a graph is contracted to this many edges, a single task finds its connected components.
EDGES_IN_MEMORY = Limit("spark.reelrank.edgesInMemory", 100_000)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate of ``df`` is within the broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` is small enough for a hash table."""
    return _estimate_size_bytes(
        df
    ) <= _HASH_JOIN_BYTES_PER_TASK * get_shuffle_partitions(df)


def estimate_cpu_bound_tasks(df: DataFrame) -> int:
    """Estimate the task count for a CPU-bound stage over ``df``, with at least one per core.

    By default, Spark would coalesce the partitions of such a stage based on their size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_by_size = _estimate_size_bytes(df) // _BYTES_PER_CPU_BOUND_TASK
    return max(cores, min(tasks_by_size, get_shuffle_partitions(df)))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its file splits to give every core a task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_size_bytes(df) <= 2 * _BYTES_PER_CPU_BOUND_TASK * cores
    return df.repartition(cores) if is_small else df
