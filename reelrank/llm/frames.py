"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.kernels.memory import reuse_freed_arrays
from reelrank.llm.columns import as_bytes
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize

# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_order", "text_key"]

_MAX_ID = 2**63 - 1


def flat_map_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each Arrow record batch and flatten the results."""

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_arrays()
        for batch in batches:
            yield from kernel(batch)

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    groups: GroupedData, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each group as an Arrow table. Groups must be of bounded size."""

    def apply_kernel(group: pa.Table) -> pa.Table:
        reuse_freed_arrays()
        return kernel(group)

    return groups.applyInArrow(apply_kernel, schema)


def select_with_document_key(
    docs: DataFrame, id_col: str, text_col: str, **columns: Column
) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and ``columns``. Null ids sort last; the text hash breaks ties."""
    return docs.select(
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(_MAX_ID)).alias("doc_order"),
        F.xxhash64(as_bytes(text_col)).alias("text_key"),
        *(column.alias(name) for name, column in columns.items()),
    )


def nest_rows_with_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest the input in a ``row`` struct to avoid name collisions."""
    return select_with_document_key(docs, id_col, text_col, row=F.struct("*"))


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows, chosen and sorted by hash regardless of partitioning."""
    sample_key = F.pmod(F.xxhash64(*df.columns, F.lit("sample")), F.lit(2**62)) / 2**62
    # Filter first so that each partition does not contribute a full sample of its own.
    candidates = df.filter(sample_key < 2 * size / max(df.count(), 1))
    return candidates.distinct().orderBy(sample_key).limit(size)


def compare_within_groups(
    df: DataFrame,
    keys: list[str],
    id_col: str,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    max_rows: int,
) -> DataFrame:
    """Call ``compare`` on tiles of about ``max_rows`` rows or fewer that cover each group's pairs.

    A larger group is hash-partitioned into blocks by ``id_col``, with one tile per pair of blocks.
    Each pair of rows in a group has exactly one tile in which its ``side`` values sum to zero.
    ``df`` is evaluated more than once, so it should be cheap to compute.
    """
    df = df.withColumn("group", F.xxhash64(*keys))
    oversized = df.groupBy("group").count().filter(F.col("count") > max_rows)
    blocks = oversized.select(
        "group", F.ceil(2 * F.col("count") / max_rows).alias("n_blocks")
    )
    with_blocks = skew_join(df, materialize(blocks), "group", "left").fillna(
        {"n_blocks": 1}
    )

    block = F.pmod(F.xxhash64(id_col), "n_blocks")
    other_block = F.col("other")
    replicated = with_blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    tiles = replicated.withColumns(
        {
            "tile": F.least(block, other_block) * F.col("n_blocks")
            + F.greatest(block, other_block),
            "side": F.signum(block - other_block).cast("tinyint"),
        }
    ).drop("group", "n_blocks", "other")
    repartitioned = tiles.repartition(
        limits.estimate_cpu_bound_tasks(df), *keys, "tile"
    )
    return map_groups(repartitioned.groupBy(*keys, "tile"), compare, schema)
