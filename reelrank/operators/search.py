"""Exact top-k vector search between two tables, without materializing their cross join.

Query-corpus pairs exist only as entries of a matrix product inside a task. A corpus within the row
limit is broadcast. A larger one is searched in tiles of bounded size, and the per-tile top-k
results are merged.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reelrank import limits
from reelrank.functions.vectors import rounded_sort_key
from reelrank.kernels.barred import partition_pairs, partition_queries, merge_block
from reelrank.kernels.top_scores import TopKSpec, search_top_k, build_corpus_groups
from reelrank.operators.ranking import top_k
from reelrank.operators.skew import skew_join, vector_join
from reelrank.sources.scratch import materialize

# Approximate number of query-corpus pairs per query block. Also bounds its excluded pairs.
_PAIRS_PER_BLOCK = 1 << 24
_BLOCKS_PER_TASK = 16

_MATCH_SCHEMA = StructType(
    [
        StructField("shelf", StringType()),
        StructField("query_id", LongType()),
        StructField("rank", IntegerType()),
        StructField("match_id", LongType()),
        StructField("score", DoubleType()),
    ]
)


def best_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    barred: DataFrame | None = None,
    margin: float = 0.0,
) -> DataFrame:
    """Find the top ``k`` corpus vectors per query by dot product, breaking ties by lowest id.

    ``queries`` and ``corpus`` have the columns ``id`` and ``features``. If the corpus also has a
    string column ``shelf``, each ``shelf`` group is ranked separately. ``barred`` lists the
    ``query_id, match_id`` pairs to exclude, and may contain duplicates, nulls and unknown ids.
    A nonzero ``margin`` also keeps every match scoring within that margin of the k-th score.

    Returns ``shelf, query_id, rank, match_id, score``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    goal = TopKSpec(k, margin=margin)
    if barred is not None:
        # Drop unknown ids so each query's exclusion list is bounded by the corpus shard searched.
        corpus_ids = corpus.select(F.col("id").alias("match_id"))
        barred = vector_join(barred, corpus_ids, "match_id", "left_semi")

    if corpus.count() <= limits.BROADCAST_VECTORS.of(corpus):
        return search_broadcast(queries, corpus, goal, barred)

    def with_single_cell(df: DataFrame | None) -> DataFrame | None:
        return None if df is None else df.withColumn("cell", F.lit(0))

    matches = search_cells(
        with_single_cell(queries),
        with_single_cell(corpus),
        goal,
        with_single_cell(barred),
    )
    return merge_matches(matches, goal)


def _with_exclusions(
    queries: DataFrame, barred: DataFrame | None, goal: TopKSpec, *keys: str
) -> DataFrame:
    if barred is None:
        self_exclusion = F.array("id") if goal.cosine else F.array()
        return queries.withColumn("barred", self_exclusion.cast("array<bigint>"))
    exclusions = barred.groupBy(F.col("query_id").alias("id"), *keys).agg(
        F.collect_set("match_id").alias("barred")
    )
    return queries.join(exclusions.hint("merge"), ["id", *keys], "left")


def _with_search_group(corpus: DataFrame, *keys: str) -> DataFrame:
    search_group = F.col("shelf") if "shelf" in corpus.columns else F.lit("")
    return corpus.select(*keys, search_group.alias("shelf"), "id", "features")


def search_broadcast(
    queries: DataFrame,
    corpus: DataFrame,
    goal: TopKSpec,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Broadcast the corpus and search it. The caller must check that it is small enough."""
    queries = queries.select("id", "features")
    if barred is not None:
        return _search_blocks(queries, corpus, goal, barred)
    corpus_bc = corpus.sparkSession.sparkContext.broadcast(
        _with_search_group(corpus).toArrow()
    )

    def search_partition(batches):
        corpus_groups = build_corpus_groups(corpus_bc.value, goal)
        for batch in batches:
            yield from search_top_k(batch, corpus_groups)

    queries = queries.repartition(limits.estimate_cpu_bound_tasks(queries), "id")
    return _with_exclusions(queries, None, goal).mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def _search_blocks(
    queries: DataFrame, corpus: DataFrame, goal: TopKSpec, barred: DataFrame
) -> DataFrame:
    """Search with queries and exclusions grouped by block; ``collect_set`` would sort every pair."""
    sc = corpus.sparkSession.sparkContext
    max_rows = limits.RATINGS_IN_MEMORY.of(barred)
    vectors = _with_search_group(corpus).toArrow()
    corpus_bc = sc.broadcast(vectors)
    n_cores = sc.defaultParallelism
    n_blocks = math.ceil(queries.count() * len(vectors) / _PAIRS_PER_BLOCK) or 1
    n_tasks = min(
        n_blocks, n_cores * math.ceil(n_blocks / (n_cores * _BLOCKS_PER_TASK))
    )

    def partition_exclusions(batches):
        return partition_pairs(
            batches, corpus_bc.value["id"].unique(), n_blocks, max_rows
        )

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus_groups = build_corpus_groups(corpus_bc.value, goal)
        for batch in merge_block(
            batches, corpus_bc.value["id"].unique(), max_rows
        ).to_batches():
            yield from search_top_k(batch, corpus_groups)

    block_schema = StructType(
        [*queries.schema, StructField("block", IntegerType())]
    ).toNullable()
    query_blocks = queries.mapInArrow(
        lambda batches: partition_queries(batches, n_blocks), block_schema
    )
    pairs = barred.selectExpr(
        "bigint(query_id) AS query_id", "bigint(match_id) AS match_id"
    )
    exclusions = pairs.mapInArrow(
        partition_exclusions, "block int, query_ids binary, places binary"
    )
    combined = query_blocks.unionByName(
        exclusions, allowMissingColumns=True
    ).repartitionById(n_tasks, "block")
    return combined.groupBy("block").applyInArrow(search_block, _MATCH_SCHEMA)


def search_cells(
    queries: DataFrame,
    corpus: DataFrame,
    goal: TopKSpec,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Search each query against the corpus rows with the same ``cell``.

    Within a cell, queries are split into blocks and the corpus into shards. Each block-shard pair
    forms a tile of bounded size. Returns the per-tile top-k matches, for ``merge_matches``.
    Cosine queries may have a ``min_cosine`` column; matches below that threshold may be skipped.
    """
    tile_keys = ["cell", "block", "shard"]
    n_buckets = F.ceil(F.count("*") / limits.TILE_VECTORS.of(corpus))
    grid = queries.groupBy("cell").agg(n_buckets.alias("blocks"))
    grid = materialize(
        grid.join(corpus.groupBy("cell").agg(n_buckets.alias("shards")), "cell")
    )

    def assign_bucket(df: DataFrame, id_column: str, bucket_column: str) -> DataFrame:
        bucket_id = F.pmod(F.xxhash64(id_column), F.col(f"{bucket_column}s"))
        return skew_join(df, grid, "cell").withColumn(bucket_column, bucket_id)

    def replicate_across(bucket_column: str, df: DataFrame) -> DataFrame:
        return df.withColumn(
            bucket_column,
            F.explode(F.sequence(F.lit(0), F.col(f"{bucket_column}s") - 1)),
        )

    blocks = replicate_across("shard", assign_bucket(queries, "id", "block"))
    shards = replicate_across("block", assign_bucket(corpus, "id", "shard"))
    barred = None if barred is None else assign_bucket(barred, "match_id", "shard")
    blocks = _with_exclusions(blocks, barred, goal, "cell", "shard")
    schema = to_arrow_schema(_MATCH_SCHEMA)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        corpus_groups = build_corpus_groups(shard, goal)
        matches = (
            result
            for batch in block.to_batches()
            for result in search_top_k(batch, corpus_groups)
        )
        return pa.Table.from_batches(matches, schema)

    query_columns = [
        name
        for name in ("id", "features", "barred", "min_cosine")
        if name in blocks.columns
    ]
    blocks, shards = blocks.select(*tile_keys, *query_columns), _with_search_group(
        shards, *tile_keys
    )
    n_tasks = max(
        limits.estimate_cpu_bound_tasks(blocks), limits.estimate_cpu_bound_tasks(shards)
    )
    blocks, shards = (
        df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
        for df in (blocks, shards)
    )
    return blocks.cogroup(shards).applyInArrow(search_tile, _MATCH_SCHEMA)


def merge_matches(found: DataFrame, goal: TopKSpec) -> DataFrame:
    """Merge per-tile matches into the overall top k for each query and search group."""
    sort_key = rounded_sort_key(F.col("score")) if goal.cosine else F.col("score")
    order_by = [sort_key.desc(), "match_id"]
    partition_by = ["query_id", "shelf"]
    if not goal.margin:
        return top_k(found, goal.k, order_by, partition_by)
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = found.withColumns(
        {
            "rank": F.row_number().over(window),
            "kth": F.coalesce(F.nth_value("score", goal.k).over(window), "score"),
        }
    )
    return ranked.where(F.col("score") >= F.col("kth") - goal.margin).drop("kth")
