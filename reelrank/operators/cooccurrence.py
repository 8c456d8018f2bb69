"""Exact co-occurrence counts of liked movies, without materializing a row per movie pair.

The co-occurrence matrix is partitioned into square tiles. Tasks pre-aggregate batches of regular
users and shuffle packed partial counts to each tile. A heavy user who likes much of the catalog
would make those counts nearly dense, so their lists of liked movies are sent to the tiles instead.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.kernels.pair_counts import select_tile_top_k, count_cooccurrences
from reelrank.operators.history import find_heavy_users, liked_pairs
from reelrank.operators.ranking import top_k
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize

_MOVIES_PER_BLOCK = 2_048
_TILES_PER_TASK = 8


def find_co_liked_movies(
    ratings: DataFrame, k: int = 10, min_common: int = 2
) -> DataFrame:
    """Find each movie's top ``k`` neighbours by Jaccard similarity of the users who liked them.

    Returns ``movie_id, rank, other_id, n_common, jaccard``; ties go to the lower id.
    """
    likes = materialize(liked_pairs(ratings))
    like_counts = likes.groupBy("movie_id").agg(F.count("*").alias("n_fans"))
    like_counts = like_counts.filter(F.col("n_fans") >= min_common)
    n_tasks = limits.estimate_cpu_bound_tasks(likes)
    n_blocks = math.ceil(
        max(
            like_counts.count() / _MOVIES_PER_BLOCK,
            math.sqrt(_TILES_PER_TASK * n_tasks),
        )
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1
    )
    movies = like_counts.withColumn(
        "block", F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks))
    )
    movies = materialize(movies.withColumn("slot", index_in_block))
    tile_width, max_like_count = movies.agg(F.max("slot") + 1, F.max("n_fans")).first()

    indexed_likes = skew_join(likes, movies, "movie_id")
    heavy_users = find_heavy_users(likes)
    partial_counts = _compute_packed_counts(
        skew_join(indexed_likes, heavy_users, "user_id", "left_anti"), n_tasks
    )
    heavy_baskets = skew_join(
        indexed_likes, heavy_users, "user_id", "left_semi"
    ).groupBy("user_id", "block")
    heavy_baskets = _replicate_to_tiles(
        heavy_baskets.agg(F.collect_list("slot").alias("slots")), "slots", n_blocks
    )
    block_movies = F.sort_array(F.collect_list(F.struct("movie_id", "n_fans"))).alias(
        "movies"
    )
    tile_axes = _replicate_to_tiles(
        movies.groupBy("block").agg(block_movies), "movies", n_blocks
    )
    tile_inputs = partial_counts.unionByName(
        heavy_baskets.drop("user_id"), True
    ).unionByName(tile_axes, True)

    def merge_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield select_tile_top_k(batches, tile_width, max_like_count, k, min_common)

    tiles = tile_inputs.repartition(n_tasks, "tile").groupBy("tile")
    pairs = tiles.applyInArrow(
        merge_tile, "movie_id bigint, other_id bigint, n_common bigint, jaccard double"
    )
    top_pairs = top_k(pairs, k, [F.desc("jaccard"), "other_id"], ["movie_id"])
    return top_pairs.select("movie_id", "rank", "other_id", "n_common", "jaccard")


def _compute_packed_counts(likes: DataFrame, n_tasks: int) -> DataFrame:
    flush_threshold = limits.LIKES_IN_MEMORY.of(likes)

    def count_partition(batches):
        buffer = []
        for batch in batches:
            buffer.append(batch["codes"])
            if sum(len(baskets.values) for baskets in buffer) >= flush_threshold:
                yield from count_cooccurrences(pa.chunked_array(buffer))
                buffer = []
        if buffer:
            yield from count_cooccurrences(pa.chunked_array(buffer))

    codes = likes.select(
        "user_id", (F.shiftleft("block", 32) + F.col("slot")).alias("code")
    )
    baskets = codes.repartition(n_tasks, "user_id").groupBy("user_id")
    baskets = baskets.agg(F.collect_list("code").alias("codes"))
    return baskets.mapInArrow(
        count_partition, "tile bigint, cells binary, counts binary"
    )


def _replicate_to_tiles(blocks: DataFrame, value_col: str, n_blocks: int) -> DataFrame:
    """Expand ``block, <value_col>`` rows to ``tile, row_<value_col>, column_<value_col>`` rows."""
    key_cols = blocks.drop("block", value_col).columns
    replicated = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def project_axis(axis: str, row_block: str, column_block: str) -> DataFrame:
        tile = F.shiftleft(F.col(row_block).cast("long"), 16) + F.col(column_block)
        return replicated.select(
            *key_cols, tile.alias("tile"), F.col(value_col).alias(f"{axis}_{value_col}")
        )

    column_axis = project_axis("column", "other", "block").hint("merge")
    return project_axis("row", "block", "other").join(column_axis, [*key_cols, "tile"])
