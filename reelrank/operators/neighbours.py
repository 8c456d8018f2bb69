"""Nearest-neighbour search by cosine similarity, for when both queries and corpus can be large.

A k-d tree partitions the corpus into cells of similar direction. Each query first searches its own
cell. The k-th best similarity there prunes all but a few dozen other cells, regardless of corpus
size, and only those are probed next.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions.draws import deterministic_uniform
from reelrank.functions.vectors import COMPARISON_SCALE, is_nonzero_vector
from reelrank.kernels.arrays import to_matrix
from reelrank.kernels.cells import (
    KdTree,
    find_cells_within_radius,
    fit_subtree,
    fit_tree,
    attach_subtrees,
)
from reelrank.kernels.top_scores import TopKSpec
from reelrank.operators import search
from reelrank.operators.ranking import top_k
from reelrank.sources.scratch import materialize

# Fit this many tree levels at a time, so that no single fit needs a large sample.
LEVELS_PER_FIT = 10
_SAMPLE_PER_CELL = 128

# With the default cell size, the index size limit is reached at about a hundred billion vectors.
_BYTES_PER_CELL = 16
_MAX_INDEX_BYTES = 256 * 1024 * 1024

# Similarities that differ by more than this cannot tie when rounded to nine decimals.
_TIE_TOLERANCE = 2 / COMPARISON_SCALE


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Find each query's ``k`` most similar corpus vectors, as ``query_id, rank, match_id, score``.

    Both inputs have ``id`` and ``features``. Self-matches and zero vectors are excluded. Cosine
    similarities are compared at nine decimals, with ties broken by the lower id.

    The result is exact when ``reach`` is 1. A lower value scales each query's search radius by that
    factor, which probes far fewer cells at a small cost in recall.
    """
    spec = TopKSpec(k, cosine=True)
    queries = queries.filter(is_nonzero_vector("features")).select("id", "features")
    corpus = corpus.filter(is_nonzero_vector("features"))
    corpus_size = corpus.count()
    corpus = _limit_duplicate_vectors(corpus, k + 1)
    if (
        corpus_size == 0
        or reach >= 1
        and corpus_size <= limits.BROADCAST_VECTORS.of(corpus)
    ):
        return search.search_broadcast(queries, corpus, spec).drop("shelf")
    return _search_by_cells(queries, materialize(corpus), spec, reach).drop("shelf")


def _search_by_cells(
    queries: DataFrame, corpus: DataFrame, spec: TopKSpec, reach: float
) -> DataFrame:
    find_nearby_cells = _make_cell_lookup(corpus.sparkSession, fit_index(corpus))
    assigned_cell = find_nearby_cells("features", F.lit(0.0))[0]
    corpus = materialize(corpus.select("id", "features", assigned_cell.alias("cell")))
    queries = materialize(queries.withColumn("cell", assigned_cell))
    initial_matches = materialize(search.search_cells(queries, corpus, spec))

    # An oversized cell is searched in several tiles, each with its own k-th best score.
    kth_scores = initial_matches.filter(F.col("rank") == spec.k).groupBy(
        F.col("query_id").alias("id")
    )
    kth_scores = kth_scores.agg(F.max("score").alias("score"))
    min_cosine = F.coalesce("score", F.lit(-1.0)) - _TIE_TOLERANCE
    radius = reach * F.sqrt(2 - 2 * min_cosine)
    other_cells = F.array_except(find_nearby_cells("features", radius), F.array("cell"))
    # Without min_cosine, every probed cell would return k matches, nearly all discarded later.
    probe_cols = (
        "id",
        "features",
        min_cosine.alias("min_cosine"),
        other_cells.alias("cells"),
    )
    probe_lists = queries.join(kth_scores, "id", "left").select(*probe_cols)
    probes = materialize(probe_lists).withColumn("cell", F.explode("cells"))
    probe_matches = search.search_cells(probes, corpus, spec)
    return search.merge_matches(initial_matches.unionByName(probe_matches), spec)


def _limit_duplicate_vectors(corpus: DataFrame, max_copies: int) -> DataFrame:
    """Keep the first ``max_copies`` of each identical vector by id; the rest cannot rank."""
    # The hash comes first because it is much faster to sort by than an array.
    hashed = corpus.withColumn("hash", F.xxhash64("features"))
    return top_k(hashed, max_copies, ["id"], ["hash", "features"]).select(
        "id", "features"
    )


def fit_index(corpus: DataFrame) -> KdTree:
    """Fit a k-d tree from samples: the top levels on the driver, deeper levels on the executors."""
    corpus_size = corpus.count()
    cell_size = min(4 * math.sqrt(corpus_size), limits.CELL_VECTORS.of(corpus))
    depth = max(0, round(math.log2(corpus_size / cell_size)))
    if _BYTES_PER_CELL << depth > _MAX_INDEX_BYTES:
        raise ValueError(
            f"The index is too large to broadcast; raise {limits.CELL_VECTORS.key}."
        )

    def sample_corpus(levels: int) -> DataFrame:
        with_draws = corpus.select(
            "features", deterministic_uniform(["id"], "cells").alias("draw")
        )
        return with_draws.filter(
            F.col("draw") * corpus_size < _SAMPLE_PER_CELL << levels
        )

    top_levels = min(depth, LEVELS_PER_FIT)
    tree = fit_tree(
        to_matrix(sample_corpus(top_levels).toArrow().sort_by("draw")["features"]),
        top_levels,
    )
    while (extra_levels := min(depth - len(tree.levels), LEVELS_PER_FIT)) > 0:
        tree = _extend_tree(
            tree, sample_corpus(len(tree.levels) + extra_levels), extra_levels
        )
    return tree


def _extend_tree(tree: KdTree, sample: DataFrame, levels: int) -> KdTree:
    assigned_cell = _make_cell_lookup(sample.sparkSession, tree)(
        "features", F.lit(0.0)
    )[0]
    with_cells = sample.withColumn("cell", assigned_cell)
    cell_samples = top_k(with_cells, _SAMPLE_PER_CELL << levels, ["draw"], ["cell"])
    rotation = tree.rotation
    subtrees = cell_samples.groupBy("cell").applyInArrow(
        lambda cell: fit_subtree(cell, rotation, levels),
        "cell int, axes array<bigint>, cuts array<double>",
    )
    return attach_subtrees(tree, subtrees.toArrow(), levels)


def _make_cell_lookup(spark: SparkSession, index: KdTree):
    """Build a UDF that returns a vector's own cell, followed by the other cells within a radius."""
    broadcast_tree = spark.sparkContext.broadcast(tuple(index))

    @F.arrow_udf("array<int>")
    def find_nearby_cells(features: pa.Array, radii: pa.Array) -> pa.Array:
        row_indices, cell_ids = find_cells_within_radius(
            broadcast_tree.value, to_matrix(features), np.asarray(radii)
        )
        order = np.argsort(row_indices, kind="stable")
        offsets = np.searchsorted(row_indices[order], np.arange(len(features) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cell_ids[order])

    return find_nearby_cells
