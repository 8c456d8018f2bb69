"""Near-duplicate detection for embeddings, using an inverted multi-index.

Two small codebooks, one for each half of a vector, define a fine grid of cells. Each vector probes
enough of its nearest cells to reach a target recall, and candidates are verified by exact cosine
similarity. Identical vectors are deduplicated before the search. Tasks emit counts and a spanning
forest instead of pairs, so a large cluster of near duplicates adds computation but no rows.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import frames
from reelrank.llm.columns import apply_in_slices
from reelrank.llm.kernels.multi_index import MultiIndex, TileEdges, pad_and_normalize
from reelrank.operators.components import remap_nodes, find_component_roots
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize, scratch_scope

_EDGES_SCHEMA = "id bigint, n_links bigint, root bigint"
_SAMPLES_PER_CODEWORD = 64
_VECTORS_PER_BATCH = 1_024


@dataclass(frozen=True)
class EmbeddingSettings:
    """Two vectors match when their cosine similarity is at least ``threshold``.

    ``recall`` applies to pairs exactly at the threshold; it is higher for more similar pairs. The
    index targets ``cell_size`` vectors per cell with up to ``max_codewords`` in each codebook,
    fitted on 64 sampled vectors per codeword. A task holds at most about ``tile_size`` vectors.
    """

    threshold: float = 0.93
    recall: float = 0.995
    cell_size: int = 32
    max_codewords: int = 1_024
    tile_size: int = 32_768

    def __post_init__(self):
        if not (-1 <= self.threshold <= 1 and 0 < self.recall <= 1):
            raise ValueError("The threshold must be a cosine, and the recall a share.")


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def cluster_embeddings(
    df: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Return each row's ``vec_id``, match count (``n_links``) and connected ``component_id``.

    Vectors are compared only if they have the same dimension and, with ``label_col``, the same
    label. A null label matches nothing, nor does a vector that is null, empty, zero, or has a null
    or non-finite element. Duplicate rows match each other. ``component_id`` is the lowest id in the
    component, and is null only if all its ids are null. Other columns are ignored, and an empty
    table returns no rows.
    """
    label = F.col(label_col) if label_col else F.lit(0)
    vector = F.col(vector_col)
    # Use two hashes, because 64 bits are too few to avoid collisions among billions of vectors.
    content_hash = F.concat_ws(
        ":", *(F.xxhash64(F.lit(seed), label, vector) for seed in (0, 1))
    )
    vectors = df.select(
        F.col(id_col).alias("vec_id"),
        F.when(label.isNotNull() & _is_valid_vector(vector), content_hash).alias(
            "content"
        ),
        F.concat_ws(":", F.size(vector), label.cast("string")).alias("space"),
        vector.alias("vector"),
    )
    with scratch_scope(df.sparkSession) as materialize_result:
        by_content = vectors.dropna(subset="content").groupBy("content", "space")
        deduplicated = by_content.agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("lowest"),
        )
        nodes = materialize(
            deduplicated.withColumn("id", F.monotonically_increasing_id())
        )
        components = materialize_result(
            _find_components(nodes.drop("vector"), materialize(_links(nodes, settings)))
        )
    return skew_join(
        vectors.select("vec_id", "content"), components, "content", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _links(nodes: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return partial match counts of the distinct vectors, each with a connected ``root``."""
    size_aggs = F.count("*").alias("n"), F.max(F.size("vector")).alias("dimension")
    space_stats = materialize(nodes.groupBy("space").agg(*size_aggs))
    max_count, dimension = space_stats.agg(F.max("n"), F.max("dimension")).first()
    if not max_count:
        return nodes.sparkSession.createDataFrame([], _EDGES_SCHEMA)

    n_codewords = min(
        math.ceil(math.sqrt(max_count / settings.cell_size)), settings.max_codewords
    )
    sample_df = frames.bounded_sample(
        nodes.select("vector"), _SAMPLES_PER_CODEWORD * n_codewords
    )
    sample = pad_and_normalize(
        sample_df.toArrow()["vector"].combine_chunks(), max(dimension, 2)
    )
    index = MultiIndex.fit(sample, n_codewords)
    n_probes = index.probes_for_recall(sample, settings.threshold, settings.recall)

    probe = partial(index.probe_lists, count=n_probes)
    cells = apply_in_slices(
        probe, F.col("vector"), "array<int>", _VECTORS_PER_BATCH * dimension
    )
    target_shards = F.least(
        F.ceil(F.col("n") * n_probes / settings.tile_size), F.lit(index.n_cells)
    )
    n_shards = F.when(F.col("n") > settings.tile_size, target_shards).otherwise(1)
    sharded = skew_join(
        nodes, space_stats.select("space", n_shards.alias("n_shards")), "space"
    )
    probed = materialize(sharded.drop("content", "lowest").withColumn("cells", cells))

    shards = F.expr(f"transform(cells, cell -> cell * n_shards div {index.n_cells})")
    return frames.compare_within_groups(
        probed.withColumn("shard", F.explode(F.array_distinct(shards))),
        ["space", "shard"],
        "id",
        lambda tile: TileEdges(tile, settings.threshold).summary(index.n_cells),
        _EDGES_SCHEMA,
        settings.tile_size,
    )


def _find_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``content, n_links, component_id`` for distinct vectors with a duplicate or match."""
    degrees = edges.groupBy("id").agg(F.sum("n_links").alias("to_others"))
    n_links = F.coalesce("to_others", F.lit(0)) + F.col("copies") - 1
    counted = (
        nodes.join(degrees, "id", "left")
        .withColumn("n_links", n_links)
        .filter("n_links > 0")
    )
    matched = materialize(
        counted.select("content", "n_links", "lowest", F.col("id").alias("root"))
    )
    roots = find_component_roots(edges.selectExpr("id AS a", "root AS b"))
    members = materialize(remap_nodes(matched, "root", roots))
    component_ids = materialize(
        members.groupBy("root").agg(F.min("lowest").alias("component_id"))
    )
    return skew_join(members, component_ids, "root").select(
        "content", "n_links", "component_id"
    )
