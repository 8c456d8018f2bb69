"""Near-duplicate detection using SimHash and exact radius search with vantage-point trees.

Fingerprints are deduplicated first, so any number of identical documents is a single point. The top
of the tree is fitted to a sample and partitions the points into shards that overlap at their
boundaries; each task builds the subtree for its shard. The sample affects only load balancing,
never the result.
(Charikar, "Similarity estimation techniques from rounding algorithms", 2002; Yianilos, "Data
structures and algorithms for nearest neighbor search in general metric spaces", 1993.)
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm import frames
from reelrank.llm.columns import as_bytes, apply_in_slices
from reelrank.llm.frames import DOCUMENT_KEY
from reelrank.llm.kernels import vantage
from reelrank.operators.components import remap_nodes, find_component_roots
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize, scratch_scope

_SAMPLES_PER_SHARD = 64


@dataclass(frozen=True)
class SimHashSettings:
    """Similarity and partitioning settings for near-duplicate search.

    ``shard_size`` is the target number of fingerprints per shard, though the ``max_sample`` cap may
    force larger shards. Shards larger than ``tile_size`` are split across several tasks.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    shard_size: int = 16_384
    max_sample: int = 1 << 20
    tile_size: int = 1 << 22


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle is
    treated as one shingle. Tied bits are set to 0. Null texts and texts without words hash to 0.
    """
    kernel = partial(
        vantage.fingerprints, shingle_words=settings.shingle_words, seed=settings.seed
    )
    return apply_in_slices(kernel, as_bytes(text), "bigint")


def find_similar_fingerprints(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``fingerprint`` pairs ``a < b`` within ``max_distance``, with their Hamming ``distance``."""
    pairs = _search_shards(df, settings, vantage.all_links).distinct()
    return pairs.withColumn("distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b"))))


def cluster_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, fingerprint, component_id`` for every row.

    ``component_id`` is the lowest id in the connected component. Null and empty texts share
    fingerprint 0 and so form one cluster. Duplicate rows are preserved. Rows with a null id are
    clustered as usual, but ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input gives empty output.
    """
    members = _assign_components(docs, settings, id_col, text_col)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    clustered = skew_join(members, materialize(component_ids), "root")
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster, preserving all columns."""
    members = _assign_components(docs, settings, id_col, text_col)
    canonical_keys = members.groupBy("root").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("key")
    )
    keyed_rows = frames.nest_rows_with_key(docs, id_col, text_col)
    canonical_rows = keyed_rows.join(
        canonical_keys.select("key.*"), DOCUMENT_KEY, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(F.lit(0))
    )
    return (
        canonical_rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def _assign_components(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's key, id, fingerprint and connected component ``root``."""
    columns = {"doc_id": F.col(id_col), "fingerprint": fingerprint(text_col, settings)}
    with scratch_scope(docs.sparkSession) as keep:
        doc_fingerprints = materialize(
            frames.select_with_document_key(docs, id_col, text_col, **columns)
        )
        roots = find_component_roots(
            _search_shards(doc_fingerprints, settings, vantage.spanning_links)
        )
        return keep(
            remap_nodes(
                doc_fingerprints.withColumn("root", F.col("fingerprint")), "root", roots
            )
        )


def _search_shards(
    df: DataFrame, settings: SimHashSettings, search_kernel: Callable
) -> DataFrame:
    fingerprints = materialize(df.select("fingerprint").dropna().distinct())
    target_sample_size = math.ceil(
        _SAMPLES_PER_SHARD * fingerprints.count() / settings.shard_size
    )
    sample = frames.bounded_sample(
        fingerprints, min(target_sample_size, settings.max_sample)
    ).toArrow()
    tree = vantage.ShardTree.fit(
        np.asarray(sample["fingerprint"]), settings.max_distance, _SAMPLES_PER_SHARD
    )
    shards = materialize(
        frames.flat_map_batches(
            fingerprints, tree.assign, "shard bigint, fingerprint bigint"
        )
    )
    find_pairs = partial(search_kernel, radius=settings.max_distance)
    return frames.compare_within_groups(
        shards,
        ["shard"],
        "fingerprint",
        find_pairs,
        "a bigint, b bigint",
        settings.tile_size,
    )
