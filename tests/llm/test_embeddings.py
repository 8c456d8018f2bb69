"""Test embedding clustering against brute-force pairwise cosine similarity."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelrank.llm.definitions import load_sql_definition
from reelrank.llm.embeddings import EmbeddingSettings, cluster_embeddings
from reelrank.llm.jobs import near_duplicate_embeddings
from reelrank.llm.kernels.multi_index import MultiIndex, normalize_rows
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(unit_vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def actual_and_expected_link_counts(
    spark, unit_vectors: np.ndarray, settings: EmbeddingSettings
):
    vectors_df = spark.createDataFrame(
        [(n, vector.tolist(), 0) for n, vector in enumerate(unit_vectors)],
        VECTORS_SCHEMA,
    )
    actual = np.array(
        [
            row[1]
            for row in collect_sorted_rows(cluster_embeddings(vectors_df, settings))
        ]
    )
    return actual, (unit_vectors @ unit_vectors.T >= settings.threshold).sum(axis=1) - 1


def test_nearest_cells_are_ordered_by_distance():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    for n_cells in (1, 4, 36):
        assert np.array_equal(
            index.nearest_cells(vectors, n_cells), by_distance[:, :n_cells]
        )


@pytest.mark.parametrize("tile_size", [1_000, 50_000])
def test_high_recall_near_threshold_without_false_positives(spark, tile_size):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(1_500, 48)))
    above = rotate_vectors(vectors[:1_000], 0.931, rng)
    below = rotate_vectors(vectors[1_000:], 0.929, rng)
    vectors = np.vstack([vectors, above, below])
    actual, expected = actual_and_expected_link_counts(
        spark, vectors, EmbeddingSettings(cell_size=8, tile_size=tile_size)
    )
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0


def test_tiling_skewed_cell_preserves_all_links(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.normal(size=(300, 16)))
    dense_cluster = rotate_vectors(vectors[[0] * 400], 0.9999, rng)
    vectors = np.vstack([vectors, dense_cluster, dense_cluster[[0] * 100]])
    actual, expected = actual_and_expected_link_counts(
        spark, vectors, EmbeddingSettings(tile_size=150)
    )
    assert np.array_equal(actual, expected)


def test_handles_edge_case_rows(spark, both_plans):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [(200, [1.0, 0.0], None), (201, [1.0, 0.0], None), (202, [1.0, 0.0], 1)]
    rows += [(203, [1.0, 0.0, 0.0], 0), (204, [1.0], 0)]
    connected_rows = [
        (None, [1e300, 0.0], 0),
        (7, [1e-300, 3e-301], 0),
        *[(5, [1.0, 0.7], 0)] * 2,
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows + connected_rows, VECTORS_SCHEMA)
    )
    expected = [
        (None, 1, 5),
        (5, 2, 5),
        (5, 2, 5),
        (7, 3, 5),
        *((n, 0, n) for n, *_ in rows),
    ]
    assert (
        collect_sorted_rows(cluster_embeddings(vectors_df, label_col="label"))
        == expected
    )


def test_handles_empty_table(spark):
    assert cluster_embeddings(spark.createDataFrame([], VECTORS_SCHEMA)).count() == 0


def test_job_matches_sql_definition(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = normalize_rows(rng.normal(size=(150, 64)))
    vectors = rotate_vectors(vectors[rng.integers(150, size=600)], 0.985, rng).astype(
        np.float32
    )
    labels = rng.integers(2, size=600, dtype=np.int32)
    table = pa.table(
        {"vec_id": rng.permutation(600), "embedding": list(vectors), "label": labels}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    with duckdb.connect() as conn:
        conn.register("embeddings", table)
        expected = conn.sql(
            load_sql_definition("near_duplicate_embeddings")
        ).to_arrow_table()
    assert_same_rows(
        near_duplicate_embeddings(spark, str(tmp_path)).toArrow(), expected
    )
