"""Tests for top-k and nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank import limits
from reelrank.kernels.arrays import to_lists
from reelrank.kernels.cells import find_cells_within_radius, fit_tree
from reelrank.kernels.top_scores import TopKSpec, search_top_k, build_corpus_groups
from reelrank.operators import neighbours
from reelrank.operators.neighbours import nearest_neighbours
from reelrank.operators.search import best_matches
from reelrank.plans.similarity import APPROX_SEARCH_RADIUS_FACTOR, approx_similar_users
from reelrank.sources import schemas
from tests.support import read_vectors, collect_sorted_rows, session_settings

VECTOR_ELEMENTS = st.sampled_from(
    [0.0, 1.0, -1.0, 0.5, 1 + 2**-23, 2.0**-60, 2.0**60, 3.25]
)
VECTORS = st.lists(
    st.lists(VECTOR_ELEMENTS, min_size=3, max_size=3), min_size=1, max_size=40
)


def brute_force_top_k(queries, corpus, k, excluded_pairs=(), margin=0.0):
    """Return (query_id, rank, match_id, score) rows, using each vector's index as its id."""
    rows = []
    for query_id, x in enumerate(queries):
        candidates = [
            (-np.cumsum(np.multiply(x, y))[-1], match_id)
            for match_id, y in enumerate(corpus)
        ]
        ranked = sorted(
            candidate
            for candidate in candidates
            if (query_id, candidate[1]) not in excluded_pairs
        )
        for rank, (neg_score, match_id) in enumerate(ranked, 1):
            if rank <= k or margin and -neg_score >= -ranked[k - 1][0] - margin:
                rows.append((query_id, rank, match_id, -neg_score))
    return rows


def create_vectors_df(spark, vectors):
    matrix = np.asarray(vectors, np.float32)
    return spark.createDataFrame(
        pa.table({"id": range(len(matrix)), "features": to_lists(matrix)})
    )


def cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    return similarities


def generate_random_factors(count: int, rank: int, mean: float = 0.0) -> np.ndarray:
    return (
        np.random.default_rng(1)
        .normal(mean, 1, (count, rank))
        .astype("f")
        .astype(float)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    queries=VECTORS,
    corpus=VECTORS,
    k=st.integers(1, 6),
    barred=st.sets(st.tuples(st.integers(0, 5), st.integers(-1, 41))),
    margin=st.sampled_from([0.0, 0.5]),
)
def test_kernel_is_exact_for_ties_zeros_and_extreme_magnitudes(
    queries, corpus, k, barred, margin
):
    exclusion_lists = [
        [match_id for query_id, match_id in barred if query_id == i]
        for i in range(len(queries))
    ]
    exclusion_lists = pa.array(exclusion_lists, pa.list_(pa.int64()))
    query_batch = pa.record_batch(
        {"id": range(len(queries)), "features": queries, "barred": exclusion_lists}
    )
    corpus_table = pa.table(
        {"shelf": [""] * len(corpus), "id": range(len(corpus)), "features": corpus}
    )
    (matches,) = search_top_k(
        query_batch, build_corpus_groups(corpus_table, TopKSpec(k, margin=margin))
    )
    rows = [tuple(row.values())[1:] for row in matches.to_pylist()]
    assert rows == brute_force_top_k(queries, corpus, k, barred, margin)


@pytest.mark.parametrize("margin", [0.0, 1.0])
def test_best_matches_agrees_with_brute_force(spark, both_plans, margin):
    rng = np.random.default_rng(2)
    queries = rng.integers(-2, 3, (60, 2))
    corpus = rng.integers(-2, 3, (70, 2))
    excluded_pairs = [(0, match_id) for match_id in range(70)] + [
        (1, match_id) for match_id in range(68)
    ]
    excluded_pairs += [(2, 5), (2, 5), (2, 999), (None, 1), (3, None)]
    excluded_df = spark.createDataFrame(excluded_pairs, "query_id long, match_id long")
    matches_df = best_matches(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, corpus),
        4,
        excluded_df,
        margin,
    )
    matches_df = matches_df.select("query_id", "rank", "match_id", "score")
    assert collect_sorted_rows(matches_df) == brute_force_top_k(
        queries, corpus, 4, excluded_pairs, margin
    )


def test_exclusions_apply_across_blocks_and_arrow_batches(spark, monkeypatch):
    monkeypatch.setattr("reelrank.operators.search._PAIRS_PER_BLOCK", 2_000)
    rng = np.random.default_rng(5)
    queries = rng.integers(-2, 3, (40, 2))
    corpus = rng.integers(-2, 3, (300, 2))
    excluded_pairs = (
        [(0, i % 298) for i in range(2_000)] + [(None, 1)] * 300 + [(3, None)]
    )
    excluded_pairs += map(tuple, rng.integers((10, 0), (60, 320), (3_000, 2)).tolist())
    excluded_df = spark.createDataFrame(
        excluded_pairs, "query_id long, match_id long"
    ).coalesce(2)
    duplicated_queries_df = (
        create_vectors_df(spark, queries)
        .union(create_vectors_df(spark, queries))
        .coalesce(2)
    )
    small_batch_conf = {
        limits.RATINGS_IN_MEMORY.key: 100,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, small_batch_conf):
        matches_df = best_matches(
            duplicated_queries_df, create_vectors_df(spark, corpus), 4, excluded_df
        )
        rows = collect_sorted_rows(
            matches_df.select("query_id", "rank", "match_id", "score")
        )
    assert rows == sorted(
        2 * brute_force_top_k(queries, corpus, 4, set(excluded_pairs), 0.0)
    )


def test_empty_queries_or_corpus_return_no_matches(spark, both_plans):
    vectors_df = create_vectors_df(spark, generate_random_factors(30, 2))
    empty_df = spark.createDataFrame([], schemas.VECTORS)
    for search_fn in (best_matches, nearest_neighbours):
        assert (
            search_fn(vectors_df, empty_df, 3).count()
            == search_fn(empty_df, vectors_df, 3).count()
            == 0
        )


def test_probed_cells_cover_all_points_within_radius():
    vectors = generate_random_factors(1_000, 4)
    tree = fit_tree(vectors[:512], depth=5)
    _, assigned_cells = find_cells_within_radius(tree, vectors, np.zeros(len(vectors)))
    probes = set(
        zip(*find_cells_within_radius(tree, vectors, np.full(len(vectors), 0.3)))
    )
    query_indices, neighbour_indices = np.nonzero(
        cosine_similarities(vectors) > 1 - 0.3**2 / 2
    )
    assert set(zip(query_indices, assigned_cells[neighbour_indices])) <= probes
    assert len(probes) < 0.3 * 32 * len(vectors)


def test_cells_subdivided_on_executors_stay_balanced(spark, large_plans, monkeypatch):
    monkeypatch.setattr(neighbours, "LEVELS_PER_FIT", 2)
    vectors = generate_random_factors(1_024, 4)
    tree = neighbours.fit_index(create_vectors_df(spark, vectors))
    cell_sizes = np.bincount(
        find_cells_within_radius(tree, vectors, np.zeros(len(vectors)))[1]
    )
    assert len(cell_sizes) == 64 and 8 <= cell_sizes.min() <= cell_sizes.max() <= 24


def test_indexed_search_is_exact_with_many_duplicate_vectors(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(neighbours, "LEVELS_PER_FIT", 3)
    vectors = generate_random_factors(600, 3)
    vectors[100:300] = vectors[0]
    vectors[300:330] = vectors[1] * 2.0 ** np.arange(30)[:, None]
    vectors_df = create_vectors_df(spark, [*vectors, [0, 0, 0]])
    top_k_ids = np.argsort(
        -cosine_similarities(vectors).round(9), axis=1, kind="stable"
    )[:, :5]
    expected = [
        (query_id, rank + 1, match_id)
        for (query_id, rank), match_id in np.ndenumerate(top_k_ids)
    ]
    matches_df = nearest_neighbours(vectors_df, vectors_df, 5)
    assert (
        collect_sorted_rows(matches_df.select("query_id", "rank", "match_id"))
        == expected
    )


def recall(matches_pdf, vectors, k):
    similarities = cosine_similarities(vectors)
    assert (
        len(set(zip(matches_pdf.iloc[:, 0], matches_pdf.iloc[:, 2])))
        == len(matches_pdf)
        == k * len(vectors)
    )
    exact_scores = similarities[matches_pdf.iloc[:, 0], matches_pdf.iloc[:, 2]]
    np.testing.assert_allclose(matches_pdf.iloc[:, 3], exact_scores, atol=1e-12)
    return np.mean(
        exact_scores
        >= np.partition(similarities, -k, axis=1)[matches_pdf.iloc[:, 0], -k] - 1e-9
    )


@pytest.mark.parametrize("offset", [0.0, 1.5])
def test_reduced_search_radius_keeps_high_recall(spark, offset):
    vectors = generate_random_factors(6_000, 10, offset)
    vectors_df = create_vectors_df(spark, vectors)
    with session_settings(spark, {limits.CELL_VECTORS.key: 100}):
        matches_pdf = nearest_neighbours(
            vectors_df, vectors_df, 10, APPROX_SEARCH_RADIUS_FACTOR
        ).toPandas()
    assert 0.85 < recall(matches_pdf, vectors, 10) < 1


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_approx_similar_users_on_sample_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    user_factors = {
        user_id: vector
        for user_id, vector in read_vectors(data_dir, "user_factors").items()
        if vector.any()
    }
    index_by_user_id = {user_id: index for index, user_id in enumerate(user_factors)}
    matches_pdf = approx_similar_users(spark, data_dir).toPandas()
    matches_pdf[["user_id", "neighbour_id"]] = matches_pdf[
        ["user_id", "neighbour_id"]
    ].map(index_by_user_id.get)
    assert 0.8 <= recall(matches_pdf, np.array(list(user_factors.values())), 10) < 1


def test_neighbouring_cells_prune_candidates_that_cannot_enter_top_k(
    spark, monkeypatch
):
    vectors = generate_random_factors(1_500, 6)
    original_merge = neighbours.search.merge_matches
    candidate_counts = []

    def count_and_merge(candidates_df, spec):
        candidate_counts.append(candidates_df.count())
        return original_merge(candidates_df, spec)

    monkeypatch.setattr(neighbours.search, "merge_matches", count_and_merge)
    with session_settings(spark, {limits.BROADCAST_VECTORS.key: 5}):
        vectors_df = create_vectors_df(spark, vectors)
        matches = collect_sorted_rows(
            nearest_neighbours(vectors_df, vectors_df, 10).select(
                "query_id", "rank", "match_id"
            )
        )
    assert [row[2] for row in matches] == np.argsort(-cosine_similarities(vectors))[
        :, :10
    ].ravel().tolist()
    assert candidate_counts[0] < 3 * len(matches)
