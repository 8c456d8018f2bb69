"""Tests for the normal-equation sums used in a least-squares step."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelrank.kernels.arrays import to_lists, to_matrix
from reelrank.kernels.histories import (
    partition_observations,
    pack_histories,
    unpack_histories,
)
from reelrank.kernels.normal_equations import sum_observations
from reelrank.kernels.sweep import Objective, AlsSweep


def test_sums_are_correct_without_materializing_a_vector_per_observation():
    rng = np.random.default_rng(3)
    num_observations = 200_000
    rank = 10
    group_ids = rng.integers(1, 2_000, num_observations)
    vector_indices = rng.integers(0, 500, num_observations)
    vectors = rng.random((500, rank))
    weights = rng.random(num_observations)
    targets = rng.random(num_observations)
    tracemalloc.start()
    try:
        sums = sum_observations(
            group_ids, 2_000, vectors, vector_indices, weights, targets
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < num_observations * vectors[0].nbytes / 2
    for group_id in (0, 1, 1_999):
        mask = group_ids == group_id
        y = vectors[vector_indices[mask]]
        gram_upper = ((y.T * weights[mask]) @ y)[np.triu_indices(rank)]
        np.testing.assert_allclose(
            sums[group_id], [weights[mask].sum(), *targets[mask] @ y, *gram_upper]
        )


def test_als_iteration_is_correct_without_sorting_ratings_again(monkeypatch):
    rng, num_ratings = np.random.default_rng(4), 9_000
    user_ids, movie_ids = rng.integers(0, 256, (2, num_ratings))
    ratings = rng.integers(1, 11, num_ratings) / 2
    initial_factors = rng.random((256, 3))
    columns = {
        "user_id": user_ids,
        "movie_id": movie_ids,
        "weight": np.ones(num_ratings),
        "target": ratings,
    }
    packed_histories = pack_histories(
        partition_observations([pa.record_batch(columns)], 1, num_ratings, np.add),
        num_ratings,
        np.add,
    )
    sweep = AlsSweep(
        pa.table({"id": range(256), "features": to_lists(initial_factors)}),
        Objective(3, 0.1),
    )
    with monkeypatch.context() as patch:
        patch.delattr(np, "argsort")
        partial_sums = sweep.movie_shares(
            unpack_histories([pa.record_batch({"histories": [packed_histories]})]), 1
        )

    def solve_ridge(group_ids, y):
        masks = [group_ids == group_id for group_id in range(256)]
        regularized_grams = [
            y[mask].T @ y[mask] + 0.1 * mask.sum() * np.eye(3) for mask in masks
        ]
        return np.array(
            [
                np.linalg.solve(gram, ratings[mask] @ y[mask])
                for gram, mask in zip(regularized_grams, masks)
            ]
        )

    movie_factors = to_matrix(sweep.solve_movies([partial_sums], 0, 1)["features"])
    np.testing.assert_allclose(
        movie_factors,
        solve_ridge(
            movie_ids, solve_ridge(user_ids, initial_factors[movie_ids])[user_ids]
        ),
    )
