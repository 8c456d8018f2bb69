"""Test recommendation uptake on a worked example and like probabilities against a reference fit."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest

from reelrank.plans.engagement import (
    LIKE_FEATURES,
    recommendation_uptake,
    train_like_probability,
)
from reelrank.plans.training import PROMOTION_HOLDOUT_START
from reelrank.sources.dataset import MODEL_SAVED_AT
from reelrank.sources.table import Table
from tests.support import read_vectors, collect_sorted_rows, valid_ratings, write_tables


def timestamp_at_hour(hour: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)


def test_rating_is_attributed_to_latest_impression_within_one_week(spark, tmp_path):
    rating_events = [
        (1, 4, 24),
        (1, 1, 191),
        (2, 5, 192),
        (2, 3, -1),
        (3, 5, 30),
        (5, 2, 30),
    ]
    data_dir = write_tables(
        tmp_path,
        user_factors=[(7, [1.0])],
        movie_factors=[(movie, [-movie]) for movie in range(1, 7)],
        movies=[(movie, "", "") for movie in (1, 2, 5, 6)],
        rec_requests=[
            (1, timestamp_at_hour(0), "7", 5),
            (2, timestamp_at_hour(24), "7", 4),
            (2, timestamp_at_hour(24), "7", 4),
        ],
        live_ratings=[
            (7, movie, rating, None, timestamp_at_hour(hour))
            for movie, rating, hour in rating_events
        ],
    )
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    assert collect_sorted_rows(recommendation_uptake(spark, data_dir)) == [
        (first_day, 1, 1, 0, 0, None),
        (first_day, 2, 1, 0, 0, None),
        (first_day, 5, 1, 1, 0, 2.0),
        (second_day, 1, 1, 1, 1, 2.5),
        (second_day, 2, 1, 0, 0, None),
    ]


def build_expected_examples(data_dir: str):
    ratings = valid_ratings(data_dir).dropna(subset="ts")
    user_factors = read_vectors(data_dir, "user_factors")
    movie_factors = read_vectors(data_dir, "movie_factors")
    timestamps = ratings.ts.to_numpy()
    rating_values = ratings.rating.to_numpy()
    for side in ("user", "movie"):
        ids = ratings[f"{side}_id"].to_numpy()
        history_masks = (ids[:, None] == ids) & (timestamps[:, None] > timestamps)
        ratings[f"{side}_mean"] = [
            rating_values[mask].mean() if mask.any() else 3.0 for mask in history_masks
        ]
    ratings["score"] = [
        (
            user_factors[user] @ movie_factors[movie]
            if user in user_factors and movie in movie_factors
            else np.nan
        )
        for user, movie in zip(ratings.user_id, ratings.movie_id)
    ]
    return ratings[ratings.ts >= MODEL_SAVED_AT].dropna()


def test_like_probabilities_match_reference_logistic_regression(
    spark, odd_dir, tmp_path, both_plans
):
    examples = build_expected_examples(odd_dir)
    design_matrix = np.column_stack([np.ones(len(examples)), examples[LIKE_FEATURES]])
    is_holdout = (examples.ts >= PROMOTION_HOLDOUT_START).to_numpy()
    x = design_matrix[~is_holdout]
    labels = (examples.rating >= 4).to_numpy()[~is_holdout]
    weights = np.zeros(4)
    penalty = np.diag([0, 0.02, 0.02, 0.02])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - labels) + penalty @ weights
        hessian = x.T * p * (1 - p) @ x + penalty
        weights -= np.linalg.solve(hessian, gradient)
    expected = examples.assign(probability=1 / (1 + np.exp(-design_matrix @ weights)))[
        is_holdout
    ]

    actual = train_like_probability(spark, odd_dir, tmp_path)
    expected_rows = sorted(expected[actual.columns].itertuples(index=False, name=None))
    assert collect_sorted_rows(actual) == [
        pytest.approx(row, abs=1e-5) for row in expected_rows
    ]
    saved_weights = Table(spark, tmp_path / "like_weights").read().first()
    assert list(saved_weights) == pytest.approx(weights, abs=1e-3)


def test_like_probabilities_are_empty_without_both_classes(spark, odd_dir):
    actual = train_like_probability(spark, odd_dir, holdout_start=MODEL_SAVED_AT + 1)
    assert actual.columns[-1] == "probability" and actual.count() == 0
