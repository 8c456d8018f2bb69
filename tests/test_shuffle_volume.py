"""Tests for the shuffle volume of training jobs when there are too many users to broadcast."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.jobs import discover_jobs
from reelrank.kernels.histories import partition_observations
from reelrank.kernels.normal_equations import sums_width
from reelrank.operators.als import AlsSettings, train_als
from reelrank.plans import training
from reelrank.sources.dataset import Dataset
from tests.odd_data import make_edge_case_tables
from tests.support import session_settings, shuffled, write_tables

USERS, MOVIES = range(400), range(100)
FAST_ALS_SETTINGS = AlsSettings(rank=2, iterations=1)


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write a dataset where each user rates all but one movie, with 10% of ratings in the holdout period."""
    holdout_start = training.PROMOTION_HOLDOUT_START
    pairs = [
        (user_id, movie_id)
        for user_id in USERS
        for movie_id in MOVIES
        if movie_id != user_id % 100
    ]
    return write_tables(
        tmp_path_factory.mktemp("dense"),
        ratings=[
            (
                user_id,
                movie_id,
                1.0 + user_id * movie_id % 5,
                holdout_start - movie_id % 10,
            )
            for user_id, movie_id in pairs
        ],
        movies=[(movie_id, f"Movie {movie_id}", "Drama") for movie_id in MOVIES],
        user_factors=[(user_id, [1.0, user_id / 400]) for user_id in USERS],
        movie_factors=[(movie_id, [3.0, movie_id / 100]) for movie_id in MOVIES],
        target_users=[(1,), (2,)],
        rec_requests=make_edge_case_tables()["rec_requests"],
    )


@pytest.fixture
def passes(spark, dense_dir, tmp_path):
    """Provide a function that runs a job and returns the number of shuffled rows per input rating."""

    def measure_shuffle_ratio(job, **options):
        conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
        with session_settings(spark, conf), shuffled(spark, tmp_path) as metrics:
            assert job(spark, dense_dir, **options).collect()
        return metrics["rows"] / Dataset(spark, dense_dir).ratings.count()

    return measure_shuffle_ratio


def test_newly_trained_model_is_evaluated_in_one_shuffle(passes, tmp_path):
    def train_and_summarize(spark, data_dir):
        ratings_df = Dataset(spark, data_dir).ratings
        return training.load_or_train(
            ratings_df, f"{tmp_path}/model", settings=FAST_ALS_SETTINGS
        ).summary()

    assert passes(train_and_summarize) < 1.3


def test_learning_curve_shuffles_holdout_set_once_per_sample(passes):
    assert passes(discover_jobs()["sample_fraction_learning_curve"]) < 1.3


def test_batch_job_shuffles_once_to_evaluate_and_once_to_find_seen_movies(passes):
    assert passes(discover_jobs()["batch_train_and_recommend"]) < 2.5


def test_model_swap_shuffles_seen_movie_lists_instead_of_individual_ratings(passes):
    assert (
        passes(
            discover_jobs()["stream_retrain_and_swap_model"], settings=FAST_ALS_SETTINGS
        )
        < 0.5
    )


def test_model_promotion_shuffles_each_rating_once_per_scoring_model(passes):
    assert passes(discover_jobs()["retrain_and_promote"]) < 1.5


def test_implicit_interactions_need_no_extra_shuffle(passes):
    assert passes(training.train_implicit_factors) < 0.5


def test_small_als_fit_shuffles_per_movie_sums_once_per_iteration(spark, tmp_path):
    ratings_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id % 997 AS user_id", "id % 500 AS movie_id", "1D + id % 7 / 2 AS rating"
    )
    with shuffled(spark, tmp_path) as metrics:
        train_als(ratings_df, AlsSettings(iterations=3))
    assert metrics["bytes"] < 1.5 * 3 * 500 * sums_width(10) * 8


def test_partitioning_encodes_half_star_ratings_in_two_bytes():
    ids = np.arange(1_000)
    columns = {
        "user_id": ids,
        "movie_id": ids,
        "weight": np.ones(1_000),
        "target": ids % 10 / 2,
    }
    (partitioned_batch,) = partition_observations(
        [pa.record_batch(columns)], 4, 1_000, np.add
    )
    assert partitioned_batch.nbytes < 21 * len(ids)
