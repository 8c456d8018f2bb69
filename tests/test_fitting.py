"""Test model fitting against NumPy reference implementations and optimality conditions."""

import logging
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from reelrank import limits
from reelrank.operators.als import AlsSettings, continue_als, train_als
from reelrank.operators.biases import fit_biases
from reelrank.operators.genre_vectors import predict_vectors_from_genres
from reelrank.operators.segments import segment
from reelrank.plans import cold_start, training
from reelrank.plans.similarity import taste_segments
from reelrank.sources import schemas
from reelrank.sources.dataset import Dataset
from reelrank.sources.model_store import load_model
from reelrank.sources.scratch import scratch_path, scratch_scope
from reelrank.sources.table import Table
from tests.direct import (
    assert_same_vectors,
    entries_by_id,
    fit_reference_vectors,
    vectors_by_id,
)
from tests.support import (
    LARGE_INPUT_SETTINGS,
    read_vectors,
    run_sql,
    session_settings,
    shuffled,
    valid_ratings,
)

PLAN_CONFIGS = {"broadcast": {}, "joins": {limits.SUMS_IN_MEMORY.key: 5}}


def training_rmse(ratings, user_factors, movie_factors):
    scores = [
        user_factors[user] @ movie_factors[movie]
        for user, movie in zip(ratings.user_id, ratings.movie_id)
    ]
    return np.sqrt(np.mean((ratings.rating - scores) ** 2))


def sides(factors_df, index_by_id=vectors_by_id):
    rows = factors_df.toPandas()
    return index_by_id(rows[rows.side == "user"]), index_by_id(
        rows[rows.side == "movie"]
    )


@pytest.mark.parametrize("plan", PLAN_CONFIGS)
def test_als_reaches_low_rmse_and_solves_users_last(spark, odd_dir, plan):
    ratings = valid_ratings(odd_dir)
    with session_settings(spark, PLAN_CONFIGS[plan]):
        model = train_als(Dataset(spark, odd_dir).ratings, AlsSettings(iterations=3))
    user_factors, movie_factors = sides(model.vectors())
    for factors_df, id_col in ((model.users, "user_id"), (model.movies, "movie_id")):
        counts = {row.id: row.n_ratings for row in factors_df.collect()}
        assert counts == ratings[id_col].value_counts().to_dict()
    assert_same_vectors(
        user_factors, fit_reference_vectors(ratings, "user_id", movie_factors), 1e-4
    )
    assert (
        training_rmse(ratings, user_factors, movie_factors) < 0.5 * ratings.rating.std()
    )


@pytest.mark.parametrize("implicit", [False, True])
def test_model_is_independent_of_plan_and_partitioning(spark, odd_dir, implicit):
    ratings = Dataset(spark, odd_dir).ratings
    settings = AlsSettings(3, 3, implicit=implicit)
    small_plan_factors = sides(train_als(ratings.coalesce(1), settings).vectors())
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        large_plan_factors = sides(
            train_als(ratings.repartition(5), settings).vectors()
        )
    for actual, expected in zip(small_plan_factors, large_plan_factors):
        assert_same_vectors(actual, expected, 1e-5)


@pytest.mark.parametrize("plan", PLAN_CONFIGS)
def test_training_cleans_up_intermediate_tables_and_cached_rdds(spark, odd_dir, plan):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with session_settings(spark, PLAN_CONFIGS[plan]), scratch_scope(spark):
        train_als(Dataset(spark, odd_dir).ratings, AlsSettings(rank=2, iterations=2))
        assert len(list(Path(scratch_path(spark, "probe")).parent.iterdir())) == 2
    assert set(get_cached_rdds()) <= cached_before


@pytest.mark.parametrize("implicit", [False, True])
def test_small_blocks_preserve_duplicates_64_bit_ids_and_rating_precision(
    spark, implicit
):
    ratings = spark.range(0, 3_000, 1, 3).selectExpr(
        "IF(id % 3 = 0, 0, id % 41 - 20) * 400000000000000000 AS user_id",
        "xxhash64(id % 23) AS movie_id",
        "0.5 + id % 1013 / 226D AS rating",
    )
    small_block_config = {
        limits.RATINGS_IN_MEMORY.key: 30,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    results = []
    for config in (small_block_config, PLAN_CONFIGS["joins"]):
        with session_settings(spark, config):
            results.append(
                sides(
                    train_als(ratings, AlsSettings(2, 1, implicit=implicit)).vectors()
                )
            )
    for actual, expected in zip(*results):
        assert_same_vectors(actual, expected, 1e-6)


def test_training_shuffles_ratings_at_most_once_and_removes_shuffle_files(
    spark, tmp_path
):
    def list_shuffle_files():
        disk_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    ratings = spark.range(50_000).selectExpr(
        "id % 997 user_id", "id % 53 movie_id", "3D rating"
    )
    files_before = list_shuffle_files()
    with shuffled(spark, tmp_path) as shuffle_metrics:
        train_als(ratings, AlsSettings(rank=2, iterations=2))
        assert list_shuffle_files() <= files_before
    assert 0 < shuffle_metrics["rows"] < 50_000


def test_production_factors_on_sample_data(spark, small_dir, caplog):
    ratings = valid_ratings(small_dir)
    with caplog.at_level(logging.INFO, "reelrank"):
        user_factors, movie_factors = sides(
            training.train_als_factors(spark, small_dir)
        )
    assert (
        f"{Dataset(spark, small_dir).ratings.count() - len(ratings)} invalid"
        in caplog.text
    )
    assert_same_vectors(
        user_factors, fit_reference_vectors(ratings, "user_id", movie_factors), 1e-4
    )
    assert (
        training_rmse(ratings, user_factors, movie_factors)
        < 0.75 * ratings.rating.std()
    )


def test_training_without_valid_ratings_returns_empty_model(spark):
    invalid_df = spark.createDataFrame(
        [(1, None, 3.0, 0), (1, 1, 9.0, 0)], schemas.RATINGS
    )
    assert train_als(invalid_df, AlsSettings(iterations=1)).vectors().count() == 0


def test_invalid_als_settings_are_rejected():
    with pytest.raises(ValueError):
        AlsSettings(reg=0.0)


def build_interaction_matrix(data_dir, user_factors, movie_factors):
    query = """SELECT DISTINCT user_id, movie_id FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""
    pairs = run_sql(data_dir, query).to_pandas()
    matrix = pd.crosstab(pairs.user_id, pairs.movie_id)
    assert (set(matrix.index), set(matrix.columns)) == (
        set(user_factors),
        set(movie_factors),
    )
    x = np.array([*map(user_factors.get, matrix.index)])
    y = np.array([*map(movie_factors.get, matrix.columns)])
    return matrix.to_numpy(), x, y


@pytest.mark.parametrize("plan", PLAN_CONFIGS)
def test_implicit_user_factors_minimize_loss_over_all_pairs(spark, odd_dir, plan):
    with session_settings(spark, PLAN_CONFIGS[plan]):
        model = train_als(
            Dataset(spark, odd_dir).ratings, AlsSettings(iterations=2, implicit=True)
        )
    interactions, x, y = build_interaction_matrix(odd_dir, *sides(model.vectors()))
    gradient = (
        (1 + 10 * interactions) * (x @ y.T - interactions)
    ) @ y + 0.01 * interactions.sum(1)[:, None] * x
    np.testing.assert_allclose(gradient, 0, atol=1e-3)


def test_implicit_factors_outperform_popularity_baseline(spark, small_dir):
    factors_df = training.train_implicit_factors(spark, small_dir)
    interactions, x, y = build_interaction_matrix(small_dir, *sides(factors_df))
    n_raters = interactions.sum(axis=0)
    n_users = len(interactions)
    popularity_loss = (
        11 * n_raters * (n_users - n_raters) / (n_users + 10 * n_raters)
    ).sum()
    assert (
        (1 + 10 * interactions) * (x @ y.T - interactions) ** 2
    ).sum() <= 0.87 * popularity_loss


def run_reference_als(data_dir, iterations):
    ratings = valid_ratings(data_dir)
    saved_factors = read_vectors(data_dir, "movie_factors")
    movie_factors = {
        movie: saved_factors.get(movie, np.zeros(10)) for movie in ratings.movie_id
    }
    rmse_history = []
    for _ in range(iterations):
        user_factors = fit_reference_vectors(ratings, "user_id", movie_factors)
        movie_factors = fit_reference_vectors(ratings, "movie_id", user_factors)
        rmse_history.append(training_rmse(ratings, user_factors, movie_factors))
    return user_factors, movie_factors, rmse_history


def get_logged_rmse(caplog):
    return [float(rmse) for rmse in re.findall(r"training RMSE (\S+)", caplog.text)]


def test_warm_start_matches_reference_and_saves_model(spark, odd_dir, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "reelrank"):
        user_factors, movie_factors = sides(
            training.als_warm_start(spark, odd_dir, tmp_path), entries_by_id
        )
    expected_users, expected_movies, expected_rmse = run_reference_als(odd_dir, 10)
    assert_same_vectors(user_factors, expected_users, 1e-8)
    assert_same_vectors(movie_factors, expected_movies, 1e-8)
    assert get_logged_rmse(caplog) == pytest.approx(expected_rmse, abs=1e-6)
    assert_same_vectors(
        sides(load_model(spark, f"{tmp_path}/model").vectors())[0], user_factors, 1e-6
    )


def test_interrupted_warm_start_resumes_from_checkpoint(
    spark, odd_dir, tmp_path, both_plans, monkeypatch, caplog
):
    dataset = Dataset(spark, odd_dir)
    als_args = (
        dataset.ratings,
        dataset.movie_factors,
        str(tmp_path),
        AlsSettings(iterations=2),
    )
    original_append = Table.append

    def fail_after_first_append(progress_table, df):
        if progress_table.exists():
            raise InterruptedError
        return original_append(progress_table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_after_first_append)
        continue_als(*als_args)
    caplog.clear()
    with caplog.at_level(logging.INFO, "reelrank"):
        model = continue_als(*als_args)
    user_factors, movie_factors = sides(model.vectors())
    expected_users, expected_movies, expected_rmse = run_reference_als(odd_dir, 2)
    assert get_logged_rmse(caplog) == pytest.approx(expected_rmse[1:], abs=1e-6)
    assert model.metadata["trainRmse"] == pytest.approx(expected_rmse)
    assert_same_vectors(user_factors, expected_users, 1e-8)
    assert_same_vectors(movie_factors, expected_movies, 1e-8)


def test_warm_start_ignores_checkpoint_from_different_ratings(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    shared_args = dataset.movie_factors, str(tmp_path), AlsSettings(iterations=1)
    continue_als(dataset.ratings.where("user_id != 4"), *shared_args)
    movie_factors = sides(continue_als(dataset.ratings, *shared_args).vectors())[1]
    assert_same_vectors(movie_factors, run_reference_als(odd_dir, 1)[1], 1e-8)


def test_fold_in_fits_only_cold_ids_and_preserves_existing_factors(
    spark, odd_dir, tmp_path, both_plans
):
    ratings = valid_ratings(odd_dir)
    existing = read_vectors(odd_dir, "user_factors"), read_vectors(
        odd_dir, "movie_factors"
    )
    added = sides(cold_start.fold_in_cold_ids(spark, odd_dir, tmp_path), entries_by_id)
    saved = sides(load_model(spark, f"{tmp_path}/model").vectors())
    for side, id_col in enumerate(["user_id", "movie_id"]):
        cold_ratings = ratings[~ratings[id_col].isin(list(existing[side]))]
        assert_same_vectors(
            added[side],
            fit_reference_vectors(cold_ratings, id_col, existing[1 - side]),
            1e-10,
        )
        assert_same_vectors(saved[side], existing[side] | added[side], 1e-6)
        assert all(
            (saved[side][vector_id] == vector).all()
            for vector_id, vector in existing[side].items()
        )


def assert_biases(biases_df, data_dir, iterations):
    ratings = valid_ratings(data_dir)
    residuals = ratings.rating - ratings.rating.mean()
    biases = {"user": pd.Series(0.0, ratings.user_id.unique())}
    for side, other_side in [("movie", "user"), ("user", "movie")] * iterations:
        groups = (
            residuals - ratings[f"{other_side}_id"].map(biases[other_side])
        ).groupby(ratings[f"{side}_id"])
        biases[side] = groups.sum() / (groups.size() + 5)
    actual = biases_df.toPandas().set_index(["side", "id"]).sort_index()
    np.testing.assert_allclose(actual.global_mean, ratings.rating.mean())
    for side, expected in biases.items():
        assert (
            actual.n_ratings[side].to_dict()
            == ratings[f"{side}_id"].value_counts().to_dict()
        )
        np.testing.assert_allclose(actual.bias[side], expected, atol=1e-12)


def test_biases_match_reference(spark, odd_dir):
    assert_biases(training.bias_baseline(spark, odd_dir), odd_dir, 10)


def test_biases_match_reference_for_large_catalog(spark, odd_dir, large_plans):
    assert_biases(fit_biases(Dataset(spark, odd_dir).ratings, iterations=2), odd_dir, 2)


def test_genre_vectors_match_reference_ridge_regression(spark, odd_dir, both_plans):
    movie_factors = read_vectors(odd_dir, "movie_factors")
    movies = (
        run_sql(odd_dir, "SELECT DISTINCT * FROM movies")
        .to_pandas()
        .set_index("movie_id")
    )
    design_matrix = movies.genres.fillna("").str.get_dummies("|").assign(**{"": 1})
    x_train = design_matrix[design_matrix.index.isin(list(movie_factors))]
    penalty = 0.01 * np.diag(design_matrix.columns != "")
    targets = np.array([movie_factors[movie] for movie in x_train.index])
    weights = np.linalg.solve(x_train.T @ x_train + penalty, x_train.T @ targets)
    expected = {
        movie: row @ weights
        for movie, row in design_matrix.drop(x_train.index).iterrows()
    }
    actual = cold_start.cold_movie_vectors_from_genres(spark, odd_dir).toPandas()
    assert_same_vectors(entries_by_id(actual, "movie_id"), expected, 1e-9)


def test_genre_vectors_are_empty_without_training_movies(spark, odd_dir):
    unmatched_factors = spark.createDataFrame([(777, [1.0] * 10)], schemas.VECTORS)
    assert (
        predict_vectors_from_genres(
            Dataset(spark, odd_dir).movies, unmatched_factors
        ).count()
        == 0
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "odd_dir"])
def test_segments_have_low_inertia_and_correct_centroid_distances(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    user_factors = read_vectors(data_dir, "user_factors")
    actual = taste_segments(spark, data_dir).toPandas()
    assert sorted(actual.user_id) == sorted(user_factors)
    assert set(actual.segment) == set(range(10))
    assert (
        actual.segment_size == actual.groupby("segment").user_id.transform("size")
    ).all()
    x = np.array([user_factors[user] for user in actual.user_id])
    assert len({*zip(map(tuple, x), actual.segment)}) == len({*map(tuple, x)})
    centroids = np.array(
        [x[actual.segment == segment_id].mean(axis=0) for segment_id in range(10)]
    )
    distances = np.linalg.norm(x[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[actual.index, actual.segment], atol=1e-9
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.6 * ((x - x.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("different", [1, 10, 11])
def test_segment_count_is_min_of_k_and_distinct_vectors(spark, different):
    rows = [(user, [float(min(user, different - 1)), 0.0]) for user in range(500)]
    actual = segment(spark.createDataFrame(rows, schemas.VECTORS)).toPandas()
    assert len(actual) == 500
    assert set(actual.segment) == set(range(min(different, 10)))


def test_extreme_outliers_do_not_cause_empty_segments(spark):
    rows = [(user, [float(user), 0.0]) for user in range(200)]
    rows += [(1_000 + power, [0.0, 1e4**power]) for power in range(2, 6)]
    actual = segment(spark.createDataFrame(rows, schemas.VECTORS)).toPandas()
    assert set(actual.segment) == set(range(10))


def test_segmentation_raises_on_non_convergence(spark):
    vectors = spark.createDataFrame(
        [(user, [float(user)]) for user in range(6)], schemas.VECTORS
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segment(vectors, k=2, settled=1.01)
