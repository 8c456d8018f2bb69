"""Tests for the jobs that train, evaluate, compare and promote models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank import FactorModel
from reelrank.definitions import load_sql_definition
from reelrank.functions.ratings import is_valid
from reelrank.operators import sampling
from reelrank.operators.als import AlsSettings
from reelrank.plans import batch, training, tuning
from reelrank.sources import model_store
from reelrank.sources.dataset import Dataset
from reelrank.sources.table import Table
from tests.direct import vectors_by_id
from tests.odd_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    valid_ratings,
    write_tables,
)

FAST_ALS_SETTINGS = AlsSettings(iterations=2, reg=0.1)


def scored(spark, data_dir, model, **flags):
    """Return valid ratings with the given flags and a residual ``miss`` (NaN for cold starts)."""
    ratings = (
        Dataset(spark, data_dir).ratings.where(is_valid()).withColumns(flags).toPandas()
    )
    users = vectors_by_id(model.users.toPandas())
    movies = vectors_by_id(model.movies.toPandas())
    scores = [
        (
            users[user_id] @ movies[movie_id]
            if user_id in users and movie_id in movies
            else np.nan
        )
        for user_id, movie_id in zip(ratings.user_id, ratings.movie_id)
    ]
    return ratings.assign(miss=scores - ratings.rating)


def rms(values):
    return np.sqrt((values**2).mean())


@pytest.fixture
def fitted_rows(monkeypatch):
    """Record the training rows passed to each ``train_als`` call."""
    calls = []

    def spy_on(module):
        original_train = module.train_als

        def spy(ratings, *settings):
            calls.append(collect_sorted_rows(ratings))
            return original_train(ratings, *settings)

        monkeypatch.setattr(module, "train_als", spy)

    spy_on(training)
    spy_on(tuning)
    return calls


def test_report_metrics_match_saved_model(spark, odd_dir, tmp_path, fitted_rows):
    report = training.train_and_evaluate(spark, odd_dir, tmp_path).first()
    model = model_store.load_model(spark, f"{tmp_path}/model")
    ratings = scored(spark, odd_dir, model, train=sampling.in_training())
    train = ratings[ratings.train]
    test = ratings[~ratings.train]
    assert report.asDict() == pytest.approx(
        {
            "n_valid": len(ratings),
            "n_invalid": len(make_edge_case_tables()["ratings"]) - len(ratings),
            "n_train": len(train),
            "n_test": len(test),
            "n_scored": test.miss.count(),
            "n_dropped": test.miss.isna().sum(),
            "train_rmse": rms(train.miss),
            "test_rmse": rms(test.miss),
            "baseline_rmse": rms(
                test.dropna(subset="miss").rating - train.rating.mean()
            ),
        }
    )
    holdout_df = Dataset(spark, odd_dir).ratings.where(
        is_valid() & ~sampling.in_training()
    )
    assert len(fitted_rows[0]) == len(train)
    assert not set(fitted_rows[0]) & set(collect_sorted_rows(holdout_df))


def test_model_beats_mean_baseline_on_holdout(spark, medium_dir):
    report = training.train_and_evaluate(spark, medium_dir).first()
    assert report.train_rmse < 0.75 * report.baseline_rmse
    assert report.test_rmse < 0.95 * report.baseline_rmse


def test_demo_job_reports_train_eval_overlap(spark, small_dir, tmp_path):
    report = training.demo_sample_train_and_evaluate(spark, small_dir, tmp_path).first()
    flags = {
        "drawn": sampling.in_sample(),
        "train": sampling.in_sample() & sampling.in_training(),
        "judged": sampling.bernoulli_mask(1 - sampling.TRAIN_FRACTION, "evaluation"),
    }
    ratings = scored(
        spark, small_dir, model_store.load_model(spark, f"{tmp_path}/model"), **flags
    )
    eval_ratings = ratings[ratings.judged]
    pair_in_train = ratings.groupby(["user_id", "movie_id"]).train.transform("any")
    assert report.asDict() == pytest.approx(
        {
            "n_valid": len(ratings),
            "n_sample": ratings.drawn.sum(),
            "n_train": ratings.train.sum(),
            "n_eval": len(eval_ratings),
            "n_scored": eval_ratings.miss.count(),
            "n_dropped": eval_ratings.miss.isna().sum(),
            "n_overlap": (ratings.judged & pair_in_train).sum(),
            "train_rmse": rms(ratings[ratings.train].miss),
            "eval_rmse": rms(eval_ratings.miss),
        }
    )


def test_partially_written_model_is_retrained_then_reused(
    spark, odd_dir, tmp_path, fitted_rows
):
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata" / "part-00000").write_text('{"rank": 10}')
    args = Dataset(spark, odd_dir).ratings, str(tmp_path), 1.0, 1.0, FAST_ALS_SETTINGS
    first, second = (training.load_or_train(*args).summary().first() for _ in range(2))
    ratings = valid_ratings(odd_dir)
    assert len(fitted_rows) == 1
    assert first[:4] == (
        True,
        ratings.user_id.nunique(),
        ratings.movie_id.nunique(),
        10,
    )
    assert first.train_rmse < 0.75 * ratings.rating.std()
    assert tuple(second) == (False, *first[1:4], first.sum_of_squares, None)
    assert training.load_or_train(*args, force=True).trained_now


@pytest.mark.parametrize("spoiled", [True, False])
def test_model_is_promoted_only_if_better(spark, odd_dir, tmp_path, spoiled):
    dataset = Dataset(spark, odd_dir)
    model_dir = f"{tmp_path}/model"
    user_factors = dataset.user_factors
    if spoiled:
        user_factors = user_factors.withColumn(
            "features", F.transform("features", lambda x: -x)
        )
    old_version = model_store.save_model(
        FactorModel(user_factors, dataset.movie_factors), model_dir
    )

    report = training.retrain_and_promote(spark, odd_dir, tmp_path).first()

    new_version = Table(spark, f"{model_dir}/challenges").read().first().version
    champion, challenger = (
        scored(spark, odd_dir, model_store.load_model(spark, model_dir, version))
        for version in (old_version, new_version)
    )
    is_holdout = champion.ts >= training.PROMOTION_HOLDOUT_START
    is_compared = is_holdout & champion.miss.notna() & challenger.miss.notna()
    expected_rmses = (
        rms(champion.miss[is_compared]),
        rms(challenger.miss[is_compared]),
        rms(challenger.miss[~is_holdout]),
    )
    assert report[:3] == ((~is_holdout).sum(), is_holdout.sum(), is_compared.sum())
    assert report[3:6] == pytest.approx(expected_rmses)
    assert report.promoted == spoiled
    assert model_store.served_version(spark, model_dir) == (
        new_version if spoiled else old_version
    )


def test_model_is_not_promoted_without_holdout_ratings(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    model_store.save_model(dataset.model, str(tmp_path))
    old_ratings = dataset.ratings.where("ts < 1690000000")
    report = training.train_and_promote_if_better(
        old_ratings, str(tmp_path), settings=FAST_ALS_SETTINGS
    ).first()
    assert (report.n_compared, report.new_rmse, report.promoted) == (0, None, False)


def test_first_batch_run_trains_and_second_reuses_model(
    spark, odd_dir, tmp_path, fitted_rows
):
    first_result = batch.batch_train_and_recommend(
        spark, odd_dir, tmp_path / "out"
    ).toArrow()
    model = model_store.load_model(spark, f"{tmp_path}/out/model")
    factor_tables = {
        "user_factors": collect_sorted_rows(model.users),
        "movie_factors": collect_sorted_rows(model.movies),
    }
    trained_dir = write_tables(
        tmp_path / "trained", **make_edge_case_tables() | factor_tables
    )
    assert_same_rows(
        first_result, run_sql(trained_dir, load_sql_definition("recommend_unseen"))
    )

    batch.batch_recommend_saved_model(spark, odd_dir, tmp_path / "out")
    assert_same_rows(
        Table(spark, tmp_path / "out/recommendations").read().toArrow(), first_result
    )
    assert (
        len(fitted_rows)
        == Table(spark, tmp_path / "out/training_reports").read().count()
        == 1
    )


def test_batch_run_with_saved_model_skips_training(spark, odd_dir, fitted_rows):
    recommendations = batch.batch_recommend_saved_model(spark, odd_dir).toArrow()
    assert_same_rows(
        recommendations, run_sql(odd_dir, load_sql_definition("recommend_unseen"))
    )
    assert not fitted_rows


def test_cross_validation_reuses_folds_and_flags_best_params(
    spark, odd_dir, fitted_rows
):
    results = tuning.tune_als_cross_validation(spark, odd_dir).toPandas()
    assert sorted(zip(results.model_rank, results.reg)) == [
        (5, 0.01),
        (5, 0.1),
        (10, 0.01),
        (10, 0.1),
    ]
    assert (
        results.is_best.tolist() == (results.cv_rmse == results.cv_rmse.min()).tolist()
    )
    assert results.cv_rmse.min() < 0.9 * results.baseline_rmse[0]
    assert set(results.n_valid) == {len(valid_ratings(odd_dir))}
    assert results.n_scored.nunique() == results.baseline_rmse.nunique() == 1
    train_1, train_2, train_3 = {frozenset(train_rows) for train_rows in fitted_rows}
    assert not train_1 & train_2 & train_3
    assert sum(map(len, fitted_rows)) == 4 * 2 * results.n_valid[0]


def test_learning_curve_uses_nested_samples(spark, small_dir, fitted_rows):
    rows = (
        tuning.sample_fraction_learning_curve(spark, small_dir)
        .orderBy("percent")
        .collect()
    )
    small, medium, full = sorted(fitted_rows, key=len)
    assert set(small) < set(medium) < set(full)
    assert [row.n_train for row in rows] == [len(small), len(medium), len(full)]
    assert (
        rows[2].n_train + rows[2].n_test
        == rows[2].n_valid
        == len(valid_ratings(small_dir))
    )
    assert rows[0].n_scored < rows[1].n_scored < rows[2].n_scored
    assert rows[2].test_rmse < rows[0].test_rmse
