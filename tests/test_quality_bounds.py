"""Quality thresholds for trained models and approximate search on one million ratings."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators.neighbours import nearest_neighbours
from reelrank.plans import lists, similarity, training, tuning
from reelrank.sources.dataset import Dataset
from tests.support import run_sql, valid_ratings


@pytest.fixture(scope="module")
def error_bound(large_dir) -> float:
    return 0.75 * valid_ratings(large_dir).rating.std()


def test_holdout_rmse_is_within_bound(spark, large_dir, error_bound):
    report = training.train_and_evaluate(spark, large_dir).first()
    assert (
        report.train_rmse < error_bound
        and report.test_rmse < 0.75 * report.baseline_rmse
    )


def test_rmse_on_latest_ratings_is_within_bound(spark, large_dir, error_bound):
    report = training.retrain_and_promote(spark, large_dir).first()
    assert max(report.train_rmse, report.new_rmse) < error_bound


def test_rmse_decreases_with_more_training_data(spark, large_dir, error_bound):
    smallest_sample, _, largest_sample = sorted(
        tuning.sample_fraction_learning_curve(spark, large_dir).collect()
    )
    assert largest_sample.test_rmse < min(smallest_sample.test_rmse, error_bound)


def test_tuned_model_beats_mean_baseline_on_medium_dataset(spark, medium_dir):
    best_result = (
        tuning.tune_als_cross_validation(spark, medium_dir).where("is_best").first()
    )
    assert best_result.cv_rmse < 0.9 * best_result.baseline_rmse


def test_implicit_factors_beat_popularity_baseline(spark, large_dir):
    factors = (
        training.train_implicit_factors(spark, large_dir).toPandas().set_index("id")
    )
    user_factors = factors[factors.side == "user"]
    movie_factors = factors[factors.side == "movie"]
    query = """SELECT DISTINCT user_id, movie_id FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""
    interactions = run_sql(large_dir, query).to_pandas()
    x, y = (
        np.stack(side.features, dtype=float) for side in (user_factors, movie_factors)
    )
    user_indices = user_factors.index.get_indexer(interactions.user_id)
    movie_indices = movie_factors.index.get_indexer(interactions.movie_id)
    interaction_scores = (x[user_indices] * y[movie_indices]).sum(axis=1)
    loss = (
        np.vdot(x.T @ x, y.T @ y)
        + (11 * (1 - interaction_scores) ** 2 - interaction_scores**2).sum()
    )
    popularity = movie_factors.n_links
    assert (
        loss
        <= 0.87
        * (11 * popularity * (len(x) - popularity) / (len(x) + 10 * popularity)).sum()
    )


def tie_aware_precision(approx_df, exact_df, group_col: str) -> float:
    """Return the fraction of approximate rows that meet their group's exact top-k cutoff score."""
    assert approx_df.count() == exact_df.count()
    cutoffs_df = exact_df.groupBy(group_col).agg(F.min("score").alias("last"))
    return (
        approx_df.join(cutoffs_df, group_col)
        .agg(F.expr("avg(int(score >= last - 1e-9))"))
        .first()[0]
    )


def test_approximate_recommendations_meet_precision_threshold(spark, large_dir):
    exact_df = lists.recommend_unseen_all_users(spark, large_dir)
    assert (
        0.9
        <= tie_aware_precision(
            lists.approx_recommend_unseen(spark, large_dir), exact_df, "user_id"
        )
        < 1
    )


def test_approximate_neighbours_meet_precision_threshold(spark, large_dir):
    user_factors_df = Dataset(spark, large_dir).user_factors
    exact_df = nearest_neighbours(user_factors_df, user_factors_df, 10)
    approx_df = similarity.approx_similar_users(spark, large_dir).toDF(
        *exact_df.columns
    )
    assert 0.8 <= tie_aware_precision(approx_df, exact_df, "query_id") < 1
