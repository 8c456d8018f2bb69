"""Tests for recommendation lists with no SQL reference result, and for the serving tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank import FactorModel
from reelrank.operators import recommend
from reelrank.operators.ranking import flatten_recommendations
from reelrank.plans import lists
from reelrank.plans.accuracy import evaluate
from reelrank.sources import schemas
from reelrank.sources.dataset import Dataset
from reelrank.sources.table import Table
from tests.odd_data import COLD_USER, HOT_USER, ZERO_USER
from tests.support import read_vectors, collect_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def tiny(spark):
    """Return a rank-2 model, ratings and movies; user 3 and movie 50 are cold-start cases."""
    user_factors = [(1, [1.0, 0.0]), (2, [0.0, 1.0])]
    movie_factors = [
        (10, [5.0, 1.0]),
        (20, [4.0, 2.0]),
        (30, [4.0, 6.0]),
        (40, [-1.0, 3.0]),
    ]
    ratings = [(1, 10, 4.0, 0), (2, 20, 2.0, 0), (2, 30, 4.0, 0), (3, 10, 5.0, 0)]
    return (
        FactorModel(
            *(
                spark.createDataFrame(rows, schemas.VECTORS)
                for rows in (user_factors, movie_factors)
            )
        ),
        spark.createDataFrame(ratings, schemas.RATINGS),
        spark.createDataFrame(
            [(movie_id, "", "") for movie_id in range(10, 60, 10)], schemas.MOVIES
        ),
    )


def test_top_k_unseen_excludes_seen_and_cold_start_movies_and_may_return_fewer_than_k(
    tiny,
):
    assert collect_sorted_rows(recommend.top_k_unseen(*tiny)) == [
        *[(1, 1, 20, 4.0), (1, 2, 30, 4.0), (1, 3, 40, -1.0)],
        *[(2, 1, 40, 3.0), (2, 2, 10, 1.0)],
    ]


def test_recommend_movies_includes_seen_movies_and_breaks_cutoff_ties_by_id(tiny):
    top_k_df = recommend.recommend_movies(tiny[0], None, 2)
    assert collect_sorted_rows(top_k_df) == [
        (1, 1, 10, 5.0),
        (1, 2, 20, 4.0),
        (2, 1, 30, 6.0),
        (2, 2, 40, 3.0),
    ]


def test_rmse_excludes_cold_start_rows(tiny):
    report = evaluate(*tiny[:2]).first()
    assert (report.n_scored, report.n_dropped) == (3, 1)
    assert report.rmse == pytest.approx(math.sqrt(5 / 3))


@pytest.mark.parametrize("user", [HOT_USER, ZERO_USER, COLD_USER, 30])
def test_single_user_recommendations_match_batch_results(spark, odd_dir, user):
    data = Dataset(spark, odd_dir)
    inputs = data.model, data.ratings, data.movies
    batch_df = recommend.top_k_unseen(*inputs).where(F.col("user_id") == user)
    assert collect_sorted_rows(
        recommend.top_k_unseen_for_user(*inputs, user)
    ) == collect_sorted_rows(batch_df)


def test_diversified_recommendations_match_greedy_selection_over_all_candidates(
    spark, odd_dir, both_plans
):
    user_factors = read_vectors(odd_dir, "user_factors")
    movie_factors = read_vectors(odd_dir, "movie_factors")
    catalog = run_sql(odd_dir, "FROM movies").to_pylist()
    genres = {
        row["movie_id"]: set((row["genres"] or "").split("|")) - {""} for row in catalog
    }
    ratings = run_sql(odd_dir, "FROM ratings").to_pylist()
    seen_pairs = {(row["user_id"], row["movie_id"]) for row in ratings}

    def mmr_score(user_id, movie_id, selected_ids):
        movie_genres = genres[movie_id]
        similarities = [
            len(movie_genres & genres[other_id])
            / (len(movie_genres | genres[other_id]) or 1)
            for other_id in selected_ids
        ]
        return user_factors[user_id] @ movie_factors[movie_id] - 0.5 * max(
            similarities, default=0
        )

    expected = []
    for user_id in sorted(
        user_factors.keys() & set(run_sql(odd_dir, "FROM target_users")[0].to_pylist())
    ):
        candidates = {
            movie_id
            for movie_id in movie_factors.keys() & genres.keys()
            if (user_id, movie_id) not in seen_pairs
        }
        selected_ids = []
        while candidates and len(selected_ids) < 10:
            best_id = min(
                candidates,
                key=lambda movie_id: (
                    -round(mmr_score(user_id, movie_id, selected_ids), 9),
                    movie_id,
                ),
            )
            row = (
                user_id,
                len(selected_ids) + 1,
                best_id,
                mmr_score(user_id, best_id, []),
                mmr_score(user_id, best_id, selected_ids),
            )
            expected.append(pytest.approx(row, rel=0, abs=1e-12))
            selected_ids.append(best_id)
            candidates.remove(best_id)
    assert (
        collect_sorted_rows(lists.diversified_recommendations(spark, odd_dir))
        == expected
    )


def assert_approximate_top_k(data, approx_df):
    exact_df = recommend.top_k_unseen(
        data.model, data.ratings, data.movies, k=10_000
    ).toPandas()
    top_k_stats = (
        exact_df[exact_df["rank"] <= 10].groupby("user_id").score.agg(["min", "size"])
    )
    approx_df = approx_df.toPandas().sort_values(
        ["user_id", "score", "movie_id"], ascending=[1, 0, 1]
    )
    assert len(approx_df.merge(exact_df, on=["user_id", "movie_id", "score"])) == len(
        approx_df
    )
    assert approx_df.groupby("user_id").movie_id.nunique().equals(top_k_stats["size"])
    assert (approx_df["rank"] == approx_df.groupby("user_id").cumcount() + 1).all()
    precision = (approx_df.score >= approx_df.user_id.map(top_k_stats["min"])).mean()
    assert precision >= 0.9
    return precision


def test_approximate_recommendations_on_edge_case_data(spark, odd_dir):
    assert_approximate_top_k(
        Dataset(spark, odd_dir), lists.approx_recommend_unseen(spark, odd_dir)
    )


def test_approx_top_k_falls_back_to_exact_search_when_shortlist_is_exhausted(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    ratings = [(0, movie_id, 3.0, 0) for movie_id in range(295)]
    ratings += [(*pair, 3.0, 0) for pair in rng.integers(1, 300, (5_000, 2)).tolist()]
    data_dir = write_tables(
        tmp_path,
        user_factors=list(enumerate(rng.normal(0.5, 0.4, (1_500, 10)).tolist())),
        movie_factors=list(enumerate(rng.normal(0.5, 0.4, (300, 10)).tolist())),
        movies=[(movie_id, "", "") for movie_id in range(2, 300)],
        ratings=ratings,
    )
    data = Dataset(spark, data_dir)
    approx_df = recommend.approx_top_k_unseen(
        data.model, data.ratings, data.movies, panel_size=20
    )
    assert assert_approximate_top_k(data, approx_df) < 1


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    rebuilt_rows = collect_sorted_rows(lists.recommend_unseen_all_users(spark, odd_dir))
    table = Table(spark, tmp_path / "unseen_lists")
    assert lists.refresh_changed_recommendations(spark, odd_dir, tmp_path).count() > 0
    assert collect_sorted_rows(flatten_recommendations(table.read())) == rebuilt_rows
    assert lists.refresh_changed_recommendations(spark, odd_dir, tmp_path).count() == 0
    assert collect_sorted_rows(flatten_recommendations(table.read())) == rebuilt_rows


@pytest.mark.parametrize(
    "job, name",
    [
        (lists.recommend_lists, "page_lists"),
        (lists.recommend_unseen_all_users, "unseen_movies"),
    ],
)
def test_rerun_overwrites_serving_table(spark, odd_dir, tmp_path, job, name):
    first_run_rows = collect_sorted_rows(job(spark, odd_dir, tmp_path))
    job(spark, odd_dir, tmp_path)
    assert collect_sorted_rows(Table(spark, tmp_path / name).read()) == first_run_rows
