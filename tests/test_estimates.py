"""Test sketch-based approximations against exact results."""

import math

import numpy as np
import pytest

from reelrank.plans.accuracy import approx_error_quantiles
from reelrank.plans.profiles import approx_distinct_raters
from tests.support import read_vectors, run_sql, valid_ratings


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_raters_are_within_five_percent(spark, data_dir):
    genres_query = "SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies"
    genres = run_sql(data_dir, f"FROM ({genres_query}) WHERE genre <> ''").to_pandas()
    ratings = valid_ratings(data_dir).dropna().merge(genres)
    years = ratings.ts.astype("int64").astype("datetime64[s]").dt.year.astype(str)
    exact_counts = {
        key: (len(group), group.user_id.nunique())
        for period in (years, "all")
        for key, group in ratings.assign(period=period).groupby(["genre", "period"])
    }
    actual = approx_distinct_raters(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact_counts)
    for row in actual:
        n_ratings, n_users = exact_counts[row.genre, row.period]
        assert row.n_ratings == n_ratings
        assert abs(row.approx_users - n_users) <= max(2, 0.05 * n_users)


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    user_factors = read_vectors(data_dir, "user_factors")
    movie_factors = read_vectors(data_dir, "movie_factors")
    ratings = valid_ratings(data_dir)
    ratings = ratings[
        ratings.user_id.isin(list(user_factors))
        & ratings.movie_id.isin(list(movie_factors))
    ]
    scores = [
        user_factors[user] @ movie_factors[movie]
        for user, movie in zip(ratings.user_id, ratings.movie_id)
    ]
    errors_by_stars = dict(
        list((ratings.rating - scores).abs().groupby(np.ceil(ratings.rating)))
    )
    actual = approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row.stars for row in actual) == sorted(errors_by_stars)
    for row in actual:
        errors = np.sort(errors_by_stars[row.stars])
        n = len(errors)
        assert (row.n_scored, row.max_error) == (n, pytest.approx(errors[-1]))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            rank_bounds = [
                math.floor((quantile - 0.002) * n),
                math.ceil((quantile + 0.002) * n) + 1,
            ]
            low, high = errors[np.clip(rank_bounds, 1, n) - 1]
            assert low - 1e-12 <= estimate <= high + 1e-12
