"""Tests for cold-start fold-in: shuffle volume and handling of duplicate and invalid ratings."""

import pytest

from reelrank.plans.cold_start import fold_in_cold_ids
from tests.support import collect_sorted_rows, session_settings, shuffled, write_tables

# All ratings in this file are synthetic; these are intentionally invalid.
INVALID_RATINGS = [
    (None, 1, 4.0, 0),
    (2, None, 4.0, 0),
    (2, 1, None, 0),
    (1, 2, 5.5, 0),
    (3, 1, 0.0, 0),
]
MODEL_TABLES = {"user_factors": [(1, [1.0])], "movie_factors": [(1, [2.0])]}


def test_ratings_of_known_ids_are_not_shuffled(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        ratings=[(user, movie, 3.0, 0) for user in range(200) for movie in range(200)],
        user_factors=[(user, [1.0]) for user in range(2, 200)],
        movie_factors=[(movie, [2.0]) for movie in range(1, 200)],
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with session_settings(spark, settings), shuffled(
        spark, tmp_path
    ) as shuffle_metrics:
        actual = collect_sorted_rows(
            fold_in_cold_ids(spark, data_dir).select("side", "id", "n_ratings")
        )
    assert actual == [("movie", 0, 198), ("user", 0, 199), ("user", 1, 199)]
    assert shuffle_metrics["rows"] < 200 * 200 / 4


def test_counts_duplicates_and_ignores_invalid_ratings_and_fully_cold_pairs(
    spark, tmp_path, both_plans
):
    ratings = [
        *INVALID_RATINGS,
        (2, 1, 4.0, None),
        (2, 1, 4.0, None),
        (2, 1, 1.0, 0),
        (1, 2, 5.0, 0),
    ]
    ratings += [(1, 1, 3.0, 0), (2, 2, 3.0, 0), (4, 4, 3.0, 0)]
    assert collect_sorted_rows(
        fold_in_cold_ids(spark, write_tables(tmp_path, ratings=ratings, **MODEL_TABLES))
    ) == [
        ("movie", 2, 0, pytest.approx(5 / 1.01), 1),
        ("user", 2, 0, pytest.approx(18 / 12.03), 3),
    ]


@pytest.mark.parametrize("ratings", [[], [*INVALID_RATINGS, (1, 1, 3.0, 0)]])
def test_returns_no_rows_without_cold_start_ratings(
    spark, tmp_path, ratings, both_plans
):
    assert (
        collect_sorted_rows(
            fold_in_cold_ids(
                spark, write_tables(tmp_path, ratings=ratings, **MODEL_TABLES)
            )
        )
        == []
    )
