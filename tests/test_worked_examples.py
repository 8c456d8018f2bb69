"""Tests for report jobs on a minimal dataset with hand-computed expected results.

movie     vector    score for user 1    for user 2    for user 3
10        (5, 0)           5                0             2.5
20        (4, 3)           4                3             3.5
30        (3, 4)           3                4             3.5
40        (0, 2)           0                2             1
50        (6, 1)           6                1             3.5      not in the catalog
60        none
"""

import math

import pytest

from reelrank.jobs import discover_jobs
from reelrank.sources.dataset import MODEL_SAVED_AT
from tests.support import collect_sorted_rows, write_tables

EARLY, LATE = MODEL_SAVED_AT - 1, MODEL_SAVED_AT
RANK_2_DISCOUNT = 1 / math.log2(3)

INPUT_TABLES = {
    "user_factors": [(1, [1, 0]), (2, [0, 1]), (3, [0.5, 0.5])],
    "movie_factors": [
        (10, [5, 0]),
        (20, [4, 3]),
        (30, [3, 4]),
        (40, [0, 2]),
        (50, [6, 1]),
    ],
    "movies": [
        (movie_id, f"Film {movie_id}", "Drama") for movie_id in (10, 20, 30, 40, 60)
    ],
    "target_users": [(1,), (2,)],
    "ratings": [
        (1, 10, 5.0, EARLY),
        (1, 30, 4.0, LATE),
        (2, 30, 5.0, EARLY),
        (2, 20, 2.0, EARLY),
        (2, 10, 4.0, LATE),
        (2, 60, 4.5, LATE),
        (3, 20, 4.0, EARLY),
        (3, 30, 3.0, EARLY),
        (3, 10, 4.0, EARLY),
    ],
}

EXPECTED_TABLES = {
    # Recommendations as of MODEL_SAVED_AT: 20, 30, 40 for user 1 and 40, 10 for user 2.
    "ranking_metrics": [
        (1, 1, 1, 0.1, 1.0, RANK_2_DISCOUNT, 0.5),
        (2, 2, 1, 0.1, 0.5, RANK_2_DISCOUNT / (1 + RANK_2_DISCOUNT), 0.5),
    ],
    "user_ranking_auc": [(1, 2, 0, None), (2, 2, 1, 0.5), (3, 2, 1, 0.25)],
    # Recommendations given all ratings: 20, 40 for user 1 and only 40 for the other users.
    "catalog_exposure": [
        (10, 0, None, 3, 1.0),
        (20, 1, 1.0, 2, 1.0),
        (30, 0, None, 3, 1.0),
        (40, 3, 4 / 3, 0, 0.75),
        (60, 0, None, 1, 1.0),
    ],
    "page_list_audit": [(1, 1, 2, 2, 3), (2, 1, 3, 1, 3), (3, 1, 3, 1, 5)],
    "co_liked_movies": [(10, 1, 30, 2, 2 / 3), (30, 1, 10, 2, 2 / 3)],
    "neighbour_recommendations": [(1, 1, 20, 4.0, 1)],
    "explain_recommendations": [
        (1, 1, 20, 4.0, 30, 0.96),
        (1, 2, 40, 0.0, 30, 0.8),
        (2, 1, 40, 2.0, 30, 0.8),
    ],
    "score_calibration": [
        (0, 1, 0.125, 0.0, 4.0, 1.0),
        (5, 1, 0.125, 2.5, 4.0, 1.0),
        (6, 2, 0.25, 3.0, 3.0, 0.5),
        (7, 2, 0.25, 3.5, 3.5, 0.5),
        (8, 1, 0.125, 4.0, 5.0, 1.0),
        (10, 1, 0.125, 5.0, 5.0, 1.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_report_matches_worked_example(spark, tmp_path, name):
    actual = collect_sorted_rows(
        discover_jobs()[name](spark, write_tables(tmp_path, **INPUT_TABLES))
    )
    assert actual == [pytest.approx(row) for row in EXPECTED_TABLES[name]]
