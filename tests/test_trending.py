"""Tests for the sliding-window top ten: shuffle volume and late, duplicate or invalid ratings."""

import random

from reelrank.definitions import load_sql_definition
from reelrank.functions.ratings import SECONDS_PER_DAY
from reelrank.streaming.ratings import stream_trending_movies
from tests.support import add_file, assert_same_rows, run_sql, shuffled, write_tables

# All movies and ratings in this file are synthetic, and some ratings are intentionally invalid.
MOVIES = [(movie_id, f"Movie {movie_id}", "Drama") for movie_id in range(5_000)]


def assert_lists_match_reference(trending_df, data_dir):
    expected = run_sql(
        data_dir, load_sql_definition("stream_trending_movies", "streaming")
    )
    assert_same_rows(trending_df.toArrow(), expected)


def test_likes_are_not_shuffled_once_per_window(spark, tmp_path):
    likes = [
        (movie_id % 97, movie_id, 5.0, movie_id % 10 * SECONDS_PER_DAY)
        for movie_id, *_ in MOVIES
    ]
    data_dir = write_tables(tmp_path / "data", ratings=likes, movies=MOVIES)
    with shuffled(spark, tmp_path) as shuffle_metrics:
        trending_df = stream_trending_movies(spark, data_dir)
    assert shuffle_metrics["rows"] < 6 * len(likes)
    assert_lists_match_reference(trending_df, data_dir)


def test_trending_matches_reference_after_each_edge_case_batch(
    spark, tmp_path, both_plans
):
    rng = random.Random(3)
    span_seconds = 40 * SECONDS_PER_DAY
    likes = [
        (
            rng.randrange(6),
            rng.randrange(25),
            4.0,
            rng.randrange(-span_seconds, span_seconds),
        )
        for _ in range(900)
    ]
    ignored = [(None, 1, 5.0, 0), (1, None, 5.0, 0), (1, 1, None, 0), (1, 1, 5.0, None)]
    ignored += [(1, 1, 3.5, 0), (1, 1, 5.5, 0), (1, -1, 5.0, 0)]
    data_dir = write_tables(tmp_path / "data", movies=MOVIES[:24] * 2)
    for batch in (ignored, likes[:600] * 2, likes[400:] + ignored, likes[:3]):
        add_file(data_dir, "ratings", batch)
        assert_lists_match_reference(
            stream_trending_movies(spark, data_dir, tmp_path / "out"), data_dir
        )
