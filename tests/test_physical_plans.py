"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import cards, lines, recommend, sampling
from reelrank.operators.scoring import score_pairs
from reelrank.plans.profiles import ratings_quality_profile
from reelrank.plans.training import build_trial_report
from reelrank.sources.dataset import Dataset


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_k_unseen_avoids_cross_join_and_prunes_ratings_to_id_columns(
    data, plan_of, both_plans
):
    plan = plan_of(recommend.top_k_unseen(data.model, data.ratings, data.movies))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert (
        "struct<user_id:bigint,movie_id:bigint>" in plan and "rating:double" not in plan
    )


def test_top_k_unseen_avoids_row_level_sort_of_seen_movies(data, plan_of):
    plan = plan_of(recommend.top_k_unseen(data.model, data.ratings, data.movies))
    assert "ObjectHashAggregate" not in plan and "SortMergeJoin" not in plan


def test_small_model_scores_without_shuffle_or_python_udf(data, plan_of):
    plan = plan_of(score_pairs(data.model, data.ratings))
    assert (
        "hashpartitioning" not in plan and "Python" not in plan and "Arrow" not in plan
    )


def test_large_model_is_not_broadcast(data, plan_of, large_plans):
    assert "Broadcast" not in plan_of(score_pairs(data.model, data.ratings))
    plan = plan_of(recommend.top_k_unseen(data.model, data.ratings, data.movies))
    assert "Broadcast" not in plan and "FlatMapCoGroupsInArrow" in plan


def test_user_id_filter_is_pushed_down_to_scans(data, plan_of):
    plan = plan_of(
        recommend.top_k_unseen_for_user(data.model, data.ratings, data.movies, 4)
    )
    assert "EqualTo(user_id,4)" in plan and "EqualTo(id,4)" in plan


def test_sampling_and_line_parsing_are_single_pass(data, plan_of):
    assert "Exchange" not in plan_of(
        sampling.split_at_random(sampling.sample(data.ratings))
    )
    plan = plan_of(lines.accepted(lines.parse_rating_lines(data.rating_lines)))
    assert "Exchange" not in plan and plan.count("replace(line") == 1


def test_trial_report_pushes_subset_filters_into_single_scan(data, plan_of):
    plan = plan_of(
        build_trial_report(data.model, data.ratings, F.col("ts") < 5, F.col("ts") > 9)
    )
    assert (
        "Or(LessThan(ts,5),GreaterThan(ts,9))" in plan
        and plan.count("ratings.parquet") == 1
    )


def test_quality_profile_scans_ratings_once(spark, odd_dir, plan_of):
    assert (
        plan_of(ratings_quality_profile(spark, odd_dir)).count("ratings.parquet") == 1
    )


def test_response_is_validated_once_and_parsed_once(data, plan_of):
    assert plan_of(cards.parse_responses(data.responses)).count("from_json(") == 2
