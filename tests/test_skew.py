"""Tests for joins, shuffles and running totals when one key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators.ranking import compact_surrogate_key, with_running_total, top_k
from reelrank.operators.skew import (
    find_hot_keys,
    repartition_with_salt,
    prefilter_by_keys,
    skew_join,
)
from tests.support import collect_sorted_rows, session_settings

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key 7 and a fifth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 < 3 THEN NULL ELSE id % 1009 END AS key"
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        yield spark.range(0, NUM_ROWS, 1, 16).selectExpr(key_expr, "id")


def max_partition_size(df):
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


def test_hot_keys_are_detected_only_above_size_threshold(spark, skewed, request):
    assert find_hot_keys(skewed, "key").values == []
    request.getfixturevalue("large_plans")
    assert find_hot_keys(skewed, "key").values == [7, None]
    assert find_hot_keys(skewed.filter("id < 0"), "key").values == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, large_plans, how):
    lookup_df = spark.range(1_000).selectExpr("id div 2 AS key", "id AS value")
    assert collect_sorted_rows(
        skew_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_prefilter_applies_only_to_large_table_with_small_key_set(spark):
    large_df = spark.range(10_000)
    keys_df = spark.range(3).union(spark.range(2))
    assert prefilter_by_keys(large_df, keys_df, "id") is large_df
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        assert collect_sorted_rows(prefilter_by_keys(large_df, keys_df, "id")) == [
            (0,),
            (1,),
            (2,),
        ]
        assert prefilter_by_keys(large_df, large_df, "id") is large_df


def test_salting_spreads_hot_key_across_partitions(spark, skewed, large_plans):
    lookup_df = spark.range(1_000).selectExpr("id AS key")
    assert max_partition_size(skewed.join(lookup_df, "key", "left")) > NUM_ROWS / 3
    assert (
        max_partition_size(skew_join(skewed, lookup_df, "key", "left")) < NUM_ROWS / 4
    )
    assert max_partition_size(repartition_with_salt(skewed, "key")) < NUM_ROWS / 4


@pytest.mark.parametrize("per", ["key", None])
def test_running_totals_match_window_function(skewed, large_plans, per):
    window = Window.partitionBy(per or F.lit(0))
    running_total = F.sum("id").over(window.orderBy(F.desc("id")))
    expected = skewed.select("*", running_total, F.sum("id").over(window))
    actual = with_running_total(skewed, "id", [F.desc("id")], per)
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert max_partition_size(actual.filter("running >= 0")) < NUM_ROWS / 3


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = (
        top_k(skewed, 3, ["id"], ["key"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_compact_surrogate_keys_are_unique_and_dense(skewed):
    keys = {row[0] for row in skewed.select(compact_surrogate_key("id")).collect()}
    assert len(keys) == NUM_ROWS and 0 < min(keys) and max(keys) < 4 * NUM_ROWS
