"""Tests for sampling and random train/test splits."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.functions.draws import deterministic_uniform
from reelrank.operators import sampling
from reelrank.plans import splits
from reelrank.sources.dataset import Dataset
from tests.support import collect_sorted_rows


def test_sample_matches_fraction_overall_and_in_every_large_group(spark, medium_dir):
    ratings_df = Dataset(spark, medium_dir).ratings
    sample_df = splits.sample_ratings(spark, medium_dir)
    assert sample_df.exceptAll(ratings_df).isEmpty()
    for group_key in (F.lit("all"), "user_id", "movie_id", "rating"):
        sample_counts = Counter(dict(sample_df.groupBy(group_key).count().collect()))
        for value, group_size in (
            ratings_df.groupBy(group_key).count().filter("count >= 500").collect()
        ):
            assert abs(sample_counts[value] - 0.05 * group_size) <= math.sqrt(
                group_size
            )


def test_split_preserves_all_rows_and_reports_subset_sizes(spark, odd_dir):
    ratings_df = Dataset(spark, odd_dir).ratings
    split_df = splits.split_ratings(spark, odd_dir)
    assert split_df.drop("subset").exceptAll(ratings_df).isEmpty()
    sizes = dict(split_df.groupBy("subset").count().collect())
    num_ratings = ratings_df.count()
    assert collect_sorted_rows(splits.split_sizes(spark, odd_dir)) == [
        (num_ratings, sizes["train"], sizes["test"])
    ]
    assert abs(sizes["train"] - 0.8 * num_ratings) <= 3 * math.sqrt(num_ratings)


def test_split_is_not_grouped_by_user_movie_or_time(spark, medium_dir):
    split_df = splits.split_ratings(spark, medium_dir)
    for group_key in ("user_id", "movie_id", F.expr("ts div 10000000")):
        group_stats_df = split_df.groupBy(group_key).agg(
            F.count("*").alias("n"), F.count_distinct("subset")
        )
        assert {row[2] for row in group_stats_df.filter("n >= 200").collect()} == {2}


def test_sampling_depends_on_seed_not_partitioning(spark, small_dir):
    ratings_df = Dataset(spark, small_dir).ratings
    repartitioned_df = ratings_df.repartition(7).sortWithinPartitions(
        F.desc("movie_id")
    )
    for sampler in (sampling.sample, sampling.split_at_random):
        assert (
            collect_sorted_rows(sampler(ratings_df))
            == collect_sorted_rows(sampler(repartitioned_df))
            != collect_sorted_rows(sampler(ratings_df, seed=1))
        )


def test_by_layout_matches_native_spark_sample_and_random_split(spark, small_dir):
    ratings_df = Dataset(spark, small_dir).ratings
    assert collect_sorted_rows(
        sampling.sample(ratings_df, by_layout=True)
    ) == collect_sorted_rows(ratings_df.sample(0.05, 42))
    split_df = sampling.split_at_random(ratings_df, by_layout=True)
    for subset, expected_df in zip(
        ["train", "test"], ratings_df.randomSplit([0.8, 0.2], 42)
    ):
        assert collect_sorted_rows(
            split_df.filter(F.col("subset") == subset).drop("subset")
        ) == collect_sorted_rows(expected_df)


def test_split_ratio_is_preserved_after_sampling(spark, medium_dir):
    sample_df = splits.sample_ratings(spark, medium_dir)
    sizes = sampling.subset_sizes(sampling.split_at_random(sample_df)).first()
    assert sizes.n_train / sizes.n_total == pytest.approx(0.8, abs=0.03)


def test_deterministic_uniform_distinguishes_null_positions(spark):
    df = spark.createDataFrame([(None, 7), (7, None)], "a long, b long")
    assert df.select(deterministic_uniform(["a", "b"], "test")).distinct().count() == 2


def test_out_of_range_fraction_is_rejected(spark):
    with pytest.raises(ValueError):
        sampling.in_sample(5)
