"""Jobs that sample and split the ratings for experiments."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import sampling
from reelrank.sources.dataset import Dataset

log = logging.getLogger(__name__)


def sample_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the ratings, independent of row order and file layout."""
    return sampling.sample(Dataset(spark, data_dir).ratings)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test row counts of the random split."""
    return sampling.subset_sizes(
        sampling.split_at_random(Dataset(spark, data_dir).ratings)
    )


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically label ratings ``train`` (80%) or ``test`` (20%) and log the split sizes."""
    log.info("Split the ratings: %s", split_sizes(spark, data_dir).first().asDict())
    return sampling.split_at_random(Dataset(spark, data_dir).ratings)


def split_ratings_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's latest 20% of ratings to avoid temporal leakage in evaluation."""
    return sampling.split_by_time(Dataset(spark, data_dir).ratings)
