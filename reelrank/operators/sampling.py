"""Deterministic sampling and train/test splits of the ratings.

``DataFrame.sample`` and ``randomSplit`` select different rows when the files or partitions change.
These functions hash each row instead. That needs no shuffle or sort and keeps exact duplicates
together, so a copy of a test row can never leak into the training set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.draws import DEFAULT_SEED, deterministic_uniform
from reelrank.functions.ratings import RATING_COLUMNS, is_valid
from reelrank.operators.ranking import with_running_total

QUICK_SAMPLE_FRACTION = 0.05
TRAIN_FRACTION = 0.8


def bernoulli_mask(share: float, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a mask for ``share`` of the rows. For a given salt and seed, samples are nested."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must be from 0 to 1, not {share}")
    return (
        F.lit(True)
        if share == 1
        else deterministic_uniform(RATING_COLUMNS, salt, seed) < share
    )


def in_sample(
    fraction: float = QUICK_SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    return bernoulli_mask(fraction, "sample", seed)


def in_training(share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED) -> Column:
    return bernoulli_mask(share, "split", seed)


def fold_number(n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    return F.floor(deterministic_uniform(RATING_COLUMNS, "fold", seed) * n_folds)


def sample(
    ratings: DataFrame,
    fraction: float = QUICK_SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
    by_layout: bool = False,
) -> DataFrame:
    """Sample ratings; ``by_layout`` uses Spark's sampler to reproduce experiments run with it."""
    if by_layout:
        return ratings.sample(fraction=fraction, seed=seed)
    return ratings.filter(in_sample(fraction, seed))


def split_at_random(
    ratings: DataFrame,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    by_layout: bool = False,
) -> DataFrame:
    """Add ``subset``, randomly set to ``train`` or ``test``. See ``sample`` for ``by_layout``."""
    if by_layout:
        train, test = ratings.randomSplit([train_share, 1 - train_share], seed)
        train = train.withColumn("subset", F.lit("train"))
        return train.union(test.withColumn("subset", F.lit("test")))
    subset = F.when(in_training(train_share, seed), "train").otherwise("test")
    return ratings.withColumn("subset", subset)


def split_by_time(ratings: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Hold out the latest ``1 / holdout_divisor`` of each user's valid ratings, rounded down.

    Adds ``seq``, the row's position in its user's history, and ``subset``.
    """
    valid_ratings = ratings.filter(is_valid()).withColumn("one", F.lit(1))
    # Break ties by input partition id so a large group of exact duplicates can span several tasks.
    valid_ratings = valid_ratings.withColumn("origin", F.spark_partition_id())
    numbered = with_running_total(
        valid_ratings, "one", ["ts", "movie_id", "rating", "origin"], "user_id"
    )
    is_holdout = F.col("running") > F.col("total") - F.expr(
        f"total div {holdout_divisor}"
    )
    return numbered.select(
        "user_id",
        F.col("running").alias("seq"),
        "movie_id",
        "rating",
        "ts",
        F.when(is_holdout, "test").otherwise("train").alias("subset"),
    )


def subset_sizes(split: DataFrame) -> DataFrame:
    """Return the split's row counts as a single row of ``n_total, n_train, n_test``."""
    return split.agg(
        F.count("*").alias("n_total"),
        F.count_if(F.col("subset") == "train").alias("n_train"),
        F.count_if(F.col("subset") == "test").alias("n_test"),
    )
