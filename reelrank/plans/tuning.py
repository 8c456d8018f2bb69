"""Hyperparameter tuning and learning curve experiments."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_valid
from reelrank.operators.als import AlsSettings, train_als
from reelrank.operators.sampling import fold_number, in_sample, in_training
from reelrank.operators.scoring import prediction_error, rmse, score_pairs
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import prompt_shuffle_cleanup, scratch_scope

# Each fit is a long sequence of short stages, so concurrent fits improve cluster utilisation.
CONCURRENT_FITS = 4


def _run_trials(
    spark: SparkSession, trial: Callable[..., DataFrame], cases: Sequence
) -> DataFrame:
    """Run ``trial(*case)`` concurrently for all cases and union the results."""

    def run_trial(case: tuple) -> DataFrame:
        with scratch_scope(spark) as materialize_in_parent:
            return materialize_in_parent(trial(*case))

    with prompt_shuffle_cleanup(spark), ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), case)
            for case in cases
        ]
        return reduce(DataFrame.unionByName, [future.result() for future in futures])


def cross_validate(
    ratings: DataFrame,
    ranks: Sequence[int] = (5, 10),
    regs: Sequence[float] = (0.01, 0.1),
    folds: int = 3,
) -> DataFrame:
    """Return one row per rank and regularisation value, with RMSE pooled over all folds.

    ``is_best`` marks the lowest RMSE. Ties are broken by lower rank, then higher regularisation.
    """
    valid_ratings = ratings.filter(is_valid())

    def evaluate_fold(rank: int, reg: float, fold: int) -> DataFrame:
        is_holdout = fold_number(folds) == fold
        train_df = valid_ratings.filter(~is_holdout)
        model = train_als(train_df, AlsSettings(rank=rank, reg=reg))
        train_mean = F.lit(train_df.agg(F.avg("rating")).first()[0])
        return score_pairs(model, valid_ratings.filter(is_holdout), keep_cold=True).agg(
            F.lit(rank).alias("model_rank"),
            F.lit(reg).alias("reg"),
            F.count("*").alias("n_valid"),
            F.count("score").alias("n_scored"),
            F.sum(prediction_error() ** 2).alias("squares"),
            F.sum(
                F.when(F.col("score").isNotNull(), prediction_error(train_mean) ** 2)
            ).alias("baseline_squares"),
        )

    def pooled_rmse(squared_error_col: str):
        return F.sqrt(F.try_divide(F.sum(squared_error_col), F.sum("n_scored")))

    fold_metrics = _run_trials(
        ratings.sparkSession, evaluate_fold, list(product(ranks, regs, range(folds)))
    )
    cv_metrics = fold_metrics.groupBy("model_rank", "reg").agg(
        F.sum("n_valid").alias("n_valid"),
        F.sum("n_scored").alias("n_scored"),
        pooled_rmse("squares").alias("cv_rmse"),
        pooled_rmse("baseline_squares").alias("baseline_rmse"),
    )
    best = cv_metrics.orderBy(
        F.asc_nulls_last("cv_rmse"), "model_rank", F.desc("reg")
    ).first()
    is_best = (F.col("model_rank") == best.model_rank) & (F.col("reg") == best.reg)
    # The baseline is independent of the hyperparameters; reuse one value to avoid rounding noise.
    baseline_rmse = F.lit(best.baseline_rmse).cast("double")
    return cv_metrics.withColumns({"baseline_rmse": baseline_rmse, "is_best": is_best})


def learning_curve(
    ratings: DataFrame, percents: Sequence[int] = (5, 25, 100)
) -> DataFrame:
    """Report RMSE and coverage on a fixed 20% holdout for nested samples of the training set."""
    valid_ratings = ratings.filter(is_valid())

    def evaluate_sample(percent: int) -> DataFrame:
        is_train = in_training() & in_sample(percent / 100)
        model = train_als(valid_ratings.filter(is_train))
        n_valid, n_train = valid_ratings.agg(F.count("*"), F.count_if(is_train)).first()
        return score_pairs(
            model, valid_ratings.filter(~in_training()), keep_cold=True
        ).agg(
            F.lit(percent).alias("percent"),
            F.lit(n_valid).cast("long").alias("n_valid"),
            F.lit(n_train).cast("long").alias("n_train"),
            F.count("*").alias("n_test"),
            F.count("score").alias("n_scored"),
            rmse(prediction_error()).alias("test_rmse"),
        )

    return _run_trials(
        ratings.sparkSession, evaluate_sample, [(percent,) for percent in percents]
    )


def tune_als_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ALS rank and regularisation with three-fold cross-validation."""
    return cross_validate(Dataset(spark, data_dir).ratings)


def sample_fraction_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE and coverage when using 5%, 25% and 100% of the training ratings."""
    return learning_curve(Dataset(spark, data_dir).ratings)
