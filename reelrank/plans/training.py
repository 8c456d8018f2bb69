"""Model training jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_valid, is_rated_since
from reelrank.functions.vectors import dot
from reelrank.model import FactorModel, explode_vectors
from reelrank.operators.als import AlsSettings, continue_als, train_als
from reelrank.operators.biases import fit_biases
from reelrank.operators.sampling import (
    TRAIN_FRACTION,
    in_sample,
    in_training,
    bernoulli_mask,
)
from reelrank.operators.scoring import prediction_error, rmse, score_pairs
from reelrank.sources import model_store
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize, output_folder
from reelrank.sources.table import Table

log = logging.getLogger(__name__)

# 2023-10-01T00:00:00Z: ratings from this time on form the holdout set for model promotion.
PROMOTION_HOLDOUT_START = 1_696_118_400


@dataclass(frozen=True)
class ModelRun:
    """A model and its single-row training report. ``report`` is None for a loaded model."""

    model: FactorModel
    report: DataFrame | None = None

    @property
    def trained_now(self) -> bool:
        return self.report is not None

    def summary(self) -> DataFrame:
        """Return a single row for a run log. ``sum_of_squares`` is a checksum of the vectors."""
        is_user = F.col("side") == "user"
        train_rmse = (
            self.report.select("train_rmse").scalar()
            if self.trained_now
            else F.lit(None)
        )
        # Sum as decimals so the result does not depend on row order.
        squared_norm = dot("features", "features", self.model.rank).cast(
            "decimal(38, 14)"
        )
        return self.model.vectors().agg(
            F.lit(self.trained_now).alias("trained_now"),
            F.count_if(is_user).alias("n_users"),
            F.count_if(~is_user).alias("n_movies"),
            F.lit(self.model.rank).alias("model_rank"),
            F.sum(squared_norm).cast("double").alias("sum_of_squares"),
            train_rmse.cast("double").alias("train_rmse"),
        )


def _rmse_where(rows: Column, prediction: Column | None = None) -> Column:
    return rmse(F.when(rows, prediction_error(prediction)))


def train_and_save(
    ratings: DataFrame,
    model_dir: str,
    fraction: float = 1.0,
    train_fraction: float = TRAIN_FRACTION,
    settings: AlsSettings = AlsSettings(),
) -> ModelRun:
    """Sample the valid ratings, split them into train and test sets, then fit and save a model.

    The report contains the row count of each subset, the train and test RMSE, and
    ``baseline_rmse``, the RMSE of predicting the training mean for the scored test rows.
    """
    is_sampled = is_valid() & in_sample(fraction, settings.seed)
    is_train = is_sampled & in_training(train_fraction, settings.seed)
    model = train_als(ratings.filter(is_train), settings)
    model_store.save_model(model, model_dir)
    split = (
        F.when(is_train, "train").when(is_sampled, "test").when(is_valid(), "unused")
    )
    return ModelRun(
        model,
        _build_training_report(
            model, ratings.withColumn("part", split.otherwise("invalid"))
        ),
    )


def _build_training_report(model: FactorModel, parts: DataFrame) -> DataFrame:
    split_stats = (
        score_pairs(model, parts, keep_cold=True)
        .groupBy("part", F.col("score").isNotNull().alias("scored"))
        .agg(
            F.count("*").alias("n"),
            F.avg("rating").alias("mean"),
            F.var_pop("rating").alias("variance"),
            rmse(prediction_error()).alias("rmse"),
        )
    )
    is_invalid, is_train, is_test = (
        F.col("part") == name for name in ("invalid", "train", "test")
    )
    is_scored = is_test & F.col("scored")

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    def metric_where(name: str, condition: Column) -> Column:
        return F.max(F.when(condition, F.col(name)))

    mean_diff = metric_where("mean", is_scored) - metric_where("mean", is_train)
    return split_stats.agg(
        count_where(~is_invalid).alias("n_valid"),
        count_where(is_invalid).alias("n_invalid"),
        count_where(is_train | is_test).alias("n_sample"),
        count_where(is_train).alias("n_train"),
        count_where(is_test).alias("n_test"),
        count_where(is_scored).alias("n_scored"),
        count_where(is_test & ~is_scored).alias("n_dropped"),
        metric_where("rmse", is_train).alias("train_rmse"),
        metric_where("rmse", is_scored).alias("test_rmse"),
        F.sqrt(metric_where("variance", is_scored) + mean_diff * mean_diff).alias(
            "baseline_rmse"
        ),
    )


def load_or_train(
    ratings: DataFrame,
    model_dir: str,
    fraction: float = 1.0,
    train_fraction: float = TRAIN_FRACTION,
    settings: AlsSettings = AlsSettings(),
    force: bool = False,
) -> ModelRun:
    """Load a complete model from ``model_dir``, or train and save one if absent or on ``force``."""
    saved_model = (
        None if force else model_store.find_model(ratings.sparkSession, model_dir)
    )
    if saved_model is not None:
        return ModelRun(saved_model)
    return train_and_save(ratings, model_dir, fraction, train_fraction, settings)


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on 80% of the ratings, save the model, and report its RMSE on the other 20%."""
    model_dir = f"{output_folder(spark, output_dir)}/model"
    return train_and_save(Dataset(spark, data_dir).ratings, model_dir).report.drop(
        "n_sample"
    )


def build_trial_report(
    model: FactorModel, ratings: DataFrame, train: Column, test: Column
) -> DataFrame:
    """Report row counts and RMSE for train and test sets that may overlap.

    ``n_overlap`` counts the test rows whose user-movie pair is also in the training set.
    """
    # Aggregate per pair to compute the overlap without joining on a potentially skewed key.
    pairs = score_pairs(model, ratings.filter(train | test), keep_cold=True).groupBy(
        *USER_MOVIE_KEY
    )
    pairs = pairs.agg(
        F.count_if(train).alias("n_train"),
        F.count_if(test).alias("n_eval"),
        F.count_if(test & F.col("score").isNotNull()).alias("n_scored"),
        F.sum(F.when(train, prediction_error() ** 2)).alias("train_squares"),
        F.sum(F.when(test, prediction_error() ** 2)).alias("eval_squares"),
    ).withColumns(
        {
            "n_dropped": F.col("n_eval") - F.col("n_scored"),
            "n_overlap": F.when(F.col("n_train") > 0, F.col("n_eval")),
        }
    )
    count_cols = ["n_train", "n_eval", "n_scored", "n_dropped", "n_overlap"]
    return pairs.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols],
        F.sqrt(F.try_divide(F.sum("train_squares"), F.sum("n_train"))).alias(
            "train_rmse"
        ),
        F.sqrt(F.try_divide(F.sum("eval_squares"), F.sum("n_scored"))).alias(
            "eval_rmse"
        ),
    )


def demo_sample_train_and_evaluate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a demo model on 80% of a 5% sample and evaluate on an independent 20% of all ratings."""
    valid_ratings = Dataset(spark, data_dir).ratings.filter(is_valid())
    is_train = in_sample() & in_training()
    is_eval = bernoulli_mask(1 - TRAIN_FRACTION, "evaluation")
    model = train_als(valid_ratings.filter(is_train))
    model_store.save_model(model, f"{output_folder(spark, output_dir)}/model")
    totals = valid_ratings.agg(
        F.count("*").alias("n_valid"), F.count_if(in_sample()).alias("n_sample")
    )
    count_cols = [
        F.lit(n).cast("long").alias(name) for name, n in totals.first().asDict().items()
    ]
    return build_trial_report(model, valid_ratings, is_train, is_eval).select(
        *count_cols, "*"
    )


def train_als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ALS on all valid ratings and return the factor vectors."""
    ratings = Dataset(spark, data_dir).ratings
    log.info("%d invalid ratings are set aside", ratings.filter(~is_valid()).count())
    return train_als(ratings).vectors()


def train_implicit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return implicit-feedback ALS vectors, treating each rating as an interaction."""
    model = train_als(Dataset(spark, data_dir).ratings, AlsSettings(implicit=True))
    return model.vectors().withColumnRenamed("n_ratings", "n_links")


def als_warm_start(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain ALS with a warm start from the saved movie vectors.

    Rerunning with the same ``output_dir`` resumes after the last completed iteration.
    """
    dataset = Dataset(spark, data_dir)
    output_path = output_folder(spark, output_dir)
    model = continue_als(
        dataset.ratings, dataset.movie_factors, f"{output_path}/iterations"
    )
    model_store.save_model(model, f"{output_path}/model")
    return explode_vectors(model.vectors())


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and movie biases as a baseline predictor without latent factors."""
    return fit_biases(Dataset(spark, data_dir).ratings)


def train_and_promote_if_better(
    ratings: DataFrame,
    model_dir: str,
    holdout_start: int = PROMOTION_HOLDOUT_START,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on ratings before ``holdout_start`` and promote the model if it lowers holdout RMSE.

    The new model is saved either way. The single-row report is also appended to the
    ``challenges`` table in the model directory.
    """
    spark = ratings.sparkSession
    champion = model_store.load_model(spark, model_dir)
    valid_ratings = ratings.filter(is_valid())
    is_recent = is_rated_since(holdout_start)
    challenger = train_als(valid_ratings.filter(~is_recent), settings)
    version = model_store.stage_model(challenger, model_dir)

    # Replace the timestamp with a boolean flag to reduce the shuffle size.
    holdout_df = score_pairs(champion, valid_ratings.filter(is_recent), keep_cold=True)
    holdout_df = holdout_df.selectExpr(
        *USER_MOVIE_KEY, "rating", "true AS held_out", "score AS saved_score"
    )
    train_df = valid_ratings.filter(~is_recent).selectExpr(
        *USER_MOVIE_KEY, "rating", "false AS held_out"
    )
    combined_df = train_df.unionByName(
        materialize(holdout_df), allowMissingColumns=True
    )
    is_holdout = F.col("held_out")
    has_both_scores = F.col("saved_score").isNotNull() & F.col("score").isNotNull()
    saved_rmse = _rmse_where(has_both_scores, F.col("saved_score"))
    new_rmse = _rmse_where(has_both_scores)
    report = score_pairs(challenger, combined_df, keep_cold=True).agg(
        F.count_if(~is_holdout).alias("n_train"),
        F.count_if(is_holdout).alias("n_holdout"),
        F.count_if(has_both_scores).alias("n_compared"),
        saved_rmse.alias("saved_rmse"),
        new_rmse.alias("new_rmse"),
        _rmse_where(~is_holdout).alias("train_rmse"),
        F.coalesce(new_rmse < saved_rmse, F.lit(False)).alias("promoted"),
        F.lit(version).alias("version"),
    )
    report = Table(spark, f"{model_dir}/challenges").append(report)
    if report.first().promoted:
        model_store.promote_model(spark, model_dir, version)
    return report


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new model and promote it if it outperforms the saved one on the latest ratings."""
    dataset = Dataset(spark, data_dir)
    model_dir = f"{output_folder(spark, output_dir)}/model"
    model_store.save_model_if_absent(dataset.model, model_dir)
    return train_and_promote_if_better(dataset.ratings, model_dir).drop("version")
