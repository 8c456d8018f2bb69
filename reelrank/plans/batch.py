"""Nightly batch job that reads CSV exports and recommends ten unseen movies per target user."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.ratings import is_valid
from reelrank.operators.als import AlsSettings
from reelrank.operators.catalog import attach_titles
from reelrank.operators.recommend import DEFAULT_TOP_K, top_k_unseen
from reelrank.plans.training import train_and_save
from reelrank.sources import exports, model_store
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize, output_folder, scratch_path
from reelrank.sources.table import Table

log = logging.getLogger(__name__)


def run_batch(
    spark: SparkSession,
    ratings_csv: str,
    movies_csv: str,
    users_path: str,
    model_dir: str,
    output_dir: str,
    fraction: float = 1.0,
    k: int = DEFAULT_TOP_K,
    settings: AlsSettings = AlsSettings(),
    retrain: bool = False,
) -> DataFrame:
    """Load or train the model, then write each user's top ``k`` to the ``recommendations`` table.

    A training run quarantines invalid rows in ``invalid_ratings``, trains on 80% of a ``fraction``
    sample of the rest, and appends its row counts and error metrics to ``training_reports``. Seen
    movies are always derived from all ratings.
    """
    ratings = exports.read_ratings(spark, ratings_csv)
    movies = exports.read_movies(spark, movies_csv)
    model = None if retrain else model_store.find_model(spark, model_dir)
    if model is None:
        # Training scans the ratings several times; materialize them to parse the CSV only once.
        ratings = materialize(ratings)
        Table(spark, f"{output_dir}/invalid_ratings").replace(
            ratings.filter(~is_valid())
        )
        run = train_and_save(ratings, model_dir, fraction, settings=settings)
        report = Table(spark, f"{output_dir}/training_reports").append(run.report)
        log.info("Trained a model: %s", report.first().asDict())
        model = run.model
    recommendations = top_k_unseen(
        model, ratings, movies, exports.read_users(spark, users_path), k
    )
    return Table(spark, f"{output_dir}/recommendations").replace(
        attach_titles(recommendations, movies)
    )


def _run_on_exports(data: Dataset, output_dir: str, retrain: bool) -> DataFrame:
    export_dir = scratch_path(data.spark, "exports")
    exports.write_ratings(data.ratings, f"{export_dir}/ratings.csv")
    exports.write_movies(data.movies, f"{export_dir}/movies.csv")
    return run_batch(
        data.spark,
        ratings_csv=f"{export_dir}/ratings.csv",
        movies_csv=f"{export_dir}/movies.csv",
        users_path=data.path("target_users"),
        model_dir=f"{output_dir}/model",
        output_dir=output_dir,
        retrain=retrain,
    )


def batch_train_and_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nightly job from scratch: train, save and evaluate a model, then recommend."""
    return _run_on_exports(
        Dataset(spark, data_dir), output_folder(spark, output_dir), retrain=True
    )


def batch_recommend_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nightly job with the saved model, generating recommendations without retraining."""
    data = Dataset(spark, data_dir)
    target_dir = output_folder(spark, output_dir)
    model_store.save_model_if_absent(data.model, f"{target_dir}/model")
    return _run_on_exports(data, target_dir, retrain=False)
