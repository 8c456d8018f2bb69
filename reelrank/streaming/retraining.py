"""Serve requests while retraining the model on incoming ratings.

Two independent queries share an output directory. The training query appends ratings to
``rating_history`` and publishes new model versions to ``model``, each with precomputed
recommendations. The serving query looks up the active version at the start of each micro-batch.
Promotion is atomic and keeps earlier versions, so serving never blocks and has no downtime.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.ratings import RATING_COLUMNS, is_valid
from reelrank.model import FactorModel
from reelrank.operators import requests as forms
from reelrank.operators.als import AlsSettings, train_als
from reelrank.operators.catalog import attach_titles
from reelrank.operators.recommend import top_k_unseen
from reelrank.sources import model_store
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import cached, output_folder
from reelrank.sources.table import Table
from reelrank.streaming.requests import ANSWERS_SCHEMA, deduplicate_request_stream
from reelrank.streaming.runner import run_queries_concurrently, start_foreach_batch

LIVE_ANSWERS_SCHEMA = f"{ANSWERS_SCHEMA}, model_generation int"


def release_model(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, output_dir: str
) -> None:
    """Stage a model, precompute recommendations excluding pairs in ``ratings``, and promote it."""
    spark = ratings.sparkSession
    model_dir = f"{output_dir}/model"
    version = model_store.stage_model(model, model_dir)
    recommendations = top_k_unseen(
        model, ratings, movies, k=forms.DEFAULT_LIST_LENGTHS.longest
    )
    Table(spark, f"{model_dir}/{version}/lists").replace(recommendations)
    model_store.promote_model(spark, model_dir, version)


def start_retraining(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    interval: str | None = None,
    min_growth: float = 0.1,
    settings: AlsSettings = AlsSettings(),
) -> StreamingQuery:
    """Store ratings, and retrain once the valid count has grown by more than ``min_growth``.

    Growth is relative to the active model. Each model's metadata records its training set size and
    ``generation``, so a replayed batch retrains only if its model was not released.
    """

    def append_and_retrain(batch: DataFrame, batch_id: int) -> None:
        history_table = Table(batch.sparkSession, f"{output_dir}/rating_history")
        batch_count = history_table.append(batch, batch_id).agg(F.count_if(is_valid()))
        count_table = Table(batch.sparkSession, f"{output_dir}/valid_rating_count")
        total = (
            count_table.read(if_absent="n bigint")
            .union(batch_count)
            .agg(F.sum("n").alias("n"))
        )
        n_valid = count_table.replace(total, batch_id).first().n
        active_model = model_store.find_model(batch.sparkSession, f"{output_dir}/model")
        active_metadata = active_model.metadata if active_model else {}
        if n_valid > active_metadata.get("nRatings", 0) * (1 + min_growth):
            history = history_table.read()
            model = train_als(history, settings)
            lineage = {
                "nRatings": n_valid,
                "generation": active_metadata.get("generation", 0) + 1,
            }
            new_model = replace(model, metadata=model.metadata | lineage)
            release_model(new_model, history, movies, output_dir)

    return start_foreach_batch(
        ratings, append_and_retrain, f"{output_dir}/checkpoints/retraining", interval
    )


def start_live_serving(
    requests: DataFrame, movies: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Write the active model's responses to ``live_answers`` and outcomes to ``live_requests``."""
    model_dir = f"{output_dir}/model"

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = model_store.served_version(spark, model_dir)
        user_vectors = model_store.load_model(spark, model_dir, version).users
        with cached(batch) as cached_batch:
            outcomes = forms.with_outcome(cached_batch, user_vectors).withColumn(
                "version", F.lit(version)
            )
            outcomes = Table(spark, f"{output_dir}/live_requests").append(
                outcomes, batch_id
            )
        # Serve a replayed batch from the model version recorded in its logged outcomes.
        logged_row = outcomes.first()
        if logged_row is None:
            return
        metadata = model_store.load_model(spark, model_dir, logged_row.version).metadata
        recommendations = Table(spark, f"{model_dir}/{logged_row.version}/lists").read()
        responses = attach_titles(forms.answer(outcomes, recommendations), movies).drop(
            "genres"
        )
        responses = responses.withColumn(
            "model_generation", F.lit(metadata.get("generation", 0))
        )
        Table(spark, f"{output_dir}/live_answers").append(responses, batch_id)

    checkpoint_dir = f"{output_dir}/checkpoints/live_serving"
    return start_foreach_batch(
        deduplicate_request_stream(requests), serve_batch, checkpoint_dir, interval
    )


def stream_retrain_and_swap_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    serve_every: str | None = None,
    train_every: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Serve each request from the active model version while retraining runs concurrently.

    The saved model is generation 0. The training query reads ``ratings``, plus ``live_ratings`` if
    present. With trigger intervals such as ``"10 seconds"`` and ``"6 hours"`` the job runs until
    its queries are stopped; without them it ends once both have processed all available input.
    """
    data = Dataset(spark, data_dir)
    job_dir = output_folder(spark, output_dir)
    if model_store.served_version(spark, f"{job_dir}/model") is None:
        release_model(data.model, data.ratings, data.movies, job_dir)
    ratings = data.stream("ratings")
    if data.has("live_ratings"):
        ratings = ratings.union(data.stream("live_ratings").select(RATING_COLUMNS))
    run_queries_concurrently(
        lambda: start_live_serving(
            data.stream("rec_requests"), data.movies, job_dir, serve_every
        ),
        lambda: start_retraining(
            ratings, data.movies, job_dir, train_every, settings=settings
        ),
    )
    return Table(spark, f"{job_dir}/live_answers").read(if_absent=LIVE_ANSWERS_SCHEMA)
