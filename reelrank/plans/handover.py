"""Export of the saved model in MLlib format, for Spark applications without this library."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.operators.skew import skew_join
from reelrank.sources.dataset import Dataset
from reelrank.sources.mllib_export import export_for_mllib, load_export
from reelrank.sources.scratch import materialize, output_folder

log = logging.getLogger(__name__)


def audit_export(ratings: DataFrame, path: str) -> DataFrame:
    """Return every exported vector with the count and mean of MLlib's scores for its ratings."""
    als_model, model = load_export(ratings.sparkSession, path)
    # Aggregate duplicate pairs first, because MLlib's own joins do not handle hot keys.
    pairs = materialize(ratings.groupBy(*USER_MOVIE_KEY).agg(F.count("*").alias("_n")))
    for side, vectors in (("user", model.users), ("movie", model.movies)):
        id_mapping = materialize(
            vectors.selectExpr(f"id AS {side}_id", f"stored_id AS _{side}")
        )
        pairs = skew_join(pairs, id_mapping, f"{side}_id").drop(f"{side}_id")
    input_columns = {
        als_model.getUserCol(): F.col("_user"),
        als_model.getItemCol(): F.col("_movie"),
    }
    scored = als_model.transform(
        pairs.withColumns(input_columns), {als_model.predictionCol: "_score"}
    )
    unpivoted = scored.selectExpr(
        "stack(2, 'user', _user, 'movie', _movie) AS (side, stored_id)", "_n", "_score"
    )
    score_stats = unpivoted.groupBy("side", "stored_id").agg(
        F.sum("_n").alias("n_scored"),
        F.expr("sum(_n * double(_score)) / sum(_n) AS mean_score"),
    )
    audited = (
        model.vectors()
        .join(score_stats, ["side", "stored_id"], "left")
        .fillna(0, "n_scored")
    )
    return audited.select(
        "side", "id", "stored_id", "features", "n_scored", "mean_score"
    )


def export_standard_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    substitutes: bool = True,
) -> DataFrame:
    """Export the saved model to a new directory in MLlib format, and score the ratings with it."""
    data = Dataset(spark, data_dir)
    path = f"{output_folder(spark, output_dir)}/mllib-model-{uuid.uuid4().hex}"
    export_for_mllib(data.model_with_metadata(), path, substitutes)
    log.info("Exported the model to %s", path)
    return audit_export(data.ratings, path)
