"""Export a model in the format read by MLlib's ``ALSModel.load``.

The format uses 32-bit ids. Ids within that range are stored unchanged. The rest get surrogate ids,
which the export's ``substitutes`` table maps back to the originals.
"""

import json
from itertools import count

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.model import FactorModel, to_single_precision, create_metadata
from reelrank.operators.ranking import top_k
from reelrank.sources import folders
from reelrank.sources.model_store import METADATA, MOVIE_VECTORS, USER_VECTORS
from reelrank.sources.scratch import materialize, scratch_scope

SURROGATE_IDS_DIR = "substitutes"

# The MLlib model class and the params it accepts.
_MODEL_CLASS = "org.apache.spark.ml.recommendation.ALSModel"
_MODEL_SETTINGS = {
    "userCol",
    "itemCol",
    "predictionCol",
    "coldStartStrategy",
    "blockSize",
}

# Surrogate ids are rehashed on collision, so half of the 32-bit id space must stay unused.
_MAX_IDS = 1 << 31


def export_for_mllib(
    model: FactorModel, path: str, allow_surrogate_ids: bool = True
) -> None:
    """Export ``model`` to a new directory at ``path``.

    If ``allow_surrogate_ids`` is False, an id outside the 32-bit range raises ``ValueError``.
    """
    spark = model.users.sparkSession
    with scratch_scope(spark):
        ids = model.vectors().select(
            "side", F.col("id").try_cast("int").alias("stored_id"), "id"
        )
        overflow_ids = ids.filter("stored_id IS NULL")
        if not allow_surrogate_ids and (row := overflow_ids.first()):
            raise ValueError(
                f"MLlib holds 32-bit ids, and {row.side} id {row.id} does not fit."
            )
        if max(model.users.count(), model.movies.count()) > _MAX_IDS:
            raise ValueError("The model has too many ids for MLlib's 32 bits.")
        _assign_surrogate_ids(overflow_ids, ids.dropna()).write.parquet(
            f"{path}/{SURROGATE_IDS_DIR}"
        )

    sides = ("user", model.users, USER_VECTORS), ("movie", model.movies, MOVIE_VECTORS)
    for side, vectors, subdir in sides:
        joined = vectors.join(_read_surrogate_ids(spark, path, side), "id", "left")
        stored_vectors = joined.selectExpr(
            "coalesce(stored_id, int(id)) AS id", "features"
        )
        to_single_precision(stored_vectors).write.parquet(f"{path}/{subdir}")
    # Write the metadata last so that an interrupted export cannot be loaded.
    folders.create_text(
        spark, f"{path}/{METADATA}/part-00000", json.dumps(_metadata(model)) + "\n"
    )
    folders.create_text(spark, f"{path}/{METADATA}/_SUCCESS", "")


def load_export(spark: SparkSession, path: str) -> tuple[ALSModel, FactorModel]:
    """Load the MLlib model and its ``id, stored_id, features`` vectors, restoring original ids."""
    als_model = ALSModel.load(path)

    def restore_ids(side: str, vectors: DataFrame) -> DataFrame:
        stored_vectors = vectors.withColumnRenamed("id", "stored_id")
        joined = stored_vectors.join(
            _read_surrogate_ids(spark, path, side), "stored_id", "left"
        )
        return joined.select(
            F.coalesce("id", "stored_id").alias("id"), "stored_id", "features"
        )

    users = restore_ids("user", als_model.userFactors)
    movies = restore_ids("movie", als_model.itemFactors)
    return als_model, FactorModel(users, movies)


def _read_surrogate_ids(spark: SparkSession, path: str, side: str) -> DataFrame:
    reader = spark.read.schema("side string, stored_id int, id bigint")
    return (
        reader.parquet(f"{path}/{SURROGATE_IDS_DIR}")
        .filter(F.col("side") == side)
        .drop("side")
    )


def _assign_surrogate_ids(pending_ids: DataFrame, reserved_ids: DataFrame) -> DataFrame:
    """Hash each pending id to a surrogate id that is unique per side, rehashing on collision."""
    key_cols = ["side", "stored_id"]
    assigned = pending_ids.limit(0)
    for attempt in count():
        if pending_ids.isEmpty():
            return assigned
        candidates = pending_ids.withColumn("stored_id", F.hash("id", F.lit(attempt)))
        available = candidates.join(
            reserved_ids.unionByName(assigned), key_cols, "left_anti"
        )
        newly_assigned = materialize(top_k(available, 1, ["id"], key_cols).drop("rank"))
        assigned = assigned.unionByName(newly_assigned)
        pending_ids = materialize(
            pending_ids.join(newly_assigned, ["side", "id"], "left_anti")
        )


def _metadata(model: FactorModel) -> dict:
    metadata = create_metadata(model.users.sparkSession, model.rank) | model.metadata
    for key in ("paramMap", "defaultParamMap"):
        params = metadata[key] or {}
        metadata[key] = {
            name: params[name] for name in params if name in _MODEL_SETTINGS
        }
    return metadata | {"class": _MODEL_CLASS}
