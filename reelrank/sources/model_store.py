"""Save and load versioned models.

A model directory contains one subdirectory per version and a manifest that points to the served
version. Versions use MLlib's layout, and the output of ``ALSModel.save`` can be loaded directly.
"""

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.model import FactorModel, to_single_precision, create_metadata
from reelrank.sources import folders
from reelrank.sources.table import ManifestLog

log = logging.getLogger(__name__)

# Subdirectories of a saved model, named as in MLlib.
METADATA = "metadata"
USER_VECTORS = "userFactors"
MOVIE_VECTORS = "itemFactors"


class ModelNotFound(FileNotFoundError):
    """The model directory is missing or incomplete."""


class ModelSaveFailed(OSError):
    """The model could not be written; the served model is unchanged."""


def stage_model(model: FactorModel, path: str) -> str:
    """Write ``model`` as a new version without promoting it, and return the version name."""
    spark = model.users.sparkSession
    version = f"model-{uuid.uuid4().hex}"
    metadata_json = json.dumps(model.metadata or create_metadata(spark, model.rank))
    try:
        for subdir, vectors in (
            (USER_VECTORS, model.users),
            (MOVIE_VECTORS, model.movies),
        ):
            float_vectors = to_single_precision(vectors.select("id", "features"))
            float_vectors.write.parquet(f"{path}/{version}/{subdir}")
        folders.create_text(
            spark, f"{path}/{version}/{METADATA}/part-00000", metadata_json + "\n"
        )
    except Exception as error:
        raise ModelSaveFailed(f"Could not save the model to {path}") from error
    return version


def promote_model(spark: SparkSession, path: str, version: str) -> None:
    """Atomically make a staged model the served version."""
    _require_parts(spark, f"{path}/{version}", _has_data)
    ManifestLog(spark, path).publish({"version": version})


def save_model(model: FactorModel, path: str) -> str:
    """Stage and promote ``model`` at ``path``, and return the new version name."""
    version = stage_model(model, path)
    promote_model(model.users.sparkSession, path, version)
    return version


def save_model_if_absent(model: FactorModel, path: str) -> None:
    """Save ``model`` unless ``path`` already has a served version."""
    if served_version(model.users.sparkSession, path) is None:
        save_model(model, path)


def served_version(spark: SparkSession, path: str) -> str | None:
    manifest = ManifestLog(spark, path).latest()
    return manifest["version"] if manifest else None


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of all versions except the served one, for a retention job to delete."""
    versions = {
        name
        for name in folders.names_descending(spark, path)
        if name.startswith("model-")
    }
    return [
        f"{path}/{name}" for name in sorted(versions - {served_version(spark, path)})
    ]


def load_model(
    spark: SparkSession, path: str, version: str | None = None
) -> FactorModel:
    """Load ``version`` from ``path``, defaulting to the served one. Raises ``ModelNotFound``."""
    version = version or served_version(spark, path)
    folder = f"{path}/{version}" if version else str(path)
    # Without a manifest, only Spark's _SUCCESS markers show that the save completed.
    _require_parts(spark, folder, _has_data if version else _has_committed_data)

    def read_vectors(subdir: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{subdir}").select(
            F.col("id").cast("long"), "features"
        )

    metadata = json.loads(
        folders.read_text(spark, _find_data_file(spark, f"{folder}/{METADATA}"))
    )
    return FactorModel(
        read_vectors(USER_VECTORS), read_vectors(MOVIE_VECTORS), metadata
    )


def find_model(spark: SparkSession, path: str) -> FactorModel | None:
    """Return the served model, or None if it is missing or partially written.

    Other load errors propagate so that they are not masked by an expensive retrain.
    """
    try:
        return load_model(spark, path)
    except ModelNotFound as error:
        log.info("%s", error)
        return None


def _find_data_file(spark: SparkSession, folder: str) -> str | None:
    names = folders.names_descending(spark, folder)
    return next(
        (f"{folder}/{name}" for name in names if name.startswith("part-")), None
    )


def _has_data(spark: SparkSession, folder: str) -> bool:
    return _find_data_file(spark, folder) is not None


def _has_committed_data(spark: SparkSession, folder: str) -> bool:
    return _has_data(spark, folder) and folders.exists(spark, f"{folder}/_SUCCESS")


def _require_parts(spark: SparkSession, folder: str, is_complete) -> None:
    subdirs = (METADATA, USER_VECTORS, MOVIE_VECTORS)
    missing = [
        subdir for subdir in subdirs if not is_complete(spark, f"{folder}/{subdir}")
    ]
    if missing:
        raise ModelNotFound(
            f"No complete model in {folder}: it lacks {', '.join(missing)}"
        )
