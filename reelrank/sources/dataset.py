"""Read input tables from a data directory, where each is a ``<name>.parquet`` file or directory."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelrank.model import FactorModel
from reelrank.sources import folders, schemas

# 2023-01-01T00:00:00Z: default creation time of the saved model, and its training data cutoff.
MODEL_SAVED_AT = 1_672_531_200

# Micro-batch input size per cluster core.
STREAM_BYTES_PER_CORE = 256 * 1024 * 1024


def file_stream(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader that limits micro-batch size and accepts files of any age."""
    batch_bytes = spark.sparkContext.defaultParallelism * STREAM_BYTES_PER_CORE
    reader = spark.readStream.schema(schema)
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def _table_property(name: str) -> property:
    return property(lambda dataset: dataset.read(name))


class Dataset:
    """Lazy access to the tables in a data directory. Only tables that a job uses need to exist."""

    ratings = _table_property("ratings")
    movies = _table_property("movies")
    target_users = _table_property("target_users")
    rating_lines = _table_property("rating_lines")
    movie_lines = _table_property("movie_lines")
    user_factors = _table_property("user_factors")
    movie_factors = _table_property("movie_factors")
    requests = _table_property("rec_requests")
    responses = _table_property("search_responses")
    service_replies = _table_property("search_service")
    live_ratings = _table_property("live_ratings")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.BY_TABLE[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = file_stream(self.spark, schemas.BY_TABLE[name])
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def model(self) -> FactorModel:
        """The saved model without its metadata, which is not needed for scoring."""
        return FactorModel(self.user_factors, self.movie_factors)

    def metadata(self) -> dict:
        return json.loads(self.read("model_metadata").first().line)

    def model_with_metadata(self) -> FactorModel:
        return FactorModel(self.user_factors, self.movie_factors, self.metadata())
