"""The factor model: one vector per user and per movie, whose dot product predicts a rating."""

import time
import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor tables, each with columns ``id`` and ``features`` and one row per id.

    Unlike MLlib's ``ALSModel``, this supports 64-bit ids. ``metadata`` follows MLlib's format.
    """

    users: DataFrame
    movies: DataFrame
    metadata: dict = field(default_factory=dict)

    @cached_property
    def rank(self) -> int:
        """Number of latent factors, read from the metadata or else inferred from a vector."""
        return (
            self.metadata.get("rank")
            or get_vector_length(self.movies)
            or get_vector_length(self.users)
        )

    def setting(self, name: str):
        """Return a model parameter's value, falling back to its default and then to None."""
        params = self.metadata.get("paramMap") or {}
        defaults = self.metadata.get("defaultParamMap") or {}
        return params.get(name, defaults.get(name))

    def vectors(self) -> DataFrame:
        """Return the union of the user and movie factors, labelled by ``side``."""
        return union_sides(self.users, self.movies)

    def described_vectors(self) -> DataFrame:
        """Return ``vectors`` with the model parameters that downstream consumers need."""

        def setting_literal(name: str) -> Column:
            return F.lit(self.setting(name)).cast("string")

        id_column = F.when(
            F.col("side") == "user", setting_literal("userCol")
        ).otherwise(setting_literal("itemCol"))
        return self.vectors().withColumns(
            {
                "model_rank": F.lit(self.rank),
                "id_column": id_column,
                "score_column": setting_literal("predictionCol"),
                "cold_start": setting_literal("coldStartStrategy"),
            }
        )

    def extended_with(self, additions: "FactorModel") -> "FactorModel":
        """Return a model with ``additions`` appended; their ids must not already be present."""

        def union_factors(existing: DataFrame, added: DataFrame) -> DataFrame:
            return existing.select("id", "features").union(
                added.select("id", "features")
            )

        return FactorModel(
            union_factors(self.users, additions.users),
            union_factors(self.movies, additions.movies),
            self.metadata,
        )


def get_vector_length(vectors: DataFrame) -> int:
    """Return the length of the ``features`` arrays, or 0 if the table is empty."""
    row = vectors.select(F.size("features")).first()
    return row[0] if row else 0


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union a user table and a movie table, adding a leading ``side`` column."""
    return users.select(F.lit("user").alias("side"), "*").unionByName(
        movies.select(F.lit("movie").alias("side"), "*")
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode fitted vectors to one row per element: key columns plus ``pos, value, n_ratings``."""
    key_cols = vectors.drop("features", "n_ratings").columns
    return vectors.select(
        *key_cols, F.posexplode("features").alias("pos", "value"), "n_ratings"
    )


def to_single_precision(vectors: DataFrame) -> DataFrame:
    """Cast ``features`` to single precision for storage and serving."""
    return vectors.withColumn("features", F.col("features").cast("array<float>"))


def create_metadata(spark: SparkSession, rank: int, **settings) -> dict:
    """Build metadata for a new model, using the current timestamp."""
    return {
        "class": "reelrank.FactorModel",
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": spark.version,
        "uid": f"model_{uuid.uuid4().hex[:12]}",
        "rank": rank,
        "paramMap": {"userCol": "user_id", "itemCol": "movie_id", **settings},
        "defaultParamMap": {"predictionCol": "score", "coldStartStrategy": "drop"},
    }
