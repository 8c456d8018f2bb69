"""Read and write well-formed CSV exports of the ratings and the catalog.

An input path can be a CSV file, a directory of CSV files, or a directory written by this module.
Each write adds a version to that directory, and reads use the latest complete version.

Use ``deliveries`` for external files that may contain malformed lines.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources import schemas
from reelrank.sources.table import ManifestLog

# CSV header columns for each export type.
RATINGS_HEADER = ("userId", "movieId", "rating", "timestamp")
MOVIES_HEADER = ("movieId", "title", "genres")

_RATINGS_CSV_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"
_MOVIES_CSV_SCHEMA = "movieId bigint, title string, genres string"
_USERS_CSV_SCHEMA = "userId bigint"

# Escape quotes by doubling and preserve whitespace. Spark's defaults use a backslash and trim.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def as_ratings(
    df: DataFrame,
    user_col: str = "userId",
    movie_col: str = "movieId",
    rating_col: str = "rating",
    ts_col: str | None = "timestamp",
) -> DataFrame:
    """Rename and cast columns to the ratings schema; values that cannot be cast become null."""
    return df.select(
        F.col(user_col).try_cast("long").alias("user_id"),
        F.col(movie_col).try_cast("long").alias("movie_id"),
        F.col(rating_col).try_cast("double").alias("rating"),
        (F.col(ts_col) if ts_col else F.lit(None)).try_cast("long").alias("ts"),
    )


def as_movies(
    df: DataFrame,
    movie_col: str = "movieId",
    title_col: str = "title",
    genres_col: str = "genres",
) -> DataFrame:
    """Rename and cast columns to the movies schema; ids that cannot be cast become null."""
    return df.select(
        F.col(movie_col).try_cast("long").alias("movie_id"),
        F.col(title_col).cast("string").alias("title"),
        F.col(genres_col).cast("string").alias("genres"),
    )


def _read_csv(
    spark: SparkSession, path: str, schema: str, infer: bool, **options
) -> DataFrame:
    if manifest := ManifestLog(spark, path).latest():
        path = f"{path}/{manifest['version']}"
    reader = spark.read.options(**_CSV_OPTIONS, **options)
    if infer:
        return reader.csv(path, inferSchema=True)
    # Fail if the header does not match the schema instead of mapping columns by position.
    return reader.csv(path, schema, enforceSchema=False)


def read_ratings(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a ratings export. ``infer`` allows any column order but requires an extra scan."""
    return as_ratings(_read_csv(spark, path, _RATINGS_CSV_SCHEMA, infer))


def read_movies(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a catalog export. ``infer`` allows any column order but requires an extra scan."""
    # With Spark's default nullValue, a quoted empty title would also be read as null.
    return as_movies(
        _read_csv(
            spark, path, _MOVIES_CSV_SCHEMA, infer, multiLine=True, nullValue="\0null"
        )
    )


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read user ids from a single-column ``.csv`` export, or from Parquet for any other path."""
    if path.endswith(".csv"):
        return _read_csv(spark, path, _USERS_CSV_SCHEMA, False).toDF("user_id")
    return spark.read.schema(schemas.USERS).parquet(path)


def _write(df: DataFrame, path: str) -> None:
    version = f"export-{uuid.uuid4().hex}"
    df.write.options(**_CSV_OPTIONS).csv(f"{path}/{version}")
    ManifestLog(df.sparkSession, path).publish({"version": version})


def write_ratings(ratings: DataFrame, path: str) -> None:
    _write(
        ratings.select("user_id", "movie_id", "rating", "ts").toDF(*RATINGS_HEADER),
        path,
    )


def write_movies(movies: DataFrame, path: str) -> None:
    _write(movies.select("movie_id", "title", "genres").toDF(*MOVIES_HEADER), path)
