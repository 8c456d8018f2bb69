"""Jobs that ingest delivered CSV files and merge them into the stored tables.

Invalid lines never fail a job and are never dropped: they are quarantined with a rejection reason.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions.ratings import USER_MOVIE_KEY, RATING_COLUMNS
from reelrank.operators import lines
from reelrank.operators.catalog import deduplicate_movies
from reelrank.operators.history import current_ratings, detect_rating_changes
from reelrank.operators.skew import skew_join
from reelrank.sources import deliveries, exports, schemas
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import cached, materialize, output_folder, scratch_path
from reelrank.sources.table import Table


def _cache_parsed_lines(parsed: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache parsed lines for reuse, keeping the raw text only for rejected lines."""
    rejected_text = F.when(F.col("status") == lines.REJECTED, F.col("line"))
    return cached(parsed.withColumn("line", rejected_text))


def _publish(parsed: DataFrame, table_dir: str) -> DataFrame:
    spark = parsed.sparkSession
    with _cache_parsed_lines(parsed) as cached_lines:
        Table(spark, f"{table_dir}_quarantine").replace(lines.rejected(cached_lines))
        return Table(spark, table_dir).replace(lines.accepted(cached_lines))


def load_rating_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Rebuild the ``ratings`` and ``ratings_quarantine`` tables from the files in ``input_dir``."""
    parsed = lines.parse_rating_lines(
        deliveries.read_lines(spark, input_dir).drop("line_no")
    )
    return _publish(parsed, f"{output_dir}/ratings")


def load_movie_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Rebuild the ``movies`` and ``movies_quarantine`` tables from the files in ``input_dir``."""
    parsed = lines.parse_movie_lines(
        deliveries.read_lines(spark, input_dir).drop("line_no")
    )
    return _publish(parsed, f"{output_dir}/movies")


def _quarantine(parsed: DataFrame, table: Table) -> None:
    """Quarantine rejected lines, skipping those already quarantined from the same file."""
    quarantine = Table(table.spark, f"{table.path}_quarantine")
    rejected = lines.rejected(parsed)
    if quarantine.exists():
        digest = F.md5(F.concat_ws("\n", "file_name", "line")).alias("digest")
        existing = materialize(quarantine.read().select(digest).distinct())
        rejected = skew_join(
            rejected.select("*", digest), existing, "digest", "left_anti"
        )
    quarantine.append(rejected.drop("digest"))


def merge_rating_lines(raw_lines: DataFrame, table: Table) -> DataFrame:
    """Upsert lines into a current ratings table and return the written rows with their ``change``.

    The latest rating per user and movie is kept, with ties broken by the higher rating, so the
    merge is idempotent and independent of delivery order.
    """
    with _cache_parsed_lines(lines.parse_rating_lines(raw_lines)) as parsed:
        _quarantine(parsed, table)
        incoming = materialize(current_ratings(lines.accepted(parsed)))
    changes = materialize(
        detect_rating_changes(incoming, table.read(if_absent=incoming.schema))
    )
    table.upsert(changes.select(RATING_COLUMNS), USER_MOVIE_KEY)
    return changes


def merge_movie_lines(raw_lines: DataFrame, table: Table) -> DataFrame:
    """Upsert lines into a catalog table and return the written rows with their ``change``.

    The last accepted line per movie is kept, by file name and then line number. No rows are deleted.
    """
    entry = F.struct("title", "genres")
    latest_entry = F.max_by(entry, F.struct("file_name", "line_no")).alias("entry")
    with _cache_parsed_lines(lines.parse_movie_lines(raw_lines)) as parsed:
        _quarantine(parsed, table)
        incoming = materialize(
            lines.accepted(parsed).groupBy("movie_id").agg(latest_entry)
        )
    stored = table.read(if_absent=schemas.MOVIES).select(
        "movie_id", entry.alias("stored")
    )
    joined = incoming.join(stored, "movie_id", "left")
    changes = materialize(joined.filter(~F.col("entry").eqNullSafe(F.col("stored"))))
    table.upsert(changes.select("movie_id", "entry.*"), ["movie_id"])
    change_type = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    return changes.select("movie_id", "entry.*", change_type.alias("change"))


def _with_change_type(
    snapshot: DataFrame, changes: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Apply ``changes`` to the pre-merge ``snapshot`` and label each row with its ``change``."""
    if limits.fits_broadcast(changes.select(key_cols)):
        # Reads the small change set twice, but avoids the table shuffle that a full join needs.
        unchanged = snapshot.join(changes, key_cols, "left_anti")
        return unchanged.withColumn("change", F.lit("kept")).unionByName(changes)
    is_changed = F.col("change").isNotNull()
    value_cols = [
        F.when(is_changed, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in snapshot.drop(*key_cols).columns
    ]
    joined = snapshot.alias("old").join(changes.alias("new"), key_cols, "full")
    return joined.select(*key_cols, *value_cols, "change").fillna("kept", "change")


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived rating files into a typed table and quarantine invalid lines."""
    staging_dir = scratch_path(spark, "deliveries")
    deliveries.restore_files(Dataset(spark, data_dir).rating_lines, staging_dir)
    return load_rating_files(spark, staging_dir, output_folder(spark, output_dir))


def ingest_movies_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived catalog files into a typed table, preserving embedded commas and quotes."""
    staging_dir = scratch_path(spark, "deliveries")
    deliveries.restore_files(Dataset(spark, data_dir).movie_lines, staging_dir)
    return load_movie_files(spark, staging_dir, output_folder(spark, output_dir))


def merge_rating_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the rating deliveries and return every current rating with its change type."""
    data = Dataset(spark, data_dir)
    table = Table(spark, f"{output_folder(spark, output_dir)}/current_ratings")
    if not table.exists():
        table.replace(current_ratings(data.ratings))
    snapshot = table.read()
    return _with_change_type(
        snapshot, merge_rating_lines(data.rating_lines, table), USER_MOVIE_KEY
    )


def merge_catalog_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the catalog deliveries and return each movie's title, genres and change type."""
    data = Dataset(spark, data_dir)
    table = Table(spark, f"{output_folder(spark, output_dir)}/catalog")
    if not table.exists():
        table.replace(deduplicate_movies(data.movies))
    snapshot = table.read()
    return _with_change_type(
        snapshot, merge_movie_lines(data.movie_lines, table), ["movie_id"]
    )


def export_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``ratings.csv`` for the nightly job, and return the rows as that job reads them."""
    path = f"{output_folder(spark, output_dir)}/ratings.csv"
    exports.write_ratings(Dataset(spark, data_dir).ratings, path)
    return exports.read_ratings(spark, path)


def export_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``movies.csv`` for the nightly job, and return the rows as that job reads them."""
    path = f"{output_folder(spark, output_dir)}/movies.csv"
    exports.write_movies(Dataset(spark, data_dir).movies, path)
    return exports.read_movies(spark, path)
