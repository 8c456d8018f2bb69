"""Movie catalog deduplication and joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import genre_set
from reelrank.operators.skew import skew_join


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Deduplicate deterministically to one ``movie_id, title, genres`` row per non-null id."""
    entry = F.max(F.struct("title", "genres")).alias("entry")
    valid_movies = movies.filter(F.col("movie_id").isNotNull())
    return valid_movies.groupBy("movie_id").agg(entry).select("movie_id", "entry.*")


def movie_ids(movies: DataFrame) -> DataFrame:
    return movies.filter(F.col("movie_id").isNotNull()).select("movie_id").distinct()


def get_genre_sets(movies: DataFrame) -> DataFrame:
    """Return one ``movie_id, genre_set`` row per movie."""
    return deduplicate_movies(movies).select(
        "movie_id", genre_set("genres").alias("genre_set")
    )


def filter_catalog_vectors(vectors: DataFrame, movies: DataFrame) -> DataFrame:
    """Filter vectors to movies in the catalog, since only those can be recommended."""
    return vectors.join(movies.selectExpr("movie_id AS id"), "id", "left_semi")


def attach_titles(
    df: DataFrame, movies: DataFrame, how: str = "inner", costly: bool = True
) -> DataFrame:
    """Add ``title`` and ``genres``. An inner join drops rows whose movie is not in the catalog."""
    joined = skew_join(df, deduplicate_movies(movies), "movie_id", how, costly)
    return joined.select(*df.columns, "title", "genres")


def flag_in_catalog(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add a boolean ``listed`` column indicating whether the row's movie is in the catalog."""
    flags = movie_ids(movies).withColumn("listed", F.lit(True))
    joined = skew_join(df, flags, "movie_id", "left")
    return joined.withColumn("listed", F.col("listed").isNotNull())
