"""Reports that profile the ratings and the saved model's coverage of them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import ratings as R
from reelrank.operators import catalog, graph
from reelrank.operators.history import filter_ratings_by_users, seen_pairs
from reelrank.operators.recommend import known_users
from reelrank.operators.skew import skew_join
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target users' ratings, with the catalog title and genres where available."""
    data = Dataset(spark, data_dir)
    history = filter_ratings_by_users(data.ratings, data.target_users)
    return catalog.attach_titles(history, data.movies, "left", costly=False)


def seen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movies each target user has seen, to exclude from recommendations."""
    data = Dataset(spark, data_dir)
    return seen_pairs(filter_ratings_by_users(data.ratings, data.target_users))


def unseen_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seen and unseen movies per user, to identify users with few candidates left."""
    data = Dataset(spark, data_dir)
    scorable_ids = data.movie_factors.selectExpr("id AS movie_id", "true AS scorable")
    catalog_movies = catalog.movie_ids(data.movies).join(
        scorable_ids, "movie_id", "left"
    )
    catalog_movies = materialize(catalog_movies.fillna(False, "scorable"))
    # Keep rows with a null movie_id so that users with only such rows are still counted.
    pairs = data.ratings.select(R.USER_MOVIE_KEY).dropna(subset="user_id").distinct()
    seen_counts = (
        skew_join(pairs, catalog_movies, "movie_id", "left", costly=True)
        .groupBy("user_id")
        .agg(
            F.count("movie_id").alias("n_seen"),
            F.count("scorable").alias("seen_listed"),
            F.count_if("scorable").alias("seen_scorable"),
        )
    )
    model_users = known_users(data.model).withColumn("known", F.lit(True))
    n_unseen_scorable = _row_count(catalog_movies.filter("scorable")) - F.col(
        "seen_scorable"
    )
    return (
        seen_counts.join(model_users, "user_id", "full")
        .fillna(0)
        .select(
            "user_id",
            "n_seen",
            (_row_count(catalog_movies) - F.col("seen_listed")).alias("n_unseen"),
            F.when(F.col("known"), n_unseen_scorable).otherwise(0).alias("n_scorable"),
        )
    )


def ratings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that fail each training data quality check; a row can fail several."""
    data = Dataset(spark, data_dir)
    row_checks = {
        "total": F.lit(True),
        "null_user": F.col("user_id").isNull(),
        "null_movie": F.col("movie_id").isNull(),
        "null_rating": F.col("rating").isNull(),
        "null_ts": F.col("ts").isNull(),
        "out_of_range": F.col("rating").isNotNull() & ~R.is_rating_in_range(),
        "off_grid": R.is_rating_in_range() & (F.col("rating") % 0.5 != 0),
    }
    # Scan once, then roll up from distinct rows to user-movie pairs to movies.
    distinct_rows = data.ratings.groupBy(*R.RATING_COLUMNS).agg(F.count("*").alias("n"))
    count_exprs = {
        name: F.when(condition, F.col("n")) for name, condition in row_checks.items()
    }
    count_exprs["repeated_row"] = F.col("n") - 1
    check_names = [*count_exprs, "repeated_pair", "unlisted_movie"]

    def sum_columns(names: list[str]) -> list[Column]:
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]

    pair_counts = (
        distinct_rows.withColumns(count_exprs)
        .groupBy(*R.USER_MOVIE_KEY)
        .agg(*sum_columns(check_names[:-2]))
    )
    pair_counts = pair_counts.withColumn(
        "repeated_pair", F.when(R.has_ids(), F.col("total") - 1)
    )
    movie_counts = pair_counts.groupBy("movie_id").agg(*sum_columns(check_names[:-1]))
    catalog_movies = catalog.movie_ids(data.movies).withColumn("listed", F.lit(True))
    n_unlisted = F.when(
        F.col("movie_id").isNotNull() & F.col("listed").isNull(), F.col("total")
    )
    profile = movie_counts.join(catalog_movies, "movie_id", "left").withColumn(
        "unlisted_movie", n_unlisted
    )
    return profile.agg(*sum_columns(check_names)).unpivot(
        [], check_names, "check_name", "n_rows"
    )


def model_staleness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings made since the model was saved, and the users and movies it does not cover."""
    data = Dataset(spark, data_dir)
    model = data.model_with_metadata()
    saved_ts = int(model.metadata["timestamp"] // 1000)
    valid_ratings = data.ratings.filter(R.is_valid())
    raters = valid_ratings.groupBy("user_id").agg(
        F.count_if(R.is_rated_since(saved_ts)).alias("n_newer")
    )
    users = raters.join(model.users, F.col("user_id") == F.col("id"), "full")
    catalog_ids = catalog.movie_ids(data.movies).toDF("id")
    model_movie_ids = model.movies.select("id")
    return users.agg(
        F.lit(model.metadata["uid"]).cast("string").alias("uid"),
        F.lit(model.rank).cast("int").alias("model_rank"),
        F.lit(saved_ts).cast("long").alias("saved_ts"),
        F.coalesce(F.sum("n_newer"), F.lit(0)).alias("n_newer_ratings"),
        F.count("id").alias("n_user_vectors"),
        _row_count(model_movie_ids).alias("n_movie_vectors"),
        F.count_if(F.col("id").isNull()).alias("n_cold_users"),
        F.count_if(F.col("id").isNotNull() & (F.col("n_newer") > 0)).alias(
            "n_stale_users"
        ),
        _row_count(catalog_ids.join(model_movie_ids, "id", "left_anti")).alias(
            "n_cold_movies"
        ),
        _row_count(model_movie_ids.join(catalog_ids, "id", "left_anti")).alias(
            "n_unlisted_movies"
        ),
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating counts, mean, stddev and time range for each catalog or rated movie."""
    data = Dataset(spark, data_dir)
    valid_ratings = data.ratings.filter(R.is_valid())
    stats = valid_ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("stddev_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    catalog_movies = catalog.deduplicate_movies(data.movies).selectExpr(
        "movie_id", "true AS in_catalog", "title"
    )
    joined = catalog_movies.join(stats, "movie_id", "full")
    return joined.fillna({"in_catalog": False, "n_ratings": 0, "n_users": 0})


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters for each genre, per year and across all years."""
    data = Dataset(spark, data_dir)
    dated_ratings = data.ratings.filter(R.is_valid() & F.col("ts").isNotNull())
    dated_ratings = dated_ratings.withColumn("year", F.year(R.to_utc_date(F.col("ts"))))
    with_genres = skew_join(
        dated_ratings, catalog.get_genre_sets(data.movies), "movie_id"
    )
    yearly_sketches = (
        with_genres.withColumn("genre", F.explode("genre_set"))
        .groupBy("genre", "year")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    periods = F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
    return (
        yearly_sketches.withColumn("period", periods)
        .groupBy("genre", "period")
        .agg(
            F.sum("n").alias("n_ratings"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_degree: int = 10
) -> DataFrame:
    """Return the rating graph's k-core: users and movies with enough ratings to fit ten factors."""
    return graph.compute_k_core(Dataset(spark, data_dir).ratings, min_degree)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; scores across components are meaningless."""
    return graph.find_connected_components(Dataset(spark, data_dir).ratings)
