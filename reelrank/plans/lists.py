"""Jobs that generate movie recommendations from the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import USER_MOVIE_KEY, is_rated_since
from reelrank.model import FactorModel
from reelrank.operators import recommend
from reelrank.operators.catalog import attach_titles
from reelrank.operators.diversify import recommend_diverse_unseen
from reelrank.operators.history import distinct_users, seen_pairs
from reelrank.operators.popularity import rank_movies_by_popularity, most_liked_unseen
from reelrank.operators.ranking import flatten_recommendations, nest_recommendations
from reelrank.operators.requests import DEFAULT_LIST_LENGTHS
from reelrank.operators.skew import skew_join
from reelrank.sources.dataset import MODEL_SAVED_AT, Dataset
from reelrank.sources.scratch import materialize, output_folder
from reelrank.sources.table import Table


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target user's top ten unseen catalog movies, with titles."""
    data = Dataset(spark, data_dir)
    recs = recommend.top_k_unseen(
        data.model, data.ratings, data.movies, data.target_users
    )
    return attach_titles(recs, data.movies)


def recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page's default list for each target user: the top six movies, rated or not.

    Movies not in the catalog are dropped after the limit, so a list can be short or have rank gaps.
    """
    data = Dataset(spark, data_dir)
    recs = recommend.recommend_movies(
        data.model, data.target_users, DEFAULT_LIST_LENGTHS.default
    )
    return attach_titles(recs, data.movies)


def recommend_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every user's top twelve movies as one array, enough to serve any page request."""
    model = Dataset(spark, data_dir).model
    recs = recommend.recommend_movies(model, None, DEFAULT_LIST_LENGTHS.longest)
    table = Table(spark, f"{output_folder(spark, output_dir)}/page_lists")
    return table.replace(nest_recommendations(recs, recommend.known_users(model)))


def page_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the page's precomputed lists to one row per user and rank, for joins and reports."""
    return flatten_recommendations(recommend_lists(spark, data_dir))


def recommend_unseen_all_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten unseen movies for every user in the model."""
    data = Dataset(spark, data_dir)
    table = Table(spark, f"{output_folder(spark, output_dir)}/unseen_movies")
    return table.replace(recommend.top_k_unseen(data.model, data.ratings, data.movies))


def approx_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate every user's top unseen movies, at a fraction of the cost of exact search."""
    data = Dataset(spark, data_dir)
    return recommend.approx_top_k_unseen(data.model, data.ratings, data.movies)


def recommend_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target user's top six unseen movies per genre."""
    data = Dataset(spark, data_dir)
    return recommend.top_k_unseen_per_genre(
        data.model,
        data.ratings,
        data.movies,
        data.target_users,
        DEFAULT_LIST_LENGTHS.default,
    )


def diversified_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per target user, diversified by genre."""
    data = Dataset(spark, data_dir)
    return recommend_diverse_unseen(
        data.model, data.ratings, data.movies, data.target_users
    )


def recommend_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen movies per target user, using the most liked for cold-start users."""
    data = Dataset(spark, data_dir)
    model = data.model
    ratings = data.ratings
    users = data.target_users
    popularity = rank_movies_by_popularity(ratings, data.movies)

    model_recs = recommend.top_k_unseen(model, ratings, data.movies, users)
    model_recs = skew_join(model_recs, popularity, "movie_id", costly=True)
    model_recs = model_recs.select(
        *recommend.RECOMMENDATION_COLUMNS, "n_fans", F.lit("model").alias("source")
    )

    cold_start_users = distinct_users(users).join(
        recommend.known_users(model), "user_id", "left_anti"
    )
    popular_recs = most_liked_unseen(
        popularity, ratings, cold_start_users, recommend.DEFAULT_TOP_K
    )
    popular_recs = popular_recs.withColumn("source", F.lit("popular"))
    return model_recs.unionByName(popular_recs, allowMissingColumns=True)


def unseen_lists(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return one row per user with an array of their top unseen movies.

    ``users`` must be distinct and defaults to all users in the model.
    """
    recs = recommend.top_k_unseen(model, ratings, movies, users)
    return nest_recommendations(
        recs, recommend.known_users(model) if users is None else users
    )


def refresh_recommendations(
    table: Table, model: FactorModel, ratings: DataFrame, movies: DataFrame, since: int
) -> DataFrame:
    """Incrementally refresh an ``unseen_lists`` table with ratings made at or after ``since``.

    Scores do not change, so only users who have rated a movie on their own list are recomputed.
    Returns ``user_id, movie_id, old_rank, new_rank, change`` for every rank that changed.
    """
    stored = flatten_recommendations(table.read())
    stale_pairs = seen_pairs(ratings.filter(is_rated_since(since))).join(
        stored, USER_MOVIE_KEY, "left_semi"
    )
    stale_users = materialize(distinct_users(stale_pairs))
    refreshed = flatten_recommendations(
        table.upsert(unseen_lists(model, ratings, movies, stale_users), ["user_id"])
    )

    old_ranks = stored.join(stale_users, "user_id", "left_semi").select(
        *USER_MOVIE_KEY, F.col("rank").alias("old_rank")
    )
    new_ranks = refreshed.select(*USER_MOVIE_KEY, F.col("rank").alias("new_rank"))
    change_type = (
        F.when(F.col("old_rank").isNull(), "added")
        .when(F.col("new_rank").isNull(), "removed")
        .otherwise("moved")
    )
    changes = old_ranks.join(new_ranks, USER_MOVIE_KEY, "full").filter(
        ~F.col("old_rank").eqNullSafe(F.col("new_rank"))
    )
    return changes.withColumn("change", change_type)


def refresh_changed_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: int = MODEL_SAVED_AT,
) -> DataFrame:
    """Update the stored unseen lists with the ratings made since the model was saved."""
    data = Dataset(spark, data_dir)
    table = Table(spark, f"{output_folder(spark, output_dir)}/unseen_lists")
    if not table.exists():
        table.replace(
            unseen_lists(
                data.model, data.ratings.filter(~is_rated_since(since)), data.movies
            )
        )
    return refresh_recommendations(table, data.model, data.ratings, data.movies, since)
