"""Jobs for user similarity, movie similarity and recommendation explanations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.functions.vectors import rounded_sort_key, cosine, is_nonzero_vector
from reelrank.operators import catalog, recommend
from reelrank.operators.cooccurrence import find_co_liked_movies
from reelrank.operators.history import liked_pairs, filter_ratings_by_users
from reelrank.operators.neighbours import nearest_neighbours
from reelrank.operators.ranking import top_k
from reelrank.operators.search import best_matches
from reelrank.operators.segments import segment
from reelrank.operators.skew import skew_join
from reelrank.operators.word_of_mouth import liked_by_neighbours
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize

DEFAULT_NUM_SIMILAR = 10
NEIGHBOURHOOD_SIZE = 50

# Fraction of the exact search radius that keeps nearest-neighbour recall above 90%.
APPROX_SEARCH_RADIUS_FACTOR = 0.4


def _as_neighbours(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "query_id AS user_id", "rank", "match_id AS neighbour_id", "score AS similarity"
    )


def similar_users(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_SIMILAR
) -> DataFrame:
    """Find each target user's nearest neighbours by the cosine similarity of their vectors."""
    data = Dataset(spark, data_dir)
    target_vectors = recommend.get_user_vectors(data.model, data.target_users)
    return _as_neighbours(nearest_neighbours(target_vectors, data.user_factors, k))


def approx_similar_users(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_SIMILAR
) -> DataFrame:
    """Find every user's approximate nearest neighbours, pruning cells unlikely to hold a match."""
    user_vectors = Dataset(spark, data_dir).user_factors
    return _as_neighbours(
        nearest_neighbours(user_vectors, user_vectors, k, APPROX_SEARCH_RADIUS_FACTOR)
    )


def similar_movies(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_SIMILAR
) -> DataFrame:
    """Find each catalog movie's nearest neighbours in the saved model ('More like this')."""
    data = Dataset(spark, data_dir)
    vectors = catalog.filter_catalog_vectors(data.movie_factors, data.movies)
    matches = nearest_neighbours(vectors, vectors, k).withColumnRenamed(
        "match_id", "movie_id"
    )
    return catalog.attach_titles(matches, data.movies).selectExpr(
        "query_id AS movie_id",
        "rank",
        "movie_id AS similar_id",
        "score AS similarity",
        "title AS similar_title",
    )


def co_liked_movies(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_SIMILAR
) -> DataFrame:
    """Find movies liked by the same users. Uses only ratings, so it covers cold-start movies."""
    return find_co_liked_movies(Dataset(spark, data_dir).ratings, k)


def movie_audiences(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_NUM_SIMILAR
) -> DataFrame:
    """For each catalog movie, return the highest-scoring users who have not rated it yet."""
    data = Dataset(spark, data_dir)
    movie_vectors = catalog.filter_catalog_vectors(data.movie_factors, data.movies)
    rated_pairs = data.ratings.selectExpr("movie_id AS query_id", "user_id AS match_id")
    matches = best_matches(movie_vectors, data.user_factors, k, rated_pairs)
    return matches.selectExpr(
        "query_id AS movie_id", "rank", "match_id AS user_id", "score"
    )


def neighbour_recommendations(
    spark: SparkSession, data_dir: str, n_neighbours: int = NEIGHBOURHOOD_SIZE
) -> DataFrame:
    """Return each target user's top ten unseen movies among those liked by their neighbours."""
    data = Dataset(spark, data_dir)
    neighbours = similar_users(spark, data_dir, n_neighbours)
    return liked_by_neighbours(data.model, data.ratings, data.movies, neighbours)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return target users' unseen recommendations, each with the most similar movie they liked."""
    data = Dataset(spark, data_dir)
    model, users = data.model, data.target_users
    vectors = catalog.filter_catalog_vectors(model.movies, data.movies).filter(
        is_nonzero_vector("features")
    )
    recs = materialize(recommend.top_k_unseen(model, data.ratings, data.movies, users))
    rec_vectors = skew_join(
        recs.select(USER_MOVIE_KEY), vectors.toDF("movie_id", "entry"), "movie_id"
    )

    liked = liked_pairs(filter_ratings_by_users(data.ratings, users)).toDF(
        "user_id", "because_id"
    )
    liked = liked.repartition(
        limits.estimate_cpu_bound_tasks(recs), "user_id", "because_id"
    )
    liked = skew_join(liked, vectors.toDF("because_id", "liked"), "because_id")
    similarities = skew_join(
        liked, materialize(rec_vectors), "user_id", costly=True
    ).select(
        *USER_MOVIE_KEY,
        "because_id",
        cosine("entry", "liked", model.rank).alias("similarity")
    )
    most_similar = top_k(
        similarities,
        1,
        [rounded_sort_key(F.col("similarity")).desc(), "because_id"],
        USER_MOVIE_KEY,
    )
    explained = recs.join(most_similar.drop("rank"), USER_MOVIE_KEY, "left")
    return explained.select(
        *recommend.RECOMMENDATION_COLUMNS, "because_id", "similarity"
    )


def taste_segments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cluster users into segments by their factor vectors."""
    return segment(Dataset(spark, data_dir).user_factors, k).withColumnRenamed(
        "id", "user_id"
    )
