"""Recommendations restricted to movies that a user's neighbours liked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions.ratings import USER_MOVIE_KEY
from reelrank.kernels.top_scores import TopKSpec
from reelrank.model import FactorModel
from reelrank.operators.catalog import filter_catalog_vectors
from reelrank.operators.history import (
    find_heavy_users,
    liked_pairs,
    filter_ratings_by_users,
    seen_pairs,
)
from reelrank.operators.ranking import top_k
from reelrank.operators.recommend import RECOMMENDATION_COLUMNS, DEFAULT_TOP_K
from reelrank.operators.scoring import score_pairs
from reelrank.operators.search import search_cells
from reelrank.operators.skew import skew_join, vector_join
from reelrank.sources.scratch import materialize


def liked_by_neighbours(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    neighbours: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each user's top ``k`` unseen catalog movies liked by at least one neighbour.

    ``neighbours`` has distinct rows of ``user_id, neighbour_id``. The result also includes
    ``n_neighbours``, the number of neighbours who liked the movie.
    """
    edges = materialize(neighbours.select("user_id", "neighbour_id"))
    vectors = filter_catalog_vectors(model.movies, movies).selectExpr(
        "id AS movie_id", "features"
    )
    neighbour_ratings = filter_ratings_by_users(
        ratings, edges.selectExpr("neighbour_id AS user_id")
    )
    likes = materialize(
        liked_pairs(vector_join(neighbour_ratings, vectors, "movie_id", "left_semi"))
    )
    heavy_users = find_heavy_users(likes).toDF("neighbour_id")
    likes = likes.toDF("neighbour_id", "movie_id")
    seen = materialize(seen_pairs(filter_ratings_by_users(ratings, edges)))

    # The join with likes fans out, so repartition before it rather than after.
    light_edges = skew_join(edges, heavy_users, "neighbour_id", "left_anti")
    light_edges = light_edges.repartition(
        limits.estimate_cpu_bound_tasks(edges), "user_id"
    )
    candidates = skew_join(light_edges, likes, "neighbour_id").select(USER_MOVIE_KEY)
    top_movies = _top_k_by_score(
        model, candidates.distinct().join(seen, USER_MOVIE_KEY, "left_anti"), k
    )
    if not heavy_users.isEmpty():
        heavy_edges = skew_join(edges, heavy_users, "neighbour_id", "left_semi")
        heavy_likes = skew_join(likes, heavy_users, "neighbour_id", "left_semi")
        heavy_likes = materialize(vector_join(heavy_likes, vectors, "movie_id"))
        matches = _search_long_histories(model, heavy_edges, heavy_likes, seen, k)
        top_movies = _top_k_by_score(
            model, top_movies.select(USER_MOVIE_KEY).union(matches).distinct(), k
        )

    # This join is not skewed: each user has k recommendations and a fixed number of neighbours.
    votes = top_movies.join(edges, "user_id").join(
        likes, ["neighbour_id", "movie_id"], "left_semi"
    )
    return votes.groupBy(RECOMMENDATION_COLUMNS).agg(F.count("*").alias("n_neighbours"))


def _top_k_by_score(model: FactorModel, pairs: DataFrame, k: int) -> DataFrame:
    scored = score_pairs(model, pairs, costly=True)
    return top_k(scored, k, [F.desc("score"), "movie_id"], ["user_id"])


def _search_long_histories(
    model: FactorModel, edges: DataFrame, likes: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Find the top ``k`` unseen likes per user-neighbour edge, without a row for every like."""
    users = model.users.selectExpr("id AS user_id", "features")
    exclusions = skew_join(seen, edges, "user_id").join(
        likes, ["neighbour_id", "movie_id"], "left_semi"
    )
    matches = search_cells(
        edges.join(users, "user_id").selectExpr(
            "neighbour_id AS cell", "user_id AS id", "features"
        ),
        likes.selectExpr("neighbour_id AS cell", "movie_id AS id", "features"),
        TopKSpec(k),
        exclusions.selectExpr(
            "neighbour_id AS cell", "user_id AS query_id", "movie_id AS match_id"
        ),
    )
    return matches.select("query_id", "match_id")
