"""Top-k movie recommendations from a factor model, as ``user_id, rank, movie_id, score``.

``users`` is a DataFrame with ``user_id``, or None for all users in the model. Null, duplicate and
unknown ids are ignored. Ranks start at 1 by descending score, with ties broken by lower movie id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.draws import deterministic_uniform
from reelrank.model import FactorModel
from reelrank.operators import catalog
from reelrank.operators.history import (
    distinct_users,
    exclude_seen,
    filter_ratings_by_users,
)
from reelrank.operators.ranking import top_k
from reelrank.operators.scoring import score_pairs
from reelrank.operators.search import best_matches
from reelrank.sources.scratch import materialize

DEFAULT_TOP_K = 10
RECOMMENDATION_COLUMNS = ["user_id", "rank", "movie_id", "score"]


def get_user_vectors(model: FactorModel, users: DataFrame | None) -> DataFrame:
    if users is None:
        return model.users
    return model.users.join(distinct_users(users).toDF("id"), "id", "left_semi")


def _rank_unseen(
    model: FactorModel,
    ratings: DataFrame,
    corpus: DataFrame,
    users: DataFrame | None,
    k: int,
    margin: float = 0.0,
) -> DataFrame:
    seen = filter_ratings_by_users(ratings, users).selectExpr(
        "user_id AS query_id", "movie_id AS match_id"
    )
    return _as_recommendations(
        best_matches(get_user_vectors(model, users), corpus, k, seen, margin)
    )


def _as_recommendations(matches: DataFrame) -> DataFrame:
    return matches.withColumnsRenamed({"query_id": "user_id", "match_id": "movie_id"})


def known_users(model: FactorModel) -> DataFrame:
    return model.users.select(F.col("id").alias("user_id"))


def recommend_movies(model: FactorModel, users: DataFrame | None, k: int) -> DataFrame:
    """Return each user's top ``k`` movies in the model, including seen and non-catalog movies."""
    return _as_recommendations(
        best_matches(get_user_vectors(model, users), model.movies, k)
    ).select(RECOMMENDATION_COLUMNS)


def top_k_unseen(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame | None = None,
    k: int = DEFAULT_TOP_K,
    margin: float = 0.0,
) -> DataFrame:
    """Return each user's top ``k`` catalog movies, excluding any in that user's ``ratings``.

    A ``margin`` also includes every movie scoring within that distance of the k-th best.
    """
    corpus = catalog.filter_catalog_vectors(model.movies, movies)
    return _rank_unseen(model, ratings, corpus, users, k, margin).select(
        RECOMMENDATION_COLUMNS
    )


def top_k_unseen_per_genre(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame | None,
    k: int,
) -> DataFrame:
    """Like ``top_k_unseen``, but return one list per user and ``genre``."""
    movie_genres = catalog.get_genre_sets(movies).select(
        F.col("movie_id").alias("id"), F.explode("genre_set").alias("shelf")
    )
    ranked = _rank_unseen(
        model, ratings, model.movies.join(movie_genres, "id"), users, k
    )
    return ranked.select(
        "user_id", F.col("shelf").alias("genre"), "rank", "movie_id", "score"
    )


def approx_top_k_unseen(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
    max_miss_rate: float = 0.05,
    panel_size: int = 400,
) -> DataFrame:
    """Approximate every user's top ``k`` unseen movies from a shortlist; scores remain exact.

    Few movies ever reach a top ten, and searching only those cuts scoring and the ratings shuffle
    proportionally. Users with fewer than ``k`` unseen shortlist movies fall back to exact search.
    """
    shortlist = _shortlist(model, ratings, movies, k, max_miss_rate, panel_size)
    approx_recs = materialize(top_k_unseen(model, ratings, shortlist, k=k))
    complete_users = approx_recs.filter(F.col("rank") == k)
    fallback_users = materialize(
        known_users(model).join(complete_users, "user_id", "left_anti")
    )
    if fallback_users.isEmpty():
        return approx_recs
    exact_recs = top_k_unseen(model, ratings, movies, fallback_users, k)
    return approx_recs.join(fallback_users, "user_id", "left_anti").unionByName(
        exact_recs
    )


def _shortlist(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    k: int,
    max_miss_rate: float,
    panel_size: int,
) -> DataFrame:
    """Collect candidate movies from the exact recommendations of a random sample of users.

    The miss rate for other users is estimated as the fraction of sampled recommendations whose
    movie appears only once. The sample grows until the overall rate is at most ``max_miss_rate``.
    """
    n_users = model.users.count()
    while True:
        sampled_users = known_users(model).filter(
            deterministic_uniform(["user_id"], "panel") * n_users < panel_size
        )
        sample_recs = top_k_unseen(
            model, ratings, movies, materialize(sampled_users), k
        )
        movie_counts = materialize(sample_recs.groupBy("movie_id").count())
        n_singletons, n_recs = movie_counts.agg(
            F.count_if(F.col("count") == 1), F.sum("count")
        ).first()
        # Sampled users have no misses, so only the remaining users contribute to the miss rate.
        if (
            n_singletons * (n_users - panel_size)
            <= max_miss_rate * (n_recs or 0) * n_users
        ):
            return movie_counts
        panel_size *= 4


def candidate_pairs(user_id: int, movies: DataFrame) -> DataFrame:
    """Pair one user with every catalog movie."""
    user_id_col = F.lit(user_id).cast("long").alias("user_id")
    return catalog.movie_ids(movies).select(user_id_col, "movie_id")


def top_k_unseen_for_user(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    user_id: int,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Like ``top_k_unseen``, but for a single user, with predicate pushdown on the user id."""
    history = ratings.filter(F.col("user_id") == user_id)
    scored = score_pairs(model, exclude_seen(candidate_pairs(user_id, movies), history))
    return top_k(scored, k, [F.desc("score"), "movie_id"]).select(
        RECOMMENDATION_COLUMNS
    )
