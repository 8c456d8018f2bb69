"""Re-rank recommendations to balance score and genre diversity (maximal marginal relevance)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.vectors import COMPARISON_SCALE, rounded_sort_key
from reelrank.kernels.greedy import pick_diverse
from reelrank.model import FactorModel
from reelrank.operators.catalog import get_genre_sets
from reelrank.operators.ranking import top_k
from reelrank.operators.recommend import DEFAULT_TOP_K, top_k_unseen
from reelrank.operators.skew import skew_join


def recommend_diverse_unseen(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame | None = None,
    k: int = DEFAULT_TOP_K,
    penalty: float = 0.5,
) -> DataFrame:
    """Greedily select ``k`` unseen movies per user, as ``user_id, rank, movie_id, score, gain``.

    A movie's gain is its score minus ``penalty`` times its maximum genre overlap with a selected
    movie. One of the top k by score is always available and loses at most ``penalty``, so movies
    scoring more than ``penalty`` below the k-th best can be pruned without changing the result.
    """
    candidates = top_k_unseen(
        model, ratings, movies, users, k, penalty + 2 / COMPARISON_SCALE
    )
    with_genres = skew_join(candidates, get_genre_sets(movies), "movie_id", costly=True)
    # Movies with the same genre set are selected in score order, so k per genre set are enough.
    # This bounds the candidates per user even if all scores tie.
    with_genres = with_genres.withColumn("kind", F.array_join("genre_set", "|"))
    order_by = [rounded_sort_key(F.col("score")).desc(), "movie_id"]
    entries = F.sort_array(F.collect_list(F.struct("movie_id", "score", "genre_set")))
    per_user = top_k(with_genres, k, order_by, ["user_id", "kind"]).groupBy("user_id")

    def rerank_partition(batches):
        for batch in batches:
            yield from pick_diverse(batch, k, penalty)

    return per_user.agg(entries.alias("contenders")).mapInArrow(
        rerank_partition,
        "user_id bigint, rank int, movie_id bigint, score double, gain double",
    )
