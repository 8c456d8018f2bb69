"""Jobs that serve requests from the recommendation page."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.responses import CardStyle
from reelrank.model import FactorModel
from reelrank.operators import requests as forms
from reelrank.operators.cards import attach_cards, prefilter_responses
from reelrank.operators.catalog import deduplicate_movies, movie_ids
from reelrank.operators.history import filter_ratings_by_users
from reelrank.operators.recommend import recommend_movies, known_users
from reelrank.operators.skew import skew_join
from reelrank.sources.dataset import Dataset
from reelrank.sources.scratch import materialize, output_folder
from reelrank.sources.table import Table


class PageResponses(NamedTuple):
    cards: DataFrame
    unserved: DataFrame


def build_page_responses(
    requests: DataFrame,
    model: FactorModel,
    movies: DataFrame,
    search_responses: DataFrame,
    style: CardStyle = CardStyle(),
    list_lengths: forms.ListLengthOptions = forms.DEFAULT_LIST_LENGTHS,
) -> PageResponses:
    """Return one card per request and rank, plus the unserved requests with their reasons.

    Recommendations are computed once per user, regardless of the number of requests. They include
    already rated movies, and movies not in the catalog leave rank gaps.
    """
    unique_requests = forms.deduplicate_requests(requests, list_lengths)
    outcomes = materialize(forms.with_outcome(unique_requests, model.users))
    recs = materialize(
        recommend_movies(model, forms.served(outcomes), list_lengths.longest)
    )
    rec_movies = materialize(
        deduplicate_movies(movies).join(movie_ids(recs), "movie_id", "left_semi")
    )
    cards = materialize(
        attach_cards(
            rec_movies, prefilter_responses(rec_movies, search_responses), style
        )
    )
    request_recs = forms.answer(outcomes, recs)
    joined = skew_join(request_recs, cards, "movie_id", costly=True)
    columns = [*request_recs.columns, *cards.drop("movie_id").columns]
    return PageResponses(joined.select(columns), forms.unserved(outcomes))


def recommendation_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    style: CardStyle = CardStyle(),
) -> DataFrame:
    """Return movie cards for served requests; write the rest to the ``unserved_requests`` table."""
    data = Dataset(spark, data_dir)
    page_responses = build_page_responses(
        data.requests, data.model, data.movies, data.responses, style
    )
    Table(spark, f"{output_folder(spark, output_dir)}/unserved_requests").replace(
        page_responses.unserved
    )
    return page_responses.cards


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the user id and list length of each request."""
    return forms.deduplicate_requests(Dataset(spark, data_dir).requests).drop(
        "requested_at"
    )


def unknown_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested users without a vector, and count their ratings available for retraining."""
    data = Dataset(spark, data_dir)
    user_requests = forms.deduplicate_requests(data.requests).filter(
        F.col("user_id").isNotNull()
    )
    request_counts = user_requests.groupBy("user_id").agg(
        F.count("*").alias("n_requests")
    )
    cold_start_users = materialize(
        request_counts.join(known_users(data.model), "user_id", "left_anti")
    )
    rating_counts = filter_ratings_by_users(data.ratings, cold_start_users).groupBy(
        "user_id"
    )
    rating_counts = rating_counts.agg(F.count("*").alias("n_ratings"))
    return cold_start_users.join(rating_counts, "user_id", "left").fillna(
        0, "n_ratings"
    )
