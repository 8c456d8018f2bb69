"""Extract posters, public ratings and synopses from the title search response log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import limits
from reelrank.functions import responses as R
from reelrank.functions.text import search_key
from reelrank.operators.catalog import deduplicate_movies
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize

CARD_COLUMNS = ["poster_url", "rating_label", "summary"]


def recency_sort_key() -> Column:
    """Return a sort key on fetch time; ``response_id`` breaks timestamp ties between retries."""
    return F.struct("fetched_at", "response_id")


def get_movies_with_search_key(movies: DataFrame) -> DataFrame:
    """Deduplicate movies and add their ``search_key``."""
    return deduplicate_movies(movies).withColumn("search_key", search_key("title"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``outcome``, ``n_hits`` and the three fields of the first hit."""
    validated = responses.withColumn("is_valid", R.is_json_object(F.col("body")))
    parsed = validated.withColumn("hits", R.hits(F.col("body"), F.col("is_valid")))
    n_hits = F.array_size("hits")
    outcome = (
        F.when(n_hits > 0, "hit")
        .when(n_hits == 0, "no_hits")
        .when(F.col("is_valid"), "no_results")
        .otherwise("bad_body")
    )
    return parsed.select(
        *responses.drop("body").columns,
        outcome.alias("outcome"),
        n_hits.alias("n_hits"),
        *R.extract_hit_fields(F.get("hits", 0)),
    )


def get_latest_bodies(responses: DataFrame) -> DataFrame:
    """Return the latest ``body`` per ``search_key``. Only these bodies need to be parsed."""
    return responses.groupBy("search_key").agg(
        F.max_by("body", recency_sort_key()).alias("body")
    )


def prefilter_responses(titles: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter responses to the given titles if their keys can be broadcast; otherwise return all."""
    keys = titles.select(search_key("title").alias("search_key"))
    if not limits.fits_broadcast(keys):
        return responses
    return responses.join(F.broadcast(keys), "search_key", "left_semi")


def attach_cards(
    df: DataFrame, responses: DataFrame, style: R.CardStyle = R.CardStyle()
) -> DataFrame:
    """Add ``poster_url, rating_label, summary`` from the latest search for each row's ``title``.

    All rows are preserved, with placeholders for failed or missing searches. The search key ignores
    the year, so movies with the same name share a card.
    """

    def build_card_columns(hit: Column) -> list[Column]:
        return [
            R.poster_url(hit, style),
            R.rating_label(hit, style),
            R.short_summary(hit, style),
        ]

    hits = get_latest_bodies(responses).select(
        "search_key", R.parse_first_hit(F.col("body")).alias("hit")
    )
    cards = materialize(
        hits.select("search_key", *build_card_columns(F.col("hit"))).toDF(
            "_key", *CARD_COLUMNS
        )
    )
    keyed = df.withColumn("_key", search_key("title"))
    joined = skew_join(keyed, cards, "_key", "left", costly=True)
    placeholders = build_card_columns(F.lit(None).cast(hits.schema["hit"].dataType))
    filled_cols = [
        F.coalesce(name, default).alias(name)
        for name, default in zip(CARD_COLUMNS, placeholders)
    ]
    return joined.select(*df.columns, *filled_cols)


def find_pending_lookups(movies: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ``search_key, reason, n_movies`` for catalog keys without a valid latest response.

    ``reason`` is ``never_fetched`` or ``failed``. An empty hit list counts as a valid response.
    """
    keys = get_movies_with_search_key(movies).filter(F.col("search_key").isNotNull())
    keys = keys.groupBy("search_key").agg(F.count("*").alias("n_movies"))
    is_valid_response = R.hits(F.col("body")).isNotNull().alias("answered")
    latest = get_latest_bodies(responses).select("search_key", is_valid_response)
    joined = keys.join(latest, "search_key", "left")
    reason = F.when(F.col("answered").isNull(), "never_fetched").when(
        ~F.col("answered"), "failed"
    )
    return joined.select("search_key", reason.alias("reason"), "n_movies").dropna(
        subset="reason"
    )
