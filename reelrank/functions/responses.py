"""Parse title search responses and format them for movie cards.

A *hit* is a single search result, stored as a string-to-string map. Unlike a struct, a map
distinguishes a missing key from a null value.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class CardStyle:
    """URLs and display strings used to render a movie card."""

    poster_prefix: str = "https://img.example/w500"
    poster_placeholder: str = "https://img.example/none"
    rating_prefix: str = "⭐ "
    no_rating: str = "N/A"
    summary_length: int = 120
    ellipsis: str = "..."
    overview_absent: str = "Sin descripción."
    overview_unavailable: str = "Sin descripción disponible."


def is_json_object(body: Column) -> Column:
    """Check that ``body`` is exactly one well-formed JSON object. Never evaluates to null."""
    # Spark stops parsing after the first value. To detect trailing content, parse
    # ``[body, sentinel]`` with a sentinel that the body cannot contain.
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(","), sentinel, F.lit("]"))
    second_element = F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON), 1)
    return (
        body.isNotNull() & body.rlike(r"\A\s*\{") & second_element.eqNullSafe(sentinel)
    )


def hits(body: Column, is_valid: Column | None = None) -> Column:
    """Parse the ``results`` array; null for an invalid body. Pass ``is_valid`` if precomputed."""
    parsed = F.from_json(body, "results array<map<string, string>>", _STRICT_JSON)
    return F.when(
        is_json_object(body) if is_valid is None else is_valid, parsed["results"]
    )


def parse_first_hit(body: Column) -> Column:
    """Return the top hit of a response, or null if the call failed or had no results."""
    return F.get(hits(body), 0)


def extract_hit_fields(hit: Column) -> list[Column]:
    """Extract ``poster_path``, ``vote_average`` and ``overview`` from a hit as typed columns."""
    return [
        hit["poster_path"].alias("poster_path"),
        hit["vote_average"].try_cast("double").alias("vote_average"),
        hit["overview"].alias("overview"),
    ]


def poster_url(hit: Column, style: CardStyle = CardStyle()) -> Column:
    path = hit["poster_path"]
    url = F.concat(F.lit(style.poster_prefix), path)
    return F.when(path != "", url).otherwise(style.poster_placeholder)


def rating_label(hit: Column, style: CardStyle = CardStyle()) -> Column:
    average = hit["vote_average"].try_cast("double").cast("string")
    label = F.concat(
        F.lit(style.rating_prefix), F.coalesce(average, F.lit(style.no_rating))
    )
    return F.when(hit.isNull(), style.no_rating).otherwise(label)


def short_summary(hit: Column, style: CardStyle = CardStyle()) -> Column:
    """Truncate the overview to fit a card, with fallback text if it is absent or unavailable."""
    overview = hit["overview"]
    truncated = F.concat(
        F.substring(overview, 1, style.summary_length), F.lit(style.ellipsis)
    )
    return (
        F.when(F.length(overview) > style.summary_length, truncated)
        .when(overview.isNotNull(), overview)
        .when(~F.map_contains_key(hit, "overview"), style.overview_absent)
        .otherwise(style.overview_unavailable)
    )
