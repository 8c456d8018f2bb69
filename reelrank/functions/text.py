"""Expressions for parsing titles, genre lists and user-entered ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def search_key(title: Column | str) -> Column:
    """Return the title up to its first `` (``, stripping any alias or year for searching."""
    return F.substring_index(title, " (", 1)


def release_year(title: Column | str) -> Column:
    """Extract the year from a title suffix such as ``(1999)``; null if there is none."""
    return F.regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")


def genre_set(genres: Column | str) -> Column:
    """Split a ``|``-delimited list into sorted, distinct, non-empty names; empty for null input."""
    names = F.split(F.coalesce(genres, F.lit("")), r"\|")
    return F.sort_array(F.array_distinct(F.array_remove(names, "")))


def parse_id(text: Column | str) -> Column:
    """Parse a form field as a 64-bit integer, or return null if it is invalid.

    Accepts ASCII digits with an optional sign and surrounding spaces.
    """
    return F.regexp_extract(text, r"\A *+([+-]?[0-9]++) *+\z", 1).try_cast("long")
