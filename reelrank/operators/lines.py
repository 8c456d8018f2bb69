"""Strict parsing of raw CSV lines.

Both parsers keep every input row and add the typed fields, ``status`` and ``reason``. The status is
``skipped`` for headers and empty lines, ``rejected`` for lines with a reason, else ``accepted``.
Spark's CSV reader is too permissive for this: it accepts ``NaN``, ``1e0`` and unclosed quotes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import is_rating_in_range
from reelrank.sources.exports import MOVIES_HEADER, RATINGS_HEADER

SKIPPED = "skipped"
ACCEPTED = "accepted"
REJECTED = "rejected"

# All quantifiers are possessive to avoid backtracking and stack overflows on very long lines.
_INTEGER = "[0-9]++"
_DECIMAL = r"[0-9]++(?:\.[0-9]++)?+"
_FIELD = '(?:"[^"]*+")++|[^,"]*+'


def _text(field: Column) -> Column:
    """Unquote a well-formed CSV field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _with_parse_status(
    lines: DataFrame,
    parsed_cols: dict[str, Column],
    header: Sequence[str],
    reject_reason: Column,
) -> DataFrame:
    """Add ``parsed_cols``, ``reason`` and ``status``; ``reject_reason`` may use the parsed columns."""
    is_skipped = F.coalesce("line", F.lit("")).isin("", ",".join(header))
    status = (
        F.when(is_skipped, SKIPPED)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
    )
    parsed = lines.withColumns(parsed_cols).withColumn(
        "reason", F.when(~is_skipped, reject_reason)
    )
    # Wrap the results in a generator expression so Spark does not re-parse for every filter.
    result_cols = F.inline(
        F.array(F.struct(*parsed_cols, "reason", status.alias("status")))
    )
    return parsed.select(*lines.columns, result_cols)


def _build_record_pattern(patterns: Sequence[str]) -> str:
    """Build a regex matching these fields, each optionally quoted, at the start of a line."""
    return r"\A" + ",".join(f'(?:"{pattern}"|{pattern})' for pattern in patterns)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``user_id, movie_id, rating, ts``; only the timestamp may be empty."""
    line = F.col("line")
    patterns = [_INTEGER, _INTEGER, _DECIMAL, "[0-9]*+"]
    # Well-formed lines need one regex match. Only the rest are matched per field to find the reason.
    is_well_formed = line.rlike(_build_record_pattern(patterns) + r"\z")
    fields = F.when(is_well_formed, F.split(F.replace(line, F.lit('"')), ","))
    user_id, movie_id, rating, ts = (F.get("fields", position) for position in range(4))
    parsed_cols = {
        "user_id": user_id.try_cast("long"),
        "movie_id": movie_id.try_cast("long"),
        "rating": rating.try_cast("double"),
        "ts": F.when(ts != "", ts.try_cast("long")),
    }
    range_checks = {
        "bad_user_id": F.col("user_id").isNull(),
        "bad_movie_id": F.col("movie_id").isNull(),
        "bad_rating": ~is_rating_in_range(),
        "bad_timestamp": F.col("ts").isNull() & (ts != ""),
    }
    is_malformed = F.col("fields").isNull()
    reject_reason = F.when(
        is_malformed & (F.size(F.split(line, ",", 5)) != 4), "wrong_field_count"
    )
    for n_fields, (reason, out_of_range) in enumerate(range_checks.items(), 1):
        invalid_format = ~line.rlike(
            _build_record_pattern(patterns[:n_fields]) + r"(?:,|\z)"
        )
        reject_reason = reject_reason.when(
            F.when(is_malformed, invalid_format).otherwise(out_of_range), reason
        )
    split_lines = lines.withColumn("fields", fields)
    return _with_parse_status(
        split_lines, parsed_cols, RATINGS_HEADER, reject_reason
    ).drop("fields")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``movie_id, title, genres``; backslash is not an escape character."""
    record_pattern = rf"\A({_FIELD}),({_FIELD}),({_FIELD})\z"
    valid_quoting_pattern = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
    movie_id, title, genres = (
        F.regexp_extract("line", record_pattern, group) for group in (1, 2, 3)
    )
    digits = F.regexp_extract(movie_id, rf'\A"?({_INTEGER})"?\z', 1)
    parsed_cols = {
        "movie_id": digits.try_cast("long"),
        "title": _text(title),
        "genres": _text(genres),
    }
    reject_reason = (
        F.when(F.col("movie_id").isNotNull(), None)
        .when(F.col("line").rlike(record_pattern), "bad_movie_id")
        .when(F.col("line").rlike(valid_quoting_pattern), "wrong_field_count")
        .otherwise("bad_quoting")
    )
    return _with_parse_status(lines, parsed_cols, MOVIES_HEADER, reject_reason)


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == ACCEPTED).drop("line", "status", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, as ``file_name, line, reason``."""
    return parsed.filter(F.col("status") == REJECTED).select(
        "file_name", "line", "reason"
    )
