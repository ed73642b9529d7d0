"""Parsers and formatters for the four line formats: plays, requests, deltas and ratings.

Parsers take a DataFrame with a ``line`` column and preserve all its rows and columns. They add the
typed fields and an error ``reason``, which is null for valid lines. No format supports quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.ids import NAME_COLUMNS, name_id
from earshot.functions.text import (
    get_field,
    has_field_count,
    to_integer,
    to_number,
    trim,
)

# Field separators for play lines, request lines, and delta and rating lines, respectively.
PLAY_SEPARATOR = "\t"
REQUEST_SEPARATOR = "::"
RECORD_SEPARATOR = ":##:"

# Fifth field of a prepared line whose names are URL-encoded because one of them contains a tab.
ENCODED_NAMES = "names=url-encoded"


def valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that parsed successfully."""
    return parsed_df.filter(F.col("reason").isNull())


def malformed_rows(
    parsed_df: DataFrame, source: str, line_no_col: str = "line_no"
) -> DataFrame:
    """Return the rows that failed to parse, as (source_table, line_no, reason, line)."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source_table"),
        F.col(line_no_col).alias("line_no"),
        "reason",
        "line",
    )


def parse_plays(lines: DataFrame) -> DataFrame:
    """Parse raw export lines: user, catalogue key (unused), artist, 32-bit play count."""
    return _parse(lines, PLAY_SEPARATOR, _play_columns("int"))


def parse_prepared(lines: DataFrame) -> DataFrame:
    """Parse prepared base lines: like raw lines, but aggregated play counts may need 64 bits."""
    columns = _play_columns("bigint")
    for name in NAME_COLUMNS:
        decoded = F.when(_field(5) == ENCODED_NAMES, F.try_url_decode(columns[name]))
        columns[name] = F.coalesce(decoded, columns[name])
    return _parse(lines, PLAY_SEPARATOR, columns)


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse request lines: user, client timestamp (unused), catalogue key (unused), artist.

    A malformed line still counts as a request from its user; only valid lines also count as plays.
    """
    columns = {
        "user_name": trim(_field(1)),
        "artist": trim(_field(4)),
        "reason": _check_field_count(4),
    }
    return _parse(lines, REQUEST_SEPARATOR, columns)


def parse_delta(lines: DataFrame) -> DataFrame:
    """Parse delta lines: user, id, artist, id, count.

    Each line counts as one play; the ids and count are ignored.
    """
    columns = {
        "user_name": trim(_field(1)),
        "artist": trim(_field(3)),
        "reason": _check_field_count(3),
    }
    return _parse(lines, RECORD_SEPARATOR, columns)


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse rating lines: user, user id, artist, artist id, rating. Names and ids are used as is."""
    parsed_df = _parse(
        lines,
        RECORD_SEPARATOR,
        {
            "user_name": _field(1),
            "user_id": to_integer(_field(2)).cast("bigint"),
            "artist": _field(3),
            "artist_id": to_integer(_field(4)).cast("bigint"),
            "rating": to_number(trim(_field(5))),
            "reason": _check_field_count(5),
        },
    )
    bad_id = F.when(F.isnull("user_id") | F.isnull("artist_id"), "bad_id")
    bad_rating = F.when(F.isnull("rating"), "bad_rating")
    return parsed_df.withColumn("reason", F.coalesce("reason", bad_id, bad_rating))


def to_play_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert valid request or delta lines to (user_name, artist, plays), with one play each."""
    return valid_rows(parsed_df).select(*NAME_COLUMNS, F.lit(1).alias("plays"))


def format_prepared_line() -> Column:
    """Format (user_name, artist, plays) as user, artist id, artist and plays."""
    has_tab = F.concat(*NAME_COLUMNS).contains(PLAY_SEPARATOR)
    user, artist = (
        F.when(has_tab, F.url_encode(name)).otherwise(F.col(name))
        for name in NAME_COLUMNS
    )
    encoding_flag = F.when(has_tab, ENCODED_NAMES)
    return F.concat_ws(
        PLAY_SEPARATOR, user, name_id("artist"), artist, "plays", encoding_flag
    )


def format_delta_line() -> Column:
    """Format (user_name, artist) as a delta line with a play count of 1."""
    return _format_record(F.lit(1))


def format_rating_line() -> Column:
    """Format (user_name, artist, rating) as a rating line."""
    return _format_record(F.col("rating"))


def names_round_trip() -> Column:
    """Check that both names round-trip through the delta or rating line format.

    A name is truncated if it contains the separator, or if its suffix and the next colon form one.
    """
    user_is_truncated, artist_is_truncated = (
        F.col(name).contains(RECORD_SEPARATOR)
        | F.col(name).endswith(RECORD_SEPARATOR[:-1])
        for name in NAME_COLUMNS
    )
    return ~(user_is_truncated | artist_is_truncated)


def _format_record(value: Column) -> Column:
    return F.concat_ws(
        RECORD_SEPARATOR,
        "user_name",
        name_id("user_name"),
        "artist",
        name_id("artist"),
        value,
    )


def _parse(lines: DataFrame, separator: str, columns: dict[str, Column]) -> DataFrame:
    # The generator blocks predicate pushdown, so each line is split once instead of once
    # for every predicate that references a field.
    split_once = F.explode(F.array(F.split("line", separator)))
    return lines.withColumn("fields", split_once).withColumns(columns).drop("fields")


def _play_columns(plays_type: str) -> dict[str, Column]:
    plays = to_integer(trim(_field(4)), plays_type)
    return {
        "user_name": trim(_field(1)),
        "artist": trim(_field(3)),
        "plays": plays,
        "reason": _check_field_count(4).when(plays.isNull(), "bad_plays"),
    }


def _field(position: int) -> Column:
    return get_field(F.col("fields"), position)


def _check_field_count(count: int) -> Column:
    return F.when(~has_field_count(F.col("fields"), count), "missing_field")
