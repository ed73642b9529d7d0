"""Ingestion queries that parse the text inputs and run the jobs that build the base table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.ids import with_ids
from earshot.jobs.load import load_ratings, load_strict
from earshot.jobs.prepare import prepare_splits, read_manifest
from earshot.operators.ratings import union_plays, sum_plays
from earshot.scratch import scratch_path
from earshot.session import run_concurrently
from earshot.sources import lines
from earshot.sources.quarantine import Quarantine
from earshot.sources.tables import Tables, create_small_df

STRICT_REPORT_SCHEMA = (
    "source_table string, total_lines bigint, bad_lines bigint, first_bad_line_no bigint, "
    "accepted boolean, loaded_lines bigint"
)


def parse_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw export into typed rows with ids, quarantining malformed lines.

    A line is valid if its fourth field is a 32-bit integer. Duplicate lines and zero or negative
    counts are kept as is.

    Returns (line_no, user_name, user_id, artist, artist_id, plays).
    """
    parsed = lines.parse_plays(Tables(spark, data_dir).read("play_lines"))
    Quarantine(spark, scratch_path(spark, "quarantine")).report(
        lines.malformed_rows(parsed, "play_lines")
    )
    plays = with_ids(lines.valid_rows(parsed))
    return plays.select(
        "line_no", "user_name", "user_id", "artist", "artist_id", "plays"
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines of all four text inputs and return them with their reasons.

    The reason is missing_field, bad_plays, bad_id or bad_rating. The raw text is preserved so that
    the upstream producer can fix and resend it.

    Returns (source_table, line_no, reason, line).
    """
    tables = Tables(spark, data_dir)
    malformed_dfs = [
        lines.malformed_rows(
            lines.parse_plays(tables.read("play_lines")), "play_lines"
        ),
        lines.malformed_rows(tables.requests(), "request_lines", "request_no"),
        lines.malformed_rows(
            lines.parse_delta(tables.read("delta_lines")), "delta_lines"
        ),
        lines.malformed_rows(
            lines.parse_ratings(tables.read("rating_lines")), "rating_lines"
        ),
    ]
    quarantine = Quarantine(spark, scratch_path(spark, "quarantine"))
    quarantine.report(reduce(DataFrame.unionByName, malformed_dfs))
    return quarantine.read()


def strict_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export and the delta, each only if all its lines are valid, and report on both.

    Use this when a partial load is worse than none. A rejected input produces no output, and its
    report row identifies the first malformed line.

    Returns (source_table, total_lines, bad_lines, first_bad_line_no, accepted, loaded_lines).
    """
    tables = Tables(spark, data_dir)
    parsers = {"play_lines": lines.parse_plays, "delta_lines": lines.parse_delta}

    def load_table(name: str) -> tuple:
        return name, *load_strict(
            parsers[name](tables.read(name)), scratch_path(spark, name)
        )

    reports = run_concurrently(spark, *(partial(load_table, name) for name in parsers))
    return create_small_df(spark, reports, STRICT_REPORT_SCHEMA)


def load_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating file as (user id, artist id, rating), zeroing and flagging malformed lines.

    For consumers that need exactly one row per line. Ids are taken from the file as is, and NaN
    and positive or negative infinity are valid ratings.

    Returns (line_no, user_id, artist_id, rating, is_bad).
    """
    return _load_rating_file(spark, data_dir).drop("user_name", "artist")


def load_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating file with names; malformed lines yield empty names and zeros.

    Shows an old rating file as it was written: names aren't trimmed or validated against the ids.

    Returns (line_no, user_name, user_id, artist, artist_id, rating).
    """
    return _load_rating_file(spark, data_dir).drop("is_bad")


def delta_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending streamed plays per user and artist.

    This is what the next merge will add. Each line is one play. Ids are recomputed from the trimmed
    names because the stored ones may include padding.

    Returns (user_name, artist, user_id, artist_id, plays).
    """
    counts = with_ids(sum_plays(Tables(spark, data_dir).delta()))
    return counts.select("user_name", "artist", "user_id", "artist_id", "plays")


def _load_rating_file(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings_path = Tables(spark, data_dir).path("rating_lines")
    return load_ratings(spark, ratings_path, scratch_path(spark, "quarantine"))
