"""Load jobs that quarantine malformed lines, substitute placeholders or reject the whole input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.audience import compute_user_totals
from earshot.sources import lines
from earshot.sources.plays import PlayBase
from earshot.sources.quarantine import Quarantine
from earshot.sources.text_files import read_lines
from earshot.sources.versions import VersionedFolder

# Default values substituted for a malformed rating line.
PLACEHOLDER_RATING = {
    "user_name": "",
    "user_id": 0,
    "artist": "",
    "artist_id": 0,
    "rating": 0.0,
}


class StrictLoadResult(NamedTuple):
    """The outcome of an all-or-nothing load."""

    total_lines: int
    bad_lines: int
    first_bad_line_no: int | None
    accepted: bool
    loaded_lines: int


def summarize_base(
    spark: SparkSession, base_path: str, quarantine_path: str
) -> DataFrame:
    """Return ``compute_user_totals`` for a base dataset in any layout, to reconcile row counts.

    Invalid rows are quarantined. Raises an error if the path matches nothing.
    """
    base = PlayBase(spark, base_path)
    Quarantine(spark, quarantine_path).report(base.unusable())
    return compute_user_totals(base.read())


def load_ratings(
    spark: SparkSession, ratings_path: str, quarantine_path: str
) -> DataFrame:
    """Load a ratings file, quarantining malformed lines and replacing them with placeholders.

    Returns one row per line: (line_no, user_name, user_id, artist, artist_id, rating, is_bad).
    """
    parsed = lines.parse_ratings(read_lines(spark, ratings_path))
    Quarantine(spark, quarantine_path).report(
        lines.malformed_rows(parsed, "rating_lines")
    )
    is_bad = F.isnotnull("reason")
    fields = (
        F.when(is_bad, placeholder).otherwise(F.col(name)).alias(name)
        for name, placeholder in PLACEHOLDER_RATING.items()
    )
    return parsed.select("line_no", *fields, is_bad.alias("is_bad"))


def load_strict(parsed: DataFrame, output_path: str) -> StrictLoadResult:
    """Write parsed lines to a table only if every line is valid; otherwise write nothing."""
    spark = parsed.sparkSession
    first_bad_expr = F.min(F.when(F.isnotnull("reason"), F.col("line_no")))
    total_count, bad_count, first_bad_line_no = parsed.agg(
        F.count("*"), F.count("reason"), first_bad_expr
    ).first()
    if bad_count:
        return StrictLoadResult(
            total_count, bad_count, first_bad_line_no, accepted=False, loaded_lines=0
        )
    valid_df = parsed.drop("line", "reason")
    output = VersionedFolder(spark, output_path)
    output.replace(valid_df.write.parquet)
    loaded_count = spark.read.schema(valid_df.schema).parquet(output.snapshot).count()
    return StrictLoadResult(
        total_count, 0, None, accepted=True, loaded_lines=loaded_count
    )
