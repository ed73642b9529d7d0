"""Trimming, field access and strict number parsing for delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match leading and trailing U+0000 to U+0020. Non-breaking spaces are preserved as part of a name.
TRIM_PATTERN = r"^[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]++\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = (
    r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
)


def trim(text: Column) -> Column:
    """Remove leading and trailing spaces and control characters."""
    # Fast path: few values need trimming, so two byte comparisons skip the regex for most rows.
    is_trimmed = (text >= "!") & (F.substring(text.cast("binary"), -1, 1) > F.lit(b" "))
    return F.when(is_trimmed, text).otherwise(F.regexp_replace(text, TRIM_PATTERN, ""))


def get_field(fields: Column, position: int) -> Column:
    """Return the field at the 1-based ``position``, or an empty string if it is missing."""
    return F.coalesce(F.get(fields, position - 1), F.lit(""))


def has_field_count(fields: Column, count: int) -> Column:
    """Return whether there are at least ``count`` fields, ignoring trailing empty fields."""
    trailing_text = F.array_join(F.slice(fields, count + 1, F.size(fields)), "")
    return (get_field(fields, count) != "") | (trailing_text != "")


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``; null if invalid or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def to_number(text: Column) -> Column:
    """Parse a decimal (optional sign and exponent), NaN or Infinity; null if invalid."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
