"""Hash-based user and artist IDs used by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME_COLUMNS = ["user_name", "artist"]
ID_COLUMNS = ["user_id", "artist_id"]
OPPOSITE_ID_COLUMN = {"user_id": "artist_id", "artist_id": "user_id"}


def name_id(name: Column | str) -> Column:
    """Return a name's signed 32-bit base-31 hash over UTF-16 code units, as a bigint.

    This is Java's ``String.hashCode``, which is about 20x faster than folding over the characters
    in SQL. Catalyst cannot push predicates past the call, so apply filters first.
    """
    return F.java_method(F.lit("java.util.Objects"), F.lit("hashCode"), name).cast(
        "bigint"
    )


def with_ids(df: DataFrame) -> DataFrame:
    """Add ``user_id`` and ``artist_id`` for whichever name columns are present in ``df``."""
    return df.withColumns(
        {
            id_col: name_id(name_col)
            for name_col, id_col in zip(NAME_COLUMNS, ID_COLUMNS)
            if name_col in df.columns
        }
    )
