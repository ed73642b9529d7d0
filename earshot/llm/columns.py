"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text() -> Column:
    """Return the ``text`` column, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def hash_content(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return F.unhex(F.sha2(text, 256))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = get_unused_column_name(df, "result")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``join_key`` to the first column of ``lookup_df`` and add its remaining columns.

    The join is null-safe, which also lets adaptive query execution split skewed keys.
    """
    left_key = get_unused_column_name(df, "row_key")
    right_key = get_unused_column_name(df, "table_key")
    keyed_df = df.withColumn(left_key, join_key).drop(*lookup_df.columns[1:])
    lookup_df = lookup_df.withColumnRenamed(lookup_df.columns[0], right_key)
    return keyed_df.join(
        lookup_df, F.col(left_key).eqNullSafe(F.col(right_key)), how
    ).drop(left_key, right_key)
