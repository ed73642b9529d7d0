"""Readers and writers for plain text files with one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.operators.joins import broadcast_if_small, lookup
from earshot.operators.ordering import position_in_partition, add_running_total
from earshot.scratch import materialize
from earshot.sources.inputs import Input
from earshot.sources.tables import LINES_SCHEMA

BYTE_ORDER_MARK = "\ufeff"
POSITION_COLUMNS = ["file", "split_start", "serial"]


def with_file_position(text: DataFrame) -> DataFrame:
    """Return lines with ``POSITION_COLUMNS``, a sort key by file path and position in the file.

    Within a file split, ``serial`` increases by one per line. Positions are only valid for a
    single scan, because another scan may split the files differently.
    """
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str, numbered: bool = True) -> DataFrame:
    """Read the input at ``path`` using ``read_input_lines``."""
    return read_input_lines(Input.at(spark, path), numbered)


def read_input_lines(source: Input, numbered: bool = True) -> DataFrame:
    """Read (line_no, line) from text files and Parquet tables of lines.

    Text lines are numbered from 1 across files in name order, regardless of input splits. This
    requires a scratch copy; with ``numbered=False``, their ``line_no`` is null and no copy is made.
    """
    if not source.has_text:
        return source.table(LINES_SCHEMA)
    return source.table(LINES_SCHEMA).unionByName(
        (_with_line_numbers if numbered else _with_null_line_numbers)(source.text())
    )


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one unquoted line per row to a new folder, preserving row order."""
    # Readers strip a byte order mark at the start of a file, so double it if it is part of a name.
    has_bom = (position_in_partition() == 0) & F.col("line").startswith(BYTE_ORDER_MARK)
    escaped = F.when(has_bom, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(
        F.col("line")
    )
    df.select(line.alias("line")).select(escaped).write.text(path)


def _with_line_numbers(text: DataFrame) -> DataFrame:
    lines_df = materialize(with_file_position(text))
    split_cols = ["file", "split_start"]
    sizes_df = lines_df.groupBy(split_cols).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    offsets_df = broadcast_if_small(
        add_running_total(sizes_df, split_cols, "lines", "last_line_no").drop("lines")
    )
    line_no = F.col("last_line_no") - (F.col("last") - F.col("serial"))
    return lookup(lines_df, offsets_df, split_cols, "left").select(
        line_no.alias("line_no"), "line"
    )


def _with_null_line_numbers(text: DataFrame) -> DataFrame:
    return text.selectExpr("bigint(null) AS line_no", "value AS line")
