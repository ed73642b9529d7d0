"""A folder of Parquet tables with the recommender's inputs and saved state."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.functions.ids import NAME_COLUMNS
from earshot.functions.text import trim
from earshot.model import FactorModel
from earshot.sources import lines

LINES_SCHEMA = "line_no bigint, line string"
REQUESTS_SCHEMA = "request_no bigint, received_at timestamp_ntz, line string"
CELLS_SCHEMA = "user_name string, artist string, score double, generation int"
PUTS_SCHEMA = f"{CELLS_SCHEMA}, put_no bigint"

SCHEMAS = {
    "play_counts": "user_name string, artist string, plays int, folder string",
    "play_lines": LINES_SCHEMA,
    "request_lines": REQUESTS_SCHEMA,
    "delta_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "user_factors": "user_id bigint, features array<float>",
    "artist_factors": "artist_id bigint, features array<float>",
    "recommendation_cells": CELLS_SCHEMA,
    "recommendation_puts": PUTS_SCHEMA,
}


def read_parquet(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    """Read ``paths`` with an explicit schema; return an empty DataFrame if there are no paths."""
    if not paths:
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


def create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def clean_play_counts(df: DataFrame) -> DataFrame:
    """Drop rows with a null user, artist or play count, and trim the names."""
    is_complete = (
        F.isnotnull("user_name") & F.isnotnull("artist") & F.isnotnull("plays")
    )
    return df.where(is_complete).withColumns(
        {name: trim(F.col(name)) for name in NAME_COLUMNS}
    )


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``SCHEMAS``, each stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, SCHEMAS[name], [self.path(name)])

    def base(self, *splits: str) -> DataFrame:
        """Return cleaned (user_name, artist, plays, folder) rows for ``splits`` (default: all)."""
        df = self.read("play_counts")
        return clean_play_counts(
            df.where(F.col("folder").isin(*splits)) if splits else df
        )

    def delta(self) -> DataFrame:
        """Return streamed plays not yet merged into the base, as (user_name, artist, plays)."""
        return lines.to_play_rows(lines.parse_delta(self.read("delta_lines")))

    def requests(self) -> DataFrame:
        """Return the parsed request log, including malformed lines."""
        return lines.parse_requests(self.read("request_lines"))

    def model(self) -> FactorModel:
        return FactorModel(self.read("user_factors"), self.read("artist_factors"))
