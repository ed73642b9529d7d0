"""Ranking and running totals that avoid moving a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.scratch import materialize

Columns = Sequence[Column | str]

RANGE_CHUNK_SIZE = 10_000


def top_per_group(
    df: DataFrame, group_by: str | Columns, order_by: Columns, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups stay small.
    """
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def collect_in_rank_order(value_col: str, condition: Column | None = None) -> Column:
    """Aggregate a top-k list into an array of ``value_col``, ordered by ``place``."""
    entry = F.struct("place", value_col)
    return F.sort_array(
        F.collect_list(entry if condition is None else F.when(condition, entry))
    )[value_col]


def position_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the low 33 bits of its monotonic id."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def add_row_numbers(df: DataFrame, order_by: Columns, output_col: str) -> DataFrame:
    """Add global 1-based row numbers in the given sort order, which must have no ties."""
    sorted_df = materialize(
        _range_partition_and_sort(df, order_by).withColumn(
            output_col, position_in_partition() + 1
        )
    )
    return sorted_df.withColumn(
        output_col, F.col(output_col) + _partition_offset(sorted_df, F.lit(1))
    ).drop("_range")


def add_running_total(
    df: DataFrame, order_by: Columns, value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``value_col``, including the current row."""
    sorted_df = materialize(_range_partition_and_sort(df, order_by))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum(value_col).over(window) + _partition_offset(
        sorted_df, F.col(value_col)
    )
    return sorted_df.withColumn(output_col, running_total).drop("_range")


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Explode each row into the numbers 1 to ``end_col``, splitting long ranges across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.col(end_col), F.lit(RANGE_CHUNK_SIZE))
    chunks = df.withColumn(output_col, F.explode(chunk_starts))
    chunk_values = F.sequence(
        output_col, F.least(F.col(output_col) + RANGE_CHUNK_SIZE - 1, F.col(end_col))
    )
    # Use an explicit partition count because the chunks look small until they are exploded.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(num_partitions, *chunks.columns).withColumn(
        output_col, F.explode(chunk_values)
    )


def _range_partition_and_sort(df: DataFrame, order_by: Columns) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as ``_range``.

    Partition boundaries are sampled, so callers must materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("_range", F.spark_partition_id())


def _partition_offset(sorted_df: DataFrame, value: Column) -> Column:
    """Sum ``value`` over all preceding partitions. Collects one number per shuffle partition."""
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(value)).collect())
    preceding_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_totals, initial=0)
    )
    return F.expr(f"array({offsets})[_range]")
