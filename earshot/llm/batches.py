"""Run NumPy functions inside Spark tasks, slicing batches to keep memory usage bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from earshot.kernels.arrays import find_key_runs

# Target slice size per function call, in bytes of text or list elements.
SLICE_SIZE = 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def apply_arrow_udf(func: Callable, result_type: str, *columns: Column) -> Column:
    """Apply ``func`` to Arrow slices of ``columns``, producing one value per row.

    The UDF is marked non-deterministic so the optimizer won't duplicate it in downstream filters.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_slices(*arrays: pa.Array) -> pa.Array:
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in _iter_slices(arrays[0])
        )
        chunks = [_to_arrow_array(result, arrow_type) for result in results]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    udf = F.arrow_udf(process_slices, spark_type)
    return udf.asNondeterministic()(*columns)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each slice of ``df``, sized by its ``text`` column, to the columns ``func`` returns."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_slices(batches):
        for batch in batches:
            for row_slice in _iter_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_slices, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], list[tuple]], schema: str
) -> DataFrame:
    """Group by the integer ``key`` and apply ``func`` to each group. Group sizes must be bounded.

    Unlike ``applyInArrow``, this sends many groups per batch, which is faster when most are small.
    """
    _limit_arrow_batch_size(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_groups(batches):
        results = []
        for _, runs in groupby(_iter_key_runs(batches, key), itemgetter(0)):
            results += func(pa.concat_batches([run for _, run in runs]))
            if len(results) >= 10_000:
                yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))
                results = []
        yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(process_groups, schema)
    )


def to_string_list(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for text unless already set; Spark's default suits short rows."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    get_lengths = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_offsets = offsets(get_lengths(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            np.searchsorted(row_offsets, row_offsets[start] + SLICE_SIZE, "right") - 1,
        )
        yield slice(start, end)
        start = end


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    """Convert ``values`` to an array of ``arrow_type``; a dict of columns becomes a struct array."""
    if isinstance(values, dict):
        fields = [
            _to_arrow_array(values[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _iter_key_runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, size in zip(*find_key_runs(keys), strict=True):
            yield keys[start], batch.slice(start, size)
