"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from earshot.files import HadoopPath

_run_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``.

    It lasts until the application ends, or until the enclosing ``scratch_step`` does.
    """
    return f"{_step_folder.get() or _get_run_folder(spark)}/{_unique_name(prefix)}"


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs don't fill the disk."""
    folder = HadoopPath(spark, _get_run_folder(spark)).claim(_unique_name("step"))
    token = _step_folder.set(folder.path)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, plain: bool = False) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, freezes non-deterministic results, and gives the optimizer accurate
    size statistics. ``plain`` disables dictionary encoding, which only slows down writes of
    high-cardinality numeric data.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.option("parquet.enable.dictionary", not plain).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_totals(
    df: DataFrame, plain: bool = False, **totals: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and collect integer aggregates during the write; nulls default to 0."""
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    materialized_df = materialize(df.observe(observation, *agg_exprs), plain)
    # Spark drops the observation when it optimizes the plan to an empty relation.
    metrics = observation.get or materialized_df.agg(*agg_exprs).first()
    return materialized_df, {name: metrics[name] or 0 for name in totals}


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows during the write."""
    materialized_df, totals = materialize_with_totals(df, count=F.count("*"))
    return materialized_df, totals["count"]


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _lock:
        if key not in _run_folders:
            _run_folders[key] = _create_run_folder(spark, checkpoint_dir)
        return _run_folders[key]


def _create_run_folder(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"file://{tempfile.gettempdir()}"
    folder = HadoopPath(spark, checkpoint_dir).claim(_unique_name("earshot"))
    folder.create_folder()
    folder.remove_at_exit()
    return folder.path


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"
