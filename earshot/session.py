"""SparkSession setup and helpers for task sizing, caching, configuration and concurrency."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins rely on adaptive query execution to split partitions skewed by a hot user or artist.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state has one row per user and day, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One iteration of the serving loop exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "earshot",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULTS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def task_count(spark: SparkSession, rows: int, fewest_rows: int, most_rows: int) -> int:
    """Return the number of tasks to use for the given row count.

    All cores are used once each gets at least ``fewest_rows``; no task exceeds ``most_rows``.
    A task count above the core count is rounded up to a multiple of it.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(rows / most_rows)
    if min_tasks > cores:
        return math.ceil(min_tasks / cores) * cores
    return max(1, min_tasks, min(cores, rows // fewest_rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep ``rows`` cached within a block. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
