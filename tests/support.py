"""Helpers for building small inputs and comparing results."""

import io
import math
import uuid
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import pytest

from earshot.operators.joins import BROADCAST_LIMIT_KEY
from earshot.sources.tables import create_small_df

PLAYS_SCHEMA = "user_name string, artist string, plays int"

# Disable broadcast joins so that small tables exercise the same code paths as very large ones.
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_KEY: "-1",
}


def plays_table(spark, rows):
    return create_small_df(spark, [tuple(row[:3]) for row in rows], PLAYS_SCHEMA)


def vector_table(spark, id_column, vectors):
    rows = [(vector_id, list(vector)) for vector_id, vector in vectors.items()]
    return create_small_df(spark, rows, f"{id_column} bigint, features array<float>")


def write_text(path, *lines):
    """Write a text file, creating its parent directory, and return that directory's path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


@contextmanager
def stopped_at(method):
    """Simulate a crash by patching ``method`` to raise, and assert the block raises that error."""
    target = f"{method.__module__}.{method.__qualname__}"
    with (
        patch(target, side_effect=OSError("stopped here")),
        pytest.raises(Exception, match="stopped here"),
    ):
        yield


def executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]


def track_rows_read(spark):
    """Yield a list that is populated on exit with the number of rows each stage read from files."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_result_bytes(spark):
    """Like ``track_rows_read``, but record task result bytes per stage, including broadcasts."""
    return _track_stage_metric(spark, lambda stage: stage.resultSize())


@contextmanager
def _track_stage_metric(spark, measure):
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group, metrics = uuid.uuid4().hex, []
    spark.sparkContext.setJobGroup(job_group, "counting rows")
    try:
        yield metrics
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    status_store = context.statusStore()
    stage_ids = set()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        # Long sessions evict skipped stages first. Every executed stage must still be retained.
        retained_ids = list(filter(tracker.getStageInfo, job.stageIds))
        assert (
            len(job.stageIds) - len(retained_ids)
            <= status_store.job(job.jobId).numSkippedStages()
        )
        stage_ids.update(retained_ids)
    metrics += [
        measure(status_store.lastStageAttempt(stage_id)) for stage_id in stage_ids
    ]


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def collect_rows(df):
    """Collect all rows as tuples."""
    return [tuple(row) for row in df.collect()]


def assert_rows(df, expected, tolerance=1e-9):
    """Assert ``df`` has the expected rows in any order, comparing floats within ``tolerance``."""
    actual = sorted(collect_rows(df), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{row} instead of {expected_row}"


def _order(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (value != value, value) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
