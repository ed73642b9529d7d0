"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot.plans import (
    audience,
    evaluation,
    intake,
    ratings,
    recommendations,
    request_log,
    store,
    streams,
    training,
)

QUERY_MODULES = (
    intake,
    ratings,
    audience,
    training,
    evaluation,
    recommendations,
    store,
    request_log,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def describe_queries() -> str:
    """Return a listing of each query's name followed by the first line of its docstring."""
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    return "\n".join(f"{name}\n    {summary}" for name, summary in summaries.items())
