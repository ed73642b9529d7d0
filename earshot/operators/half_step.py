"""Alternating least squares (ALS) half-step: solve for one side's factors with the other fixed.

An id's normal equations are plain sums over its ratings. Spark partially aggregates them before the
shuffle, so even an id with a third of all ratings is spread across all the tasks that hold them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.kernels.least_squares import SOLUTION_SCHEMA, solve
from earshot.scratch import materialize_with_totals

logger = logging.getLogger(__name__)


def solve_factors(
    terms: DataFrame,
    keys: Sequence[str],
    rank: int,
    regularization: float,
    background: np.ndarray | float = 0.0,
) -> DataFrame:
    """Solve for each id's factors, returning its ``keys`` and the ``SOLUTION_SCHEMA`` columns.

    A row of ``terms`` aggregates ``count`` ratings with the same ``partner`` vector: ``target`` is
    their sum, ``squares`` their sum of squares, and ``weight`` their total weight. Each factor
    vector minimizes its squared error plus an L2 penalty of regularization * rating count *
    squared norm.
    """
    # Unpack the elements once and make them non-nullable, so the sums need no null checks.
    elements = (f"coalesce(double(get(partner, {i})), 0D) AS x{i}" for i in range(rank))
    weighted = (f"coalesce(weight, 0D) * x{i} AS w{i}" for i in range(rank))
    unpacked = terms.selectExpr("*", *elements).selectExpr("*", *weighted)
    products = (
        f"w{i} * x{j}" for i, j in combinations_with_replacement(range(rank), 2)
    )
    summands = [
        "double(count)",
        "squares",
        *(f"target * x{i}" for i in range(rank)),
        *products,
    ]
    return solve_factors_from_sums(
        unpacked, keys, summands, rank, regularization, background
    )


def solve_factors_from_sums(
    df: DataFrame,
    keys: Sequence[str],
    summands: Sequence[str],
    rank: int,
    regularization: float,
    background: np.ndarray | float,
) -> DataFrame:
    """Sum ``summands`` per id and solve the resulting normal equations; see ``solve_factors``."""
    sums = F.expr(f"array({', '.join(f'sum({summand})' for summand in summands)})")

    @F.arrow_udf(SOLUTION_SCHEMA)
    def solve_udf(sums: pa.Array) -> pa.Array:
        return solve(sums, rank, regularization, background)

    return df.groupBy(*keys).agg(solve_udf(sums).alias("best")).select(*keys, "best.*")


def materialize_factors(solutions: DataFrame) -> DataFrame:
    """Materialize ``solve_factors`` output, warning if any vector needed extra regularization."""
    materialized, totals = materialize_with_totals(
        solutions, plain=True, floored=F.count_if("floored")
    )
    if totals["floored"]:
        message = "raised the penalty of %d vectors whose partners are so long that it would vanish"
        logger.warning(message, totals["floored"])
    return materialized
