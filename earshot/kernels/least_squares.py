"""Batched regularized least squares, with one system per id.

Each id's normal equations are packed into one row of *sums*: the rating count, the sum of squared
ratings, the sum of the counterpart factor vectors multiplied by their targets, and the upper
triangle of those vectors' weighted Gram matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from earshot.kernels.arrays import from_matrix, to_matrix

SOLUTION_SCHEMA = (
    "features array<double>, rating_count bigint, squared_error double, penalty double, "
    "floored boolean"
)
COUNT, SQUARES, FIRST_TARGET = range(3)
SOLVE_BATCH_SIZE = 1_024
# Smallest ridge penalty, relative to the Gram matrix's trace, that isn't lost to rounding error.
RIDGE_FLOOR = 1e-13


def count_sums_per_id(rank: int) -> int:
    """Return the number of values in one id's packed normal equations."""
    return FIRST_TARGET + rank + rank * (rank + 1) // 2


def solve(
    sums: pa.Array, rank: int, regularization: float, shared_gram: np.ndarray | float
) -> pa.Array:
    """Return a ``SOLUTION_SCHEMA`` struct per id. ``shared_gram`` is added to every Gram matrix.

    ``floored`` flags the ids whose penalty was raised to the minimum set by ``RIDGE_FLOOR``.
    """
    batches = (
        sums[start : start + SOLVE_BATCH_SIZE]
        for start in range(0, len(sums), SOLVE_BATCH_SIZE)
    )
    solutions = (
        _solve_batch(to_matrix(batch), rank, regularization, shared_gram)
        for batch in batches
    )
    return pa.concat_arrays(list(solutions))


def _solve_batch(
    sums: np.ndarray, rank: int, regularization: float, shared_gram: np.ndarray | float
) -> pa.StructArray:
    triu_rows, triu_cols = np.triu_indices(rank)
    columns = np.empty((rank, rank), np.intp)
    columns[triu_rows, triu_cols] = columns[triu_cols, triu_rows] = np.arange(
        FIRST_TARGET + rank, sums.shape[1]
    )
    grams = sums[:, columns] + shared_gram
    targets = sums[:, FIRST_TARGET : FIRST_TARGET + rank]
    ridge = regularization * sums[:, COUNT]
    min_ridge = RIDGE_FLOOR * np.linalg.trace(grams)
    effective_ridge = np.maximum(ridge, min_ridge)
    regularized_grams = grams + effective_ridge[:, None, None] * np.eye(rank)
    vectors = np.linalg.solve(regularized_grams, targets[..., None])[..., 0]
    squared_norms = np.vecdot(vectors, vectors)
    # At the optimum, squared error + penalty = sum of squares - dot(vector, target).
    squared_errors = (
        sums[:, SQUARES] - np.vecdot(vectors, targets) - effective_ridge * squared_norms
    )
    solution = {
        "features": from_matrix(vectors),
        "rating_count": sums[:, COUNT].astype(np.int64),
        "squared_error": np.maximum(squared_errors, 0),
        "penalty": ridge * squared_norms,
        "floored": min_ridge > ridge,
    }
    return pa.StructArray.from_arrays(solution.values(), list(solution))
