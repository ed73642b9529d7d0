"""Exact nearest neighbours by cosine similarity, for more vectors than can be broadcast.

Unit vectors all have the same norm, so the search prunes by direction instead. Vectors are
clustered into cells around centres sampled from the data. Searching a vector's own cell gives a
lower bound on its ``k``-th similarity, and it then probes only the cells that overlap that angle.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import dot
from earshot.kernels.arrays import from_matrix
from earshot.kernels.cells import cells_within_angle, nearest_cells
from earshot.operators.approximate import (
    sample_centres,
    limit_duplicate_vectors,
    assign_to_cells,
)
from earshot.operators.matching import (
    SearchLimits,
    as_candidates,
    merge_top_k,
    normalize_features,
    search_cells,
    top_matches,
    drop_self_matches,
)


def find_exact_neighbours(
    queries: DataFrame, k: int, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return the ``k`` nearest other rows for each non-zero (query_id, features) row."""
    unit_vectors = normalize_features(queries)
    if unit_vectors.count() <= limits.broadcast:
        matches = top_matches(
            unit_vectors, as_candidates(unit_vectors, "query_id"), k + 1, limits=limits
        )
    else:
        matches = search_cells(
            *plan_cell_probes(unit_vectors, k + 1, limits), k + 1, limits=limits
        )
    return drop_self_matches(matches, k)


def plan_cell_probes(
    unit_vectors: DataFrame, k: int, limits: SearchLimits
) -> tuple[DataFrame, DataFrame]:
    """Assign queries to all cells that may hold a top ``k`` match, and candidates to their own."""
    candidates = limit_duplicate_vectors(unit_vectors, k)
    centres, _ = sample_centres(candidates, candidates.count())
    cell_candidates = assign_to_cells(candidates, centres, nearest_cells)
    own_cell_matches = search_cells(
        assign_to_cells(unit_vectors, centres, nearest_cells),
        cell_candidates,
        k,
        limits=limits,
    )
    thresholds = (
        merge_top_k(own_cell_matches, k)
        .filter(F.col("place") == k)
        .selectExpr("query_id", "score AS floor")
    )
    with_thresholds = unit_vectors.join(thresholds, "query_id", "left").fillna(
        -math.inf, "floor"
    )
    cell_assigner = partial(
        cells_within_angle, rims=_compute_min_cell_cosines(cell_candidates, centres)
    )
    return (
        assign_to_cells(with_thresholds, centres, cell_assigner, "floor"),
        cell_candidates,
    )


def _compute_min_cell_cosines(
    cell_candidates: DataFrame, centres: np.ndarray
) -> np.ndarray:
    """Return the minimum cosine similarity between each cell's centre and its candidates."""
    centre_table = pa.table(
        {"cell": np.arange(len(centres)), "centre": from_matrix(centres)}
    )
    with_centres = cell_candidates.join(
        F.broadcast(cell_candidates.sparkSession.createDataFrame(centre_table)), "cell"
    )
    cosine = dot("features", "centre", centres.shape[1])
    min_cosines = dict(with_centres.groupBy("cell").agg(F.min(cosine)).collect())
    return np.array([min_cosines.get(cell, 1.0) for cell in range(len(centres))])
