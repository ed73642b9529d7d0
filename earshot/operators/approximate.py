"""Approximate top-k search, for when even a pruned exact search is too expensive.

Queries are clustered into cells by direction, and each cell gets its own candidate shortlist.
The required shortlist size depends on the data, so it is calibrated: an exact search on a sample
of queries provides the ground truth, and the shortlists are made just large enough to reach the
target recall. Every query gets results, and every returned score is exact.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from earshot.kernels.arrays import from_matrix, to_matrix
from earshot.kernels.cells import CellAssigner, cells_within_reach, nearest_cells, place
from earshot.kernels.matching import BOUND_MARGIN
from earshot.operators.matching import (
    SearchLimits,
    as_candidates,
    merge_top_k,
    normalize_features,
    search_cells,
    top_matches,
    top_matches_of_few,
    drop_self_matches,
)
from earshot.operators.ordering import top_per_group
from earshot.scratch import materialize
from earshot.session import run_concurrently

MAX_CELLS = 16_384
SAMPLED_QUERIES = 512


class _ProbeMatches(NamedTuple):
    """Exact matches for a few probe vectors: the probe index, vector and score of each match."""

    probes: np.ndarray
    vectors: np.ndarray
    scores: np.ndarray


def approximate_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the approximate top ``k`` candidates per query, targeting the given ``recall``.

    A cell's shortlist contains the candidates that score in or near the top ``k`` for its centre.
    """
    centres, sample = sample_centres(normalize_features(queries), queries.count())
    if not len(sample):
        return top_matches(queries, candidates, k, limits=limits)
    ground_truth = _find_exact_matches(np.vstack([centres, sample]), candidates, k)
    is_centre = ground_truth.probes < len(centres)
    thresholds = np.full(len(centres), np.inf)
    np.minimum.at(
        thresholds, ground_truth.probes[is_centre], ground_truth.scores[is_centre]
    )

    query_cells = nearest_cells(sample, centres)[1][
        ground_truth.probes[~is_centre] - len(centres)
    ]
    match_vectors = ground_truth.vectors[~is_centre]
    score_gaps = thresholds[query_cells] - (centres[query_cells] * match_vectors).sum(
        axis=1
    )
    norms = np.linalg.norm(match_vectors, axis=1)
    required_margins = np.append(score_gaps[norms > 0] / norms[norms > 0], 0.0)
    margin = max(np.quantile(required_margins, recall, method="higher"), 0.0) + (
        BOUND_MARGIN - 1
    )

    cell_queries, cell_candidates = run_concurrently(
        queries.sparkSession,
        lambda: assign_to_cells(queries, centres, nearest_cells),
        lambda: assign_to_cells(
            candidates,
            centres,
            partial(cells_within_reach, bars=thresholds, reach=margin),
        ),
    )
    return merge_top_k(search_cells(cell_queries, cell_candidates, k, limits=limits), k)


def approximate_neighbours(
    queries: DataFrame, k: int, recall: float, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return ``k`` approximate cosine neighbours per non-zero row, targeting the given ``recall``.

    Each row probes only its own cell, but is indexed in several nearby. Self-matches are excluded.
    """
    queries = normalize_features(queries)
    candidates = limit_duplicate_vectors(queries, k + 1)
    centres, sample = sample_centres(candidates, candidates.count())
    if not len(sample):
        return drop_self_matches(
            top_matches(queries, candidates, k + 1, limits=limits), k
        )
    ground_truth = _find_exact_matches(sample, candidates, k + 1)
    query_cells = nearest_cells(sample, centres)[1][ground_truth.probes]
    centre_scores = (centres @ vector for vector in ground_truth.vectors)
    cell_ranks = [
        (scores >= scores[cell]).sum()
        for scores, cell in zip(centre_scores, query_cells)
    ]
    # One of the k + 1 matches is the probe itself, which is always found.
    cells_per_candidate = int(
        np.quantile(cell_ranks, (recall * k + 1) / (k + 1), method="higher")
    )

    cell_candidates = assign_to_cells(
        candidates, centres, partial(nearest_cells, count=cells_per_candidate)
    )
    cell_sizes = dict(cell_candidates.groupBy("cell").count().collect())
    eligible_cells = np.array(
        sorted(cell for cell, size in cell_sizes.items() if size > k)
    )
    if not len(eligible_cells):
        return drop_self_matches(
            top_matches(queries, candidates, k + 1, limits=limits), k
        )
    cell_queries = assign_to_cells(
        queries, centres, partial(nearest_cells, among=eligible_cells)
    )
    return drop_self_matches(
        search_cells(cell_queries, cell_candidates, k + 1, limits=limits), k
    )


def limit_duplicate_vectors(queries: DataFrame, k: int) -> DataFrame:
    """Materialize queries as candidates. Ties go to the lower id, so ``k`` per vector suffice."""
    eligible = top_per_group(queries, [F.hash("features"), "features"], ["query_id"], k)
    return materialize(as_candidates(eligible, "query_id"))


def assign_to_cells(
    vectors: DataFrame, centres: np.ndarray, placement: CellAssigner, *more: str
) -> DataFrame:
    """Materialize a row per vector and assigned ``cell``; ``more`` columns go to ``placement``."""
    schema = StructType([*vectors.schema, StructField("cell", LongType())])
    assign_batches = partial(place, centres=centres, placement=placement, more=more)
    return materialize(vectors.mapInArrow(assign_batches, schema))


def sample_centres(
    unit_vectors: DataFrame, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cell centres and a disjoint sample, both bounded and hash-sampled for reproducibility.

    Sampled centres follow the density of the data, which balances the cell sizes.
    """
    num_cells = min(MAX_CELLS, max(1, math.isqrt(count)))
    key = unit_vectors.columns[0]
    sample = (
        unit_vectors.orderBy(F.xxhash64(key))
        .limit(num_cells + SAMPLED_QUERIES)
        .toArrow()
    )
    vectors = to_matrix(sample["features"])
    return vectors[:num_cells], vectors[num_cells:]


def _find_exact_matches(
    probes: np.ndarray, candidates: DataFrame, k: int
) -> _ProbeMatches:
    """Find each probe's exact top ``k``. The probe count is bounded, so broadcasting is safe."""
    probe_table = pa.table(
        {"query_id": np.arange(len(probes)), "features": from_matrix(probes)}
    )
    matches = top_matches_of_few(
        candidates.sparkSession.createDataFrame(probe_table), candidates, k
    )
    rows = candidates.join(F.broadcast(matches), "candidate_id").toArrow()
    vectors = to_matrix(rows["features"]).reshape(len(rows), probes.shape[1])
    return _ProbeMatches(rows["query_id"].to_numpy(), vectors, rows["score"].to_numpy())
