"""Assign vectors to the Voronoi cells of unit-length centroids."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from earshot.kernels.arrays import to_matrix

# An assigner takes vectors and centroids and returns the row and cell index of each assignment.
CellAssignments = tuple[np.ndarray, np.ndarray]
CellAssigner = Callable[..., CellAssignments]

MAX_SCORES_PER_BATCH = 2**18
# Tolerance in radians, large enough to cover floating-point error even for angles near 0.
ANGLE_MARGIN = 1e-6


def nearest_cells(
    vectors: np.ndarray,
    centres: np.ndarray,
    count: int = 1,
    among: np.ndarray | None = None,
) -> CellAssignments:
    """Assign each vector to its ``count`` nearest centroids by cosine similarity."""
    among = np.arange(len(centres)) if among is None else among
    scores = vectors @ centres[among].T
    if count == 1:
        return np.arange(len(vectors)), among[scores.argmax(axis=1)]
    top_indices = np.argpartition(scores, -count)[:, -count:]
    return np.repeat(np.arange(len(vectors)), count), among[top_indices.ravel()]


def cells_within_reach(
    vectors: np.ndarray, centres: np.ndarray, bars: np.ndarray, reach: float
) -> CellAssignments:
    """Assign each vector to every cell where its score could meet the threshold in ``bars``.

    The upper bound on the score holds for queries within distance ``reach`` of the centroid.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.nonzero(vectors @ centres.T + reach * norms >= bars)


def cells_within_angle(
    vectors: np.ndarray, centres: np.ndarray, floors: np.ndarray, rims: np.ndarray
) -> CellAssignments:
    """Assign each unit vector to every cell where a member could meet its cosine threshold.

    ``floors`` holds the per-vector thresholds and ``rims`` the cosines of the cell radii. By the
    triangle inequality, the angle to any member is at least the angle to its centroid minus the
    cell radius. Since members are closest to their own centroid, it is also at least half the
    difference between the vector's angles to that centroid and to its nearest centroid.
    """
    angles, max_angles, radii = (
        np.arccos(c.clip(-1, 1)) for c in (vectors @ centres.T, floors, rims)
    )
    lower_bounds = np.maximum(
        angles - radii, (angles - angles.min(axis=1, keepdims=True)) / 2
    )
    return np.nonzero(lower_bounds <= max_angles[:, None] + ANGLE_MARGIN)


def place(
    batches: Iterable[pa.RecordBatch],
    centres: np.ndarray,
    placement: CellAssigner,
    more: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    """Replicate each row once per assigned cell and append the ``cell`` column."""
    chunk_size = max(1, MAX_SCORES_PER_BATCH // len(centres))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            extra_columns = (chunk[name].to_numpy() for name in more)
            row_indices, cell_ids = placement(
                to_matrix(chunk["features"]), centres, *extra_columns
            )
            yield chunk.take(row_indices).append_column(
                "cell", pa.array(cell_ids, pa.int64())
            )
