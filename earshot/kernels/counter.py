"""Compute the retraining counter within one span of (second, requests) batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def summarize_span(span: pa.Table, threshold: int) -> pa.Table:
    """Return one row summarizing the span's effect on the counter for any initial value.

    The list columns have one entry per batch that could end the span's first generation:
    ``reached`` is the cumulative request count at that batch, ``ended`` is the number of
    generations completed in the span, and ``left`` is the final counter value.
    """
    cumulative_requests, next_end = _find_generation_ends(
        span.sort_by("second"), threshold
    )
    completed = np.ones(len(cumulative_requests), np.int64)
    remainder = cumulative_requests[-1] - cumulative_requests
    for batch in np.flatnonzero(next_end < len(cumulative_requests))[::-1]:
        completed[batch], remainder[batch] = (
            completed[next_end[batch]] + 1,
            remainder[next_end[batch]],
        )
    first_ends = slice(np.searchsorted(cumulative_requests, threshold) + 1)
    return pa.table(
        {
            "span": span["span"][:1],
            "total": cumulative_requests[-1:],
            "reached": [cumulative_requests[first_ends]],
            "ended": [completed[first_ends]],
            "left": [remainder[first_ends]],
        }
    )


def assign_generations(
    span: pa.Table, threshold: int, generation: int, counter: int
) -> pa.Table:
    """Assign a generation to each batch, given the span's initial generation and counter."""
    span = span.select(["second", "requests"]).sort_by("second")
    cumulative_requests, next_end = _find_generation_ends(span, threshold)
    is_end = np.zeros(len(cumulative_requests), np.int64)
    batch = np.searchsorted(cumulative_requests, threshold - counter)
    while batch < len(cumulative_requests):
        is_end[batch], batch = 1, next_end[batch]
    return span.append_column(
        "generation", pa.array(generation + np.cumsum(is_end) - is_end)
    )


def _find_generation_ends(
    span: pa.Table, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each batch's cumulative requests and where a generation starting after it ends."""
    cumulative_requests = np.cumsum(span["requests"].to_numpy())
    return cumulative_requests, np.searchsorted(
        cumulative_requests, cumulative_requests + threshold
    )
