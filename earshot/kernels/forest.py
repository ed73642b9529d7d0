"""Find connected components within one partition of the edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_roots(links: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (node, root) for each node in the (one, other, one_rank, other_rank) edges.

    A component's root is its lowest-ranked node.
    """
    batches = list(links)
    if not batches:
        return
    endpoints = pc.dictionary_encode(_concat_columns(batches, "one", "other"))
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = _concat_columns(batches, "one_rank", "other_rank").to_numpy()
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    indexed_edges = np.argsort(rank_order)[codes].reshape(2, -1)
    roots = _find_component_roots(indexed_edges, len(nodes))
    yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _concat_columns(batches: list[pa.RecordBatch], *columns: str) -> pa.Array:
    return pa.concat_arrays([batch[column] for column in columns for batch in batches])


def _find_component_roots(links: np.ndarray, count: int) -> np.ndarray:
    """Run union-find with path compression, attaching each edge's higher root to its lower root."""
    roots = np.arange(count)
    while links.size:
        np.minimum.at(roots, links.max(axis=0), links.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        links = roots[links]
        links = links[:, links[0] != links[1]]
    return roots
