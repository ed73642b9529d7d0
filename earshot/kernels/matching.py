"""Top-k maximum inner product search between a chunk of queries and a chunk of candidates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.kernels.arrays import to_matrix, unnest

ArrowRows = pa.Table | pa.RecordBatch

CANDIDATE_BLOCK_SIZE = 512
MAX_CACHED_SCORES = 2**16
NO_ID = np.iinfo(np.int64).max
# Widen the norm bound by more than any rounding error, so that pruning never drops a tie.
BOUND_MARGIN = 1 + 1e-9


class CandidateBlock:
    """A block of candidates sorted by id, so that argmax breaks ties by lowest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        id_order = np.argsort(ids)
        self.ids = ids[id_order]
        self.vectors = vectors[id_order]
        self.longest = np.linalg.norm(vectors, axis=1).max() * BOUND_MARGIN
        vector_bytes = self.vectors.view(f"V{self.vectors[0].nbytes}").ravel()
        _, first_indices, inverse = np.unique(
            vector_bytes, return_index=True, return_inverse=True
        )
        self._copies = np.flatnonzero(first_indices[inverse] != np.arange(len(ids)))
        self._originals = first_indices[inverse[self._copies]]

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Compute dot products, forcing duplicate vectors to tie as BLAS summation order varies."""
        scores = queries @ self.vectors.T
        scores[:, self._copies] = scores[:, self._originals]
        return scores


def build_candidate_blocks(candidates: ArrowRows) -> list[CandidateBlock]:
    """Split (candidate_id, features) rows into blocks by descending vector norm."""
    ids = candidates["candidate_id"].to_numpy()
    vectors = to_matrix(candidates["features"])
    norm_order = np.argsort(-np.linalg.norm(vectors, axis=1))
    chunks = (
        norm_order[start : start + CANDIDATE_BLOCK_SIZE]
        for start in range(0, len(ids), CANDIDATE_BLOCK_SIZE)
    )
    return [CandidateBlock(ids[chunk], vectors[chunk]) for chunk in chunks]


class TopKAccumulator:
    """Track the top ``k`` candidates for each (query_id, features) row, breaking ties by lower id.

    An optional ``floor`` column sets the minimum score. If ``floor_id`` is also present, a
    candidate scoring exactly ``floor`` is kept only if its id is less than ``floor_id``.
    """

    def __init__(self, queries: ArrowRows, k: int):
        self.query_ids = queries["query_id"].to_numpy()
        self.vectors = to_matrix(queries["features"])
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.k = k
        self.vacant = NO_ID
        if "floor_id" in queries.column_names:
            self.vacant = queries["floor_id"].to_numpy()[:, None]
        self.ids = np.full((len(queries), k), self.vacant)
        self.scores = np.full((len(queries), k), -np.inf)
        if "floor" in queries.column_names:
            self.scores[:] = queries["floor"].to_numpy()[:, None]

    def offer(
        self,
        blocks: list[CandidateBlock],
        excluded_rows: np.ndarray,
        excluded_ids: np.ndarray,
    ) -> None:
        """Update the top ``k`` from ``blocks``, skipping excluded (query row, candidate id) pairs.

        A score is bounded by the product of the two norms, so a query is pruned once that bound
        falls below its k-th best score. ``excluded_rows`` must be sorted in ascending order.
        """
        for block in blocks:
            is_active = self.lengths * block.longest >= self.scores[:, -1]
            if not is_active.any():
                break
            active_exclusions = is_active[excluded_rows]
            excluded_rows = excluded_rows[active_exclusions]
            excluded_ids = excluded_ids[active_exclusions]
            columns = np.searchsorted(block.ids[:-1], excluded_ids)
            in_block = block.ids[columns] == excluded_ids
            self._score(
                np.flatnonzero(is_active),
                block,
                excluded_rows[in_block],
                columns[in_block],
            )

    def to_batch(self) -> pa.RecordBatch:
        """Return the current top ``k`` as (query_id, place, candidate_id, score) rows."""
        rows, ranks = np.nonzero(self.ids != self.vacant)
        return pa.record_batch(
            {
                "query_id": self.query_ids[rows],
                "place": ranks.astype(np.int32) + 1,
                "candidate_id": self.ids[rows, ranks],
                "score": self.scores[rows, ranks],
            }
        )

    def _score(
        self,
        rows: np.ndarray,
        block: CandidateBlock,
        excluded_rows: np.ndarray,
        excluded_columns: np.ndarray,
    ) -> None:
        """Score the given query rows against a block, in chunks that fit in the CPU cache."""
        chunk_size = MAX_CACHED_SCORES // len(block.ids)
        for start in range(0, len(rows), chunk_size):
            chunk = rows[start : start + chunk_size]
            scores = block.scores(self.vectors[chunk])
            exclusions = slice(*excluded_rows.searchsorted([chunk[0], chunk[-1] + 1]))
            scores[
                chunk.searchsorted(excluded_rows[exclusions]),
                excluded_columns[exclusions],
            ] = -np.inf
            self._admit(chunk, block, scores)

    def _admit(
        self, rows: np.ndarray, block: CandidateBlock, scores: np.ndarray
    ) -> None:
        """Merge a block's best candidates into the top ``k`` of the given query rows."""
        tolerance = self.lengths[rows] * block.longest * (BOUND_MARGIN - 1)
        thresholds = np.maximum(self.scores[rows, -1] - tolerance, np.finfo(float).min)
        can_improve = scores.max(axis=1) >= thresholds
        if not can_improve.any():
            return
        rows = rows[can_improve]
        top_columns, is_valid = _select_top_k_columns(
            scores[can_improve], thresholds[can_improve], self.k
        )
        # Sum from left to right so that a pair gets the same score in every task and in SQL.
        deterministic_scores = (
            self.vectors[rows, None] * block.vectors[top_columns]
        ).cumsum(axis=2)[..., -1]
        merged_ids = np.hstack(
            [self.ids[rows], np.where(is_valid, block.ids[top_columns], NO_ID)]
        )
        merged_scores = np.hstack(
            [self.scores[rows], np.where(is_valid, deterministic_scores, -np.inf)]
        )
        top_k = np.lexsort((merged_ids, -merged_scores))[:, : self.k]
        self.ids[rows] = np.take_along_axis(merged_ids, top_k, axis=1)
        self.scores[rows] = np.take_along_axis(merged_scores, top_k, axis=1)


def match_queries(
    queries: ArrowRows, blocks: list[CandidateBlock], k: int
) -> pa.RecordBatch:
    """Return each query's top ``k``, excluding candidate ids in its optional ``barred`` column."""
    accumulator = TopKAccumulator(queries, k)
    accumulator.offer(blocks, *_get_exclusions(queries))
    return accumulator.to_batch()


def match_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Run ``match_queries`` on cogrouped query and candidate tables."""
    return pa.Table.from_batches(
        [match_queries(queries, build_candidate_blocks(candidates), k)]
    )


def match_candidates(
    candidates: Iterable[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` in a candidate partition; ``barred`` lists query ids to skip."""
    accumulator = TopKAccumulator(queries.sort_by("query_id"), k)
    for batch in candidates:
        candidate_rows, query_ids = _get_exclusions(batch)
        query_rows = np.searchsorted(accumulator.query_ids, query_ids)
        row_order = np.argsort(query_rows)
        excluded_ids = batch["candidate_id"].to_numpy()[candidate_rows[row_order]]
        accumulator.offer(
            build_candidate_blocks(batch), query_rows[row_order], excluded_ids
        )
    yield accumulator.to_batch()


def with_score_thresholds(queries: pa.Table, thresholds: pa.Table) -> pa.Table:
    """Add ``floor`` and ``floor_id`` from each query's matching row in ``thresholds``, if any."""
    matched = thresholds.take(
        pc.index_in(queries["query_id"], thresholds["query_id"].combine_chunks())
    )
    with_floor = queries.append_column("floor", matched["score"].fill_null(-np.inf))
    return with_floor.append_column(
        "floor_id", matched["candidate_id"].fill_null(NO_ID)
    )


def _select_top_k_columns(
    scores: np.ndarray, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` top-scoring columns per row and a mask of those meeting its threshold.

    Repeated argmax breaks ties by lowest column index. Modifies ``scores`` in place.
    """
    rows = np.arange(len(scores))
    top_columns = []
    is_valid = []
    for _ in range(k):
        columns = scores.argmax(axis=1)
        top_columns.append(columns)
        is_valid.append(scores[rows, columns] >= thresholds)
        if not is_valid[-1].any():
            break
        scores[rows, columns] = -np.inf
    return np.column_stack(top_columns), np.column_stack(is_valid)


def _get_exclusions(rows: ArrowRows) -> tuple[np.ndarray, np.ndarray]:
    if "barred" in rows.column_names:
        return unnest(rows["barred"])
    return np.empty(0, np.int64), np.empty(0, np.int64)
