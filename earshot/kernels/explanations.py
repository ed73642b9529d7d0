"""Match each recommendation to the most similar artist in the user's history, in bounded tiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.kernels.arrays import to_matrix


def explain_tiles(entries: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (user_name, artist, because_of, similarity) for entries where ``heard`` is false.

    Entries must also have an ``artist_id`` and non-zero ``features``, and be sorted by user_name,
    tile, heard and artist. This order breaks similarity ties by ascending artist name.
    """
    pending = []
    for batch in entries:
        rows = pa.concat_batches([*pending, batch])
        # Buffer the last tile, since it may continue in the next batch.
        last_tile_start = _find_tile_starts(rows)[-1]
        yield _explain_batch(rows.slice(0, last_tile_start))
        pending = [rows.slice(last_tile_start)]
    yield from map(_explain_batch, pending)


def _find_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    key_changes = (
        pc.not_equal(rows[key][1:], rows[key][:-1]) for key in ("user_name", "tile")
    )
    return np.append(0, np.flatnonzero(pc.or_(*key_changes)) + 1)


def _explain_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    vectors = to_matrix(rows["features"])
    ids = rows["artist_id"].to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    in_history = rows["heard"].to_numpy(zero_copy_only=False)
    nearest = np.zeros(len(rows), np.int64)
    similarity = np.full(len(rows), -np.inf)
    starts = _find_tile_starts(rows).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        history_start = start + in_history[start:end].searchsorted(True)
        if start < history_start < end:
            # Unlike matmul, einsum gives identical vectors exactly equal cosine similarities.
            cosines = np.einsum(
                "ik,jk->ij", vectors[start:history_start], vectors[history_start:end]
            )
            cosines[ids[start:history_start, None] == ids[history_start:end]] = -np.inf
            nearest[start:history_start] = history_start + cosines.argmax(axis=1)
            similarity[start:history_start] = cosines.max(axis=1)
    matched = np.flatnonzero(similarity > -np.inf)
    return pa.record_batch(
        {
            "user_name": rows["user_name"].take(matched),
            "artist": rows["artist"].take(matched),
            "because_of": rows["artist"].take(nearest[matched]),
            "similarity": similarity[matched],
        }
    )
