"""Count artist co-occurrences (shared listeners) using the stripes pattern.

A stripe packs one artist's counts for a band of other artists into a single value. Tasks
pre-aggregate their counts before the shuffle, so only artist pairs that could reach the top k are
materialized as rows.

Artists are numbered from 1 in name order. A *key* packs a pair into one 64-bit integer, with the
artist in the high 32 bits and the other artist in the low 32 bits, so that one sort orders both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.kernels.arrays import find_key_runs, spans, unnest

# Per-task memory limits for buffered input and for the counts generated from it.
BYTES_PER_FLUSH = 32 * 2**20
MAX_COUNTS_PER_BATCH = 2**20

ENTRY_DTYPE = np.dtype([("other", "<u4"), ("shared", "<u4")])
LOW_32_BITS_MASK = 2**32 - 1


class CooccurrenceCounts(NamedTuple):
    """Partial ``shared`` listener counts per key, with the artist's ``uncounted`` listeners."""

    keys: np.ndarray
    shared: np.ndarray
    uncounted: np.ndarray

    def take(self, indices: np.ndarray | slice) -> CooccurrenceCounts:
        return CooccurrenceCounts(*(column[indices] for column in self))

    def plus(self, more: CooccurrenceCounts) -> CooccurrenceCounts:
        """Merge with ``more``, summing ``shared`` per key. The result is sorted by key."""
        combined = CooccurrenceCounts(*map(np.concatenate, zip(self, more)))
        key_order = np.argsort(combined.keys, kind="stable")
        starts, _ = find_key_runs(combined.keys[key_order])
        shared = np.add.reduceat(combined.shared[key_order], starts)
        return combined.take(key_order[starts])._replace(shared=shared)


def count_stripes(
    baskets: Iterable[pa.RecordBatch], band_width: int
) -> Iterator[pa.RecordBatch]:
    """Yield (artist_no, band, counts) from baskets of co-occurring ``artists`` and ``others``."""
    buffered, buffered_bytes = [], 0
    for batch in baskets:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BYTES_PER_FLUSH:
            yield from _build_stripes(pa.Table.from_batches(buffered), band_width)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield from _build_stripes(pa.Table.from_batches(buffered), band_width)


def find_candidate_pairs(
    stripes: Iterable[pa.RecordBatch], band_width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate stripes, sorted by artist and band, into (artist_no, other_no, shared) rows.

    Keep each stripe's top ``k``, plus any artist that could enter the top ``k`` once the caller
    adds the ``uncounted`` listeners.
    """
    pending = CooccurrenceCounts(*np.empty((3, 0), np.int64))
    for batch in stripes:
        counts = pending.plus(_unpack_stripes(batch))
        # Buffer the last stripe, since it may continue in the next batch.
        starts, _ = find_key_runs(_to_stripe_keys(counts.keys, band_width))
        yield _select_candidate_pairs(counts.take(slice(starts[-1])), band_width, k)
        pending = counts.take(slice(starts[-1], None))
    yield _select_candidate_pairs(pending, band_width, k)


def _build_stripes(baskets: pa.Table, band_width: int) -> Iterator[pa.RecordBatch]:
    """Yield stripes in artist order, counting ``others`` across each artist's baskets."""
    basket_of_artist, artists = unnest(baskets["artists"])
    basket_of_other, others = unnest(baskets["others"])
    artist_order = np.argsort(artists)
    artists, basket_of_artist = (
        artists[artist_order].astype(np.int64),
        basket_of_artist[artist_order],
    )
    starts, sizes = (
        per_basket[basket_of_artist] for per_basket in find_key_runs(basket_of_other)
    )
    batch_starts, _ = find_key_runs(np.cumsum(sizes) // MAX_COUNTS_PER_BATCH)
    for start, end in pairwise([*batch_starts, len(artists)]):
        keys = np.repeat(artists[start:end] << 32, sizes[start:end])
        keys |= others[spans(starts[start:end], sizes[start:end])]
        keys.sort()
        run_starts, shared = find_key_runs(keys)
        yield _pack_stripes(keys[run_starts], shared, band_width)


def _select_candidate_pairs(
    counts: CooccurrenceCounts, band_width: int, k: int
) -> pa.RecordBatch:
    counts = counts.take(counts.keys >> 32 != counts.keys & LOW_32_BITS_MASK)
    stripe_keys = _to_stripe_keys(counts.keys, band_width)
    keys, shared, uncounted = counts.take(np.lexsort((-counts.shared, stripe_keys)))
    starts, sizes = find_key_runs(stripe_keys)
    kth_indices = np.repeat(starts + np.minimum(sizes, k) - 1, sizes)
    max_margin = shared + uncounted - shared[kth_indices]
    is_candidate = (max_margin > 0) | ((max_margin == 0) & (keys <= keys[kth_indices]))
    return pa.record_batch(
        {
            "artist_no": keys[is_candidate] >> 32,
            "other_no": keys[is_candidate] & LOW_32_BITS_MASK,
            "shared": shared[is_candidate],
        }
    )


def _to_stripe_keys(keys: np.ndarray, band_width: int) -> np.ndarray:
    """Replace the other artist in each key with its band."""
    return (keys & ~LOW_32_BITS_MASK) | ((keys & LOW_32_BITS_MASK) // band_width)


def _pack_stripes(
    keys: np.ndarray, shared: np.ndarray, band_width: int
) -> pa.RecordBatch:
    entries = np.empty(len(keys), ENTRY_DTYPE)
    entries["other"], entries["shared"] = keys & LOW_32_BITS_MASK, shared
    stripe_keys = _to_stripe_keys(keys, band_width)
    starts, _ = find_key_runs(stripe_keys)
    offsets = (np.append(starts, len(keys)) * ENTRY_DTYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.view(np.uint8))]
    return pa.record_batch(
        {
            "artist_no": stripe_keys[starts] >> 32,
            "band": stripe_keys[starts] & LOW_32_BITS_MASK,
            "counts": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _unpack_stripes(stripes: pa.RecordBatch) -> CooccurrenceCounts:
    entries = np.frombuffer(b"".join(stripes["counts"].to_pylist()), ENTRY_DTYPE)
    sizes = pc.binary_length(stripes["counts"]).to_numpy() // ENTRY_DTYPE.itemsize
    keys = np.repeat(stripes["artist_no"].to_numpy() << 32, sizes) | entries["other"]
    return CooccurrenceCounts(
        keys, entries["shared"], np.repeat(stripes["uncounted"].to_numpy(), sizes)
    )
