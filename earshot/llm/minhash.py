"""Shingle sets, MinHash signatures, and signature and Jaccard checks on bounded candidate cells."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from earshot.kernels.arrays import from_matrix, find_key_runs
from earshot.llm.batches import offsets, to_string_list
from earshot.llm.words import hash_words, sorted_distinct

# Each MinHash value is reduced to 16 bits, so a band of four packs into one 64-bit integer.
ROWS_PER_BAND = 4
# Sentinel band for candidate pairs that are checked regardless of which bands they share.
ANY_BAND = -1
# Maximum probability that the signature check rejects a pair exactly at the threshold.
FALSE_REJECTION_RATE = 1e-6
MAX_MATRIX_CELLS = 2**22
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is ``shingle_words`` consecutive words. A pair with similarity s shares no band with
    probability (1 - s**4) ** bands. With the defaults, that is 5e-6 at the threshold and 5e-8 at
    80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
        ``shingle_words`` yields one shingle, and a text without words yields none.
        """
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(token_lists.flatten(), "")
        words = token_lists.flatten().filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        word_counts = np.bincount(rows, minlength=len(texts))
        padding = self.shingle_words - 1
        starts = offsets(word_counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        word_hashes = hash_words(to_string_list(words.dictionary))
        padded[np.arange(len(rows)) + rows * padding] = word_hashes[
            words.indices.to_numpy()
        ]
        shingles = np.zeros(starts[-1], np.uint64)
        for pos in range(self.shingle_words):
            shingles = (shingles ^ shingles >> 29) * HASH_MULTIPLIER + padded[
                pos : pos + len(shingles)
            ]
        ends = starts[:-1] + np.maximum(word_counts - padding, word_counts > 0)
        return [
            sorted_distinct(shingles[a:b])
            for a, b in zip(starts[:-1], ends, strict=True)
        ]

    def sketch(self, texts: pa.Array) -> dict:
        """Return each text's shingle count, 128-bit set fingerprint and banded signature."""
        sets = self.shingle_sets(texts)
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets)
        non_empty_rows = np.flatnonzero(sizes)
        hashed = np.empty_like(shingles)
        starts = offsets(sizes)[non_empty_rows]
        num_hashes = self.bands * ROWS_PER_BAND
        hash_params = np.random.default_rng(self.seed).integers(
            2**64, size=(num_hashes, 2), dtype="u8"
        )
        min_hashes = np.zeros((len(sets), num_hashes), np.uint64)
        for column, (factor, addend) in enumerate(hash_params):
            np.multiply(shingles, factor | 1, out=hashed)
            hashed += addend
            min_hashes[non_empty_rows, column] = np.minimum.reduceat(hashed, starts)
        return {
            "n_shingles": sizes,
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets
            ],
            "signature": from_matrix(
                (min_hashes * HASH_MULTIPLIER >> 48).astype(np.uint16).view(np.int64)
            ),
        }

    def least_agreement(self) -> int:
        """Return the minimum number of matching MinHash values required of a candidate pair.

        A true match falls below this with probability at most ``FALSE_REJECTION_RATE``.
        """
        n = self.bands * ROWS_PER_BAND
        threshold = self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
            for k in range(n + 1)
        )
        return sum(cdf <= FALSE_REJECTION_RATE for cdf in accumulate(binomial_pmf))

    def confirm(self, cell: pa.RecordBatch) -> list[tuple[int, int]]:
        """Compare a cell's (doc_id, text) rows by exact Jaccard similarity of their shingle sets.

        Returns one edge for each document linked, directly or transitively, to an earlier one.
        """
        sets = self.shingle_sets(cell["text"])
        doc_ids = cell["doc_id"].to_pylist()
        sizes = np.array(list(map(len, sets)))
        overlap = _compute_intersection_sizes(sets)
        adjacency = (overlap > 0) & (
            100 * overlap >= self.percent * (sizes[:, None] + sizes - overlap)
        )
        edges, unvisited = [], np.ones(len(doc_ids), bool)
        for root in range(len(doc_ids)):
            frontier, unvisited[root] = [root] if unvisited[root] else [], False
            while len(frontier):
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
                unvisited[frontier] = False
                edges += [(doc_ids[node], doc_ids[root]) for node in frontier]
        return edges


def verify_signatures(
    least_agreement: int, cell: pa.RecordBatch
) -> list[tuple[int, int]]:
    """Return (cell, doc_id) for documents whose signature matches one from another component.

    Probe rows are compared with non-probe rows. A pair counts only in the first band it shares,
    so it is confirmed once no matter how many buckets contain it.
    """
    bands = cell["signature"].flatten().to_numpy().reshape(len(cell), -1)
    min_hashes = bands.view(np.uint16)
    component_ids = cell["component_id"].to_numpy()
    band_ids = cell["band"].to_numpy()
    is_probe = cell["is_probe"].to_numpy(zero_copy_only=False)
    has_match = np.zeros(len(cell), bool)
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(~is_probe & (component_ids != component_ids[probe]))
        if band_ids[probe] != ANY_BAND:
            candidates = candidates[
                (bands[candidates] == bands[probe]).argmax(axis=1) == band_ids[probe]
            ]
        candidates = candidates[
            (min_hashes[candidates] == min_hashes[probe]).sum(axis=1) >= least_agreement
        ]
        has_match[candidates], has_match[probe] = True, len(candidates) > 0
    cell_id = cell["cell"][0].as_py()
    return [
        (cell_id, doc_id)
        for doc_id in set(cell["doc_id"].to_numpy()[has_match].tolist())
    ]


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets using incidence matrix products."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    _, doc_freqs = find_key_runs(shingles[order])
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    starts = offsets(doc_freqs)
    block_width = max(1, MAX_MATRIX_CELLS // len(sets))
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for block_start in range(0, len(doc_freqs), block_width):
        block = doc_freqs[block_start : block_start + block_width]
        incidence = np.zeros((len(sets), len(block)), np.float32)
        columns = np.repeat(np.arange(len(block)), block)
        incidence[
            set_ids[starts[block_start] : starts[block_start + len(block)]], columns
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
