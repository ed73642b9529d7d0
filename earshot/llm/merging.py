"""Vectorized byte-pair encoding (BPE) merges, with pieces batched as rows of padded matrices.

A token's id is its rank, so the next pair to merge is the one whose merged token has the lowest id.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from earshot.kernels.arrays import spans
from earshot.llm.batches import offsets

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
NO_MERGE = np.iinfo(np.int32).max
# Each piece is assigned to the narrowest bucket that fits it.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)


class MergeTable:
    """A linear-probing hash table that maps a pair of adjacent tokens to their merged token."""

    EMPTY = -1
    MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.bits = (4 * len(pairs) + 1).bit_length()
        self.keys = np.full(2**self.bits, self.EMPTY, np.int64)
        self.merged = np.full(2**self.bits, NO_MERGE, np.int32)
        keys = np.fromiter(pairs, np.int64)
        merged = np.fromiter(pairs.values(), np.int32)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self.keys[slots] == self.EMPTY
            self.keys[slots[is_empty]] = keys[is_empty]
            inserted = self.keys[slots] == keys
            self.merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next_slots(slots[~inserted])

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token for each pair, or ``NO_MERGE``."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self.keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != self.EMPTY)]
            slots[probing] = self._next_slots(slots[probing])
        return self.merged[slots].reshape(left.shape)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * self.MULTIPLIER >> (64 - self.bits)).view(
            np.int64
        )

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self.keys)


class BpeMerger:
    """Encodes pre-tokenized pieces of text using a vocabulary's merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.pairs = MergeTable(ranks)
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all pieces and the token count of each piece.

        Pieces already in the vocabulary skip merging. Matrix merging is quadratic in the width, so
        pieces longer than the widest bucket use an equivalent heap-based merge.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        bounds = offsets(sizes)
        starts = bounds[:-1]
        tokens = self.byte_tokens[np.frombuffer(b"".join(pieces), np.uint8)]
        piece_tokens = np.array(
            [self.ranks.get(piece, NO_MERGE) for piece in pieces], np.int32
        )
        in_vocab = piece_tokens != NO_MERGE
        tokens[spans(starts[in_vocab], sizes[in_vocab])] = NO_MERGE
        tokens[starts[in_vocab]] = piece_tokens[in_vocab]

        buckets = np.where(in_vocab, -1, np.searchsorted(BUCKET_WIDTHS, sizes))
        for bucket, width in enumerate(BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            positions = spans(starts[piece_indices], sizes[piece_indices])
            token_mask = np.arange(width) < sizes[piece_indices, None]
            matrix = np.full(token_mask.shape, NO_MERGE, np.int32)
            matrix[token_mask] = tokens[positions]
            tokens[positions] = self._merge_rows(matrix)[token_mask]
        for i in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            tokens[bounds[i] : bounds[i + 1]] = self._merge_long(pieces[i])
        is_token = tokens != NO_MERGE
        return tokens[is_token], np.diff(offsets(is_token)[bounds])

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Merge each row's leftmost lowest-ranked pair until no mergeable pairs remain.

        Each iteration removes finished rows and compacts the rest, shrinking the matrix by one
        column. Only the two pairs adjacent to a merge are looked up again.
        """
        result = np.full_like(matrix, NO_MERGE)
        rows = np.arange(len(matrix))
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=NO_MERGE)
        ranks = self.pairs.lookup(tokens, np.roll(tokens, -1, axis=1))
        while len(rows):
            merge_cols = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_cols]
            active = merged != NO_MERGE
            if not active.all():
                result[rows[~active], : tokens.shape[1] - 2] = tokens[~active, 1:-1]
                rows = rows[active]
                merge_cols = merge_cols[active]
                merged = merged[active]
                tokens, ranks = tokens[active], ranks[active]
            shift_mask = np.arange(tokens.shape[1] - 1) > merge_cols[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            row_idx = np.arange(len(rows))
            tokens[row_idx, merge_cols] = merged
            ranks[row_idx, merge_cols - 1] = self.pairs.lookup(
                tokens[row_idx, merge_cols - 1], merged
            )
            ranks[row_idx, merge_cols] = self.pairs.lookup(
                merged, tokens[row_idx, merge_cols + 1]
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece with a heap. Return the token starting at each byte, or ``NO_MERGE``."""
        size = len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        tokens = self.byte_tokens[list(piece)].tolist()
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and next_start[start] < size:
                end = next_start[next_start[start]]
                if (rank := self.ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start, end = heapq.heappop(heap)
            if tokens[start] != NO_MERGE and next_start[next_start[start]] == end:
                tokens[start], tokens[next_start[start]] = rank, NO_MERGE
                next_start[start], prev_start[end] = end, start
                push_candidate(prev_start[start])
                push_candidate(start)
        return tokens
