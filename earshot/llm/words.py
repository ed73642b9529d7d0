"""Convert batches of texts to NumPy arrays of code points and words."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from earshot.kernels.arrays import find_key_runs
from earshot.llm.batches import offsets, to_string_list

# Kana and ideographs are written without spaces, so each character counts as a word.
CJK_CODE_POINTS = range(0x3040, 0xA000)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words in reading order, each with its row index, code point span and ``vocabulary`` index.

    The words of row ``r`` are in the slice ``firsts[r]:firsts[r + 1]``.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    firsts: np.ndarray
    vocabulary: list[str]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one code point array with newlines around each text, and the texts' start offsets."""
    joined = "\n".join(["", *texts, ""]).encode("utf-32-le")
    starts = offsets([len(text) + 1 for text in texts]) + 1
    return np.frombuffer(joined, np.uint32).astype(np.intp), starts


def normalize_code_points(
    codes: np.ndarray, predicate: Callable[[str], bool]
) -> np.ndarray:
    """Lowercase combining marks and characters matching ``predicate``; map all others to 0."""
    lookup_table = np.zeros(codes.max() + 1, np.uint32)
    lookup_table[codes] = 1
    for code in np.flatnonzero(lookup_table).tolist():
        character = chr(code)
        should_keep = predicate(character) or unicodedata.category(character) in (
            "Mn",
            "Mc",
        )
        lookup_table[code] = ord(character.lower()[0]) if should_keep else 0
    return lookup_table.take(codes)


def split_words(texts: Sequence[str], joiners: str = "") -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric runs, merging runs separated by one of ``joiners``."""
    codes, text_starts = to_code_points(texts)
    normalized = normalize_code_points(codes, str.isalnum)
    if joiners:
        gaps = (
            np.flatnonzero(
                (normalized[:-2] > 0) & (normalized[1:-1] == 0) & (normalized[2:] > 0)
            )
            + 1
        )
        gaps = gaps[np.isin(codes[gaps], list(map(ord, joiners)))]
        normalized[gaps] = codes[gaps]
    in_word = normalized > 0
    in_non_cjk_word = in_word & (
        (normalized < CJK_CODE_POINTS.start) | (normalized >= CJK_CODE_POINTS.stop)
    )
    is_boundary = ~(in_non_cjk_word[:-1] & in_non_cjk_word[1:])
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    row_offsets = np.searchsorted(starts, text_starts)
    rows = np.repeat(np.arange(len(texts)), np.diff(row_offsets))
    ids, vocabulary = _dictionary_encode_words(
        normalized.compress(in_word), ends - starts
    )
    base_offsets = text_starts[rows]
    return TokenizedTexts(
        rows, starts - base_offsets, ends - base_offsets, ids, row_offsets, vocabulary
    )


def hash_words(vocabulary: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, vocabulary))
    return np.fromiter(hashes, np.uint64, len(vocabulary))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate an integer array by sorting, which is faster than hash-based ``np.unique``."""
    values = np.sort(values)
    return values[find_key_runs(values)[0]]


def deduplicate_row_id_pairs(
    rows: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, id) pairs."""
    pairs = sorted_distinct(rows << 32 | ids)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _dictionary_encode_words(
    codes: np.ndarray, word_lengths: np.ndarray
) -> tuple[np.ndarray, list[str]]:
    """Dictionary-encode the words concatenated in ``codes``, decoding each distinct word once."""
    buffers = [None, pa.py_buffer(offsets(word_lengths) * 4), pa.py_buffer(codes)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_lengths), buffers
    ).dictionary_encode()
    word_bytes = to_string_list(encoded.dictionary)
    joined = b"".join(word_bytes).decode("utf-32-le")
    word_offsets = (offsets(list(map(len, word_bytes))) // 4).tolist()
    return encoded.indices.to_numpy().astype(np.intp), [
        joined[start:end] for start, end in pairwise(word_offsets)
    ]
