"""Byte-level BPE encoding and decoding, without a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.kernels.arrays import spans
from earshot.llm.batches import offsets, apply_arrow_udf, to_string_list
from earshot.llm.columns import sanitize_text, with_struct_fields
from earshot.llm.merging import BpeMerger

# GPT-2 pre-tokenization pattern. Each resulting pre-token is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Exclusive upper bound on token ids, since every task holds the vocabulary in memory.
MAX_TOKENS = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Token merge ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not all(0 <= rank < MAX_TOKENS for rank in self.ranks.values()):
            raise ValueError(f"ranks must lie between 0 and {MAX_TOKENS}")

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each full text into ``token_ids``, overwriting any existing column of that name.

    Special tokens are encoded as ordinary text. A null or empty text produces an empty list. When
    pairs have equal rank, the leftmost merges first. Rows are processed independently: duplicates
    are preserved, other columns may be null, and empty input produces empty output.
    """
    return docs.withColumn(
        "token_ids",
        apply_arrow_udf(_build_encoder(vocabulary), "array<int>", sanitize_text()),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The output is binary because a partial token sequence may end mid-character. An empty list
    decodes to empty bytes. The result is null for a null list, a null id or an out-of-vocabulary id.
    """
    decoded = apply_arrow_udf(_build_decoder(vocabulary), "binary", F.col("token_ids"))
    return encoded.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` then ``decode`` as one UDF, using one Python worker per task instead of two.

    Also add ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format that
    training jobs memory-map.
    """
    encoder = _build_encoder(vocabulary)
    decoder = _build_decoder(vocabulary)

    def round_trip(texts: pa.Array) -> dict:
        ids = encoder(texts)
        packed = [
            row.astype("<u4").tobytes() for row in ids.to_numpy(zero_copy_only=False)
        ]
        return {"token_ids": ids, "packed_ids": packed, "decoded": decoder(ids)}

    result_schema = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_struct_fields(
        docs, apply_arrow_udf(round_trip, result_schema, sanitize_text())
    )


def _build_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    return partial(
        _encode_texts, regex.compile(vocabulary.pattern), BpeMerger(vocabulary.ranks)
    )


def _build_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
    tokens = pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )
    return partial(_decode_ids, tokens)


def _encode_texts(
    pattern: regex.Pattern, merger: BpeMerger, texts: pa.Array
) -> pa.Array:
    """Encode each distinct pre-token in the slice once and reuse its ids for every occurrence."""
    pretokens = [
        pattern.findall(text, concurrent=False) for text in to_string_list(texts)
    ]
    dict_encoded = pa.array(
        list(chain.from_iterable(pretokens)), pa.binary()
    ).dictionary_encode()
    tokens, counts = merger.encode(to_string_list(dict_encoded.dictionary))
    indices = dict_encoded.indices.to_numpy()
    row_offsets = offsets(counts[indices])[offsets(list(map(len, pretokens)))]
    return pa.ListArray.from_arrays(
        row_offsets, tokens[spans(offsets(counts)[indices], counts[indices])]
    )


def _decode_ids(tokens: pa.Array, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    row_offsets = offsets(lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(row_offsets, token_bytes, mask=lists.is_null()), b""
    )
