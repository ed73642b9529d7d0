"""Counting tokens with a byte-level ``tokenizers`` model, and where its encodings may be spliced.

Such a model splits a text into pieces by a pattern that never looks back, and encodes each piece
alone. A piece is a run of letters, of digits or of other marks, with at most one space in front, or
a run of white space. So at some places a piece must end whatever lies further left or right, and
the tokens on either side are those of that side alone. These are the stable boundaries.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from earshot.llm.batches import offsets, to_string_list

ENCODED_CHUNK_SCHEMA = "tokens bigint, head map<int, int>, tail map<int, int>"
# Unicode classes on either side of a stable boundary: a run of letters or digits ends there.
STABLE_BOUNDARY_CLASSES = {"LN", "LP", "LS", "NL", "NP", "NS"}
# The first UTF-8 bytes of all white-space characters.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
MAX_KNOWN_WORDS, MAX_KNOWN_LENGTH = 500_000, 40


class ChunkEncoder:
    """The tokenizer of a ``tokenizer.json``, without truncation, padding or added special tokens.

    The string of a special token within a text is that one token, as is the library's default.
    """

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_bytes())
        splitter = definition["pre_tokenizer"] or {}
        added = definition["added_tokens"]
        if (
            definition["normalizer"]
            or splitter.get("type") != "ByteLevel"
            or splitter.get("add_prefix_space")
            or not splitter.get("use_regex", True)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
            or any(" " in token["content"] for token in added)
        ):
            raise ValueError(
                "stable boundaries are known only for plain byte-level tokenizers"
            )
        self.longest_special = max(
            (len(token["content"]) for token in added), default=0
        )
        plain = dict.fromkeys(("truncation", "padding", "post_processor"))
        self.definition = json.dumps(definition | plain, ensure_ascii=False)
        self.known_words: dict[str, int] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    def encode_chunks(
        self, overlap: int, chunks: pa.Array, starts: pa.Array, tail_starts: pa.Array
    ) -> list[tuple]:
        """``ENCODED_CHUNK``: the token count, and the stable token boundaries in both overlaps.

        Boundaries are offsets in the document. Each maps to the tokens that a splice there drops
        from this chunk: those before it in the head, those behind it in the tail. A chunk whose
        edge cuts through a special token sees false boundaries in it, but its neighbour doesn't.
        """
        results = []
        columns = (to_string_list(chunks), starts.to_pylist(), tail_starts.to_pylist())
        for chunk, start, tail_start in zip(*columns, strict=True):
            spans = self.tokenizer.encode(chunk, add_special_tokens=False).offsets
            before = {
                end: count
                for count, (_, end) in enumerate(spans, 1)
                if end < len(chunk)
            }
            head = (
                at
                for at in before
                if at < 2 * overlap and is_stable_boundary(chunk, at)
            )
            tail = (
                at
                for at in before
                if start + at > tail_start and is_stable_boundary(chunk, at)
            )
            results.append(
                (
                    len(spans),
                    [(start + at, before[at]) for at in head],
                    [(start + at, len(spans) - before[at]) for at in tail],
                )
            )
        return results

    def count(self, texts: pa.Array) -> np.ndarray:
        """The token counts of texts that fit one chunk, and so need no offsets.

        A space in front of anything but white space starts a piece. The texts are cut there, and
        the tokenizer sees only the parts that this task hasn't counted before.
        """
        encoded = to_string_list(texts.cast(pa.binary()))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        borders = offsets(list(map(len, encoded)))
        is_cut = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_cut[spaces[~np.isin(data[spaces + 1], list(WHITESPACE_LEAD_BYTES))]] = (
            is_cut[borders]
        ) = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        parts = pa.Array.from_buffers(
            pa.large_string(), len(cuts) - 1, buffers
        ).dictionary_encode()
        counts = self._count_words(to_string_list(parts.dictionary))[
            parts.indices.to_numpy()
        ]
        return np.diff(offsets(counts)[np.searchsorted(cuts, borders)])

    def _count_words(self, words: list[str]) -> np.ndarray:
        counts = np.array([self.known_words.get(word, 0) for word in words], np.int64)
        unknown = [words[place] for place in np.flatnonzero(counts == 0).tolist()]
        found = list(
            map(
                len, self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)
            )
        )
        counts[counts == 0] = found
        if len(self.known_words) < MAX_KNOWN_WORDS:
            pairs = zip(unknown, found, strict=True)
            self.known_words.update(
                pair for pair in pairs if len(pair[0]) <= MAX_KNOWN_LENGTH
            )
        return counts


def is_stable_boundary(text: str, at: int) -> bool:
    """Whether a piece must end at this inner offset, judging by the two characters around it."""
    left, right = text[at - 1], text[at]
    if right in " \t\n\r":
        return not left.isspace()
    return (
        unicodedata.category(left)[0] + unicodedata.category(right)[0]
        in STABLE_BOUNDARY_CLASSES
    )
