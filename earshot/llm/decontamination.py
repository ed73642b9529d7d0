"""Benchmark decontamination by fuzzy matching of benchmark items against documents.

The items are indexed in blocks of bounded size and shipped to the executors. Documents are never
shuffled, so neither a dominant source nor a frequently quoted item can cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from earshot.llm.batches import apply_arrow_udf, to_string_list
from earshot.llm.cgk import SearchConfig, build_indexes, find_closest_passage
from earshot.llm.columns import get_unused_column_name, sanitize_text
from earshot.llm.words import TokenizedTexts, hash_words, split_words
from earshot.scratch import materialize

LEAKS_SCHEMA = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"
# Approximate bytes of item text indexed at a time. A task needs about 20 times this much memory.
BLOCK_BYTES = 8 * 2**20


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: SearchConfig = SearchConfig(),
    block_bytes: int = BLOCK_BYTES,
    name: str = "leaks",
) -> DataFrame:
    """Add a column of the passages in each full text that match a benchmark (item_id, text).

    Column ``name`` replaces any existing column of that name and holds an array of (item_id, start,
    end, edits), sorted by start, end and item. Offsets are in code points. Matching ignores case,
    punctuation and whitespace, and each match is verified by its exact edit distance.

    Null or empty texts have no leaks, and items that are null or have no words match nothing. There
    is no minimum item length, so an item that is a common phrase matches many texts. Items are
    deduplicated on (item_id, text), so identical texts with different ids are reported separately.
    Duplicate documents are preserved. An empty benchmark yields no leaks, and an empty ``docs_df``
    yields an empty DataFrame.
    """
    docs_df = docs_df.withColumn(name, F.array().cast(LEAKS_SCHEMA))
    for block_id, items in enumerate(_iter_benchmark_blocks(benchmark_df, block_bytes)):
        # Materialize the previous result to release its index, so only one is in memory at a time.
        docs_df = materialize(docs_df) if block_id else docs_df
        block_leaks = apply_arrow_udf(
            _BenchmarkIndex(items, config).leaks, LEAKS_SCHEMA, sanitize_text()
        )
        docs_df = docs_df.withColumn(name, F.concat(name, block_leaks))
    sortable_leaks = F.transform(
        name, lambda leak: F.struct(leak.start, leak.end, leak.alias("leak"))
    )
    return docs_df.withColumn(name, F.sort_array(sortable_leaks)["leak"])


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, leaving the columns unchanged."""
    name = get_unused_column_name(docs_df, "leaks")
    return (
        find_leaks(docs_df, benchmark_df, config, name=name)
        .filter(F.size(name) == 0)
        .drop(name)
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    ).distinct()
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
    )
    for block_id in range(num_blocks):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).collect()


class _BenchmarkIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, items: Sequence[Row], config: SearchConfig):
        words = split_words([item.text for item in items])
        sequences = np.split(_to_word_hashes(words), words.firsts[1:-1])
        non_empty = np.flatnonzero(np.diff(words.firsts))
        self.search = config
        self.ids = [items[i].item_id for i in non_empty]
        self.items = [sequences[i] for i in non_empty]
        self.tables = build_indexes(self.items, config) if self.items else []

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = split_words(to_string_list(texts))
        symbols = _to_word_hashes(words)
        candidates = {}
        for index in self.tables:
            items, anchors, starts = index.collisions(symbols)
            keys = zip(
                items.tolist(),
                words.rows[anchors].tolist(),
                starts.tolist(),
                strict=True,
            )
            candidates.update(zip(keys, anchors.tolist(), strict=True))

        leaks = [[] for _ in range(len(texts))]
        match_ends = {}
        for (item, row, start), anchor in sorted(candidates.items()):
            search_range = range(
                max(words.firsts[row], match_ends.get(item, 0)), words.firsts[row + 1]
            )
            if anchor in search_range and (
                match := self._verify(self.items[item], symbols, start, search_range)
            ):
                edits, match_start, match_ends[item] = match
                span = words.starts[match_start], words.ends[match_ends[item] - 1]
                leaks[row].append((self.ids[item], *span, edits))
        return leaks

    def _verify(
        self, item: np.ndarray, symbols: np.ndarray, start: int, search_range: range
    ):
        """Return the best match near ``start`` within ``search_range``, or None.

        The match is (edits, start, end), with offsets in words.
        """
        max_edits = self.search.max_edits(len(item))
        window_start = max(search_range.start, start - max_edits)
        window = symbols[
            window_start : min(search_range.stop, start + len(item) + max_edits)
        ].tolist()
        item = item.tolist()
        if sum(map(set(window).__contains__, item)) < len(item) - max_edits:
            return None
        edits, begin, end = find_closest_passage(item, window)
        return (
            (edits, window_start + begin, window_start + end)
            if edits <= max_edits
            else None
        )


def _to_word_hashes(words: TokenizedTexts) -> np.ndarray:
    return hash_words(words.vocabulary)[words.ids]
