"""Language identification by rank-order profiles.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most frequent
character n-grams of a text's words, most frequent first. Each document is assigned the language
whose profile has the smallest out-of-place distance from its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.kernels.arrays import find_key_runs, spans
from earshot.llm.batches import map_slices, apply_arrow_udf, to_string_list
from earshot.llm.columns import sanitize_text, with_struct_fields
from earshot.llm.words import to_code_points, normalize_code_points

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
DOCUMENT_GRAMS, LANGUAGE_GRAMS = 300, 1000
# Capped because every task holds all profiles in memory.
MAX_LANGUAGES = 256

# A key packs the n-gram hash into its low bits and the group id (row or language) above them.
NGRAM_BITS = 44
NGRAM_MASK = 2**NGRAM_BITS - 1
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BLOCK_CHARACTERS = 2**18

Profiles = Mapping[str, Sequence[int]]


def fit_language_profiles(docs_df: DataFrame, size: int = LANGUAGE_GRAMS) -> Profiles:
    """Return the hashes of the ``size`` most frequent n-grams for each ``lang``.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time.
    Counts are pre-aggregated within tasks and shuffled by n-gram, so a dominant language is spread
    across all tasks. Ties are broken by hash.
    """
    labelled_df = docs_df.filter(F.isnotnull("lang")).select(
        "lang", sanitize_text().alias("text")
    )
    counts_df = map_slices(
        labelled_df, _count_ngrams_by_language, "lang string, gram bigint, count bigint"
    )
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_df = totals_df.withColumn("rank", rank).filter(F.col("rank") <= size)
    ranked_ngrams = F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    profiles = (
        top_df.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return dict(profiles)


def identify_language(
    docs_df: DataFrame, profiles: Profiles, size: int = DOCUMENT_GRAMS
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing ones.

    The ``size`` most frequent n-grams of the full text are compared with each profile. The score is
    1 if all their ranks match the profile and 0 if it contains none of them. Ties are broken by
    language name. Texts that are null or have no letters get ``und`` and 0, as do all texts if
    there are no profiles. Only ``text`` is read and there is no shuffle. Duplicate rows are
    preserved, and an empty input yields an empty DataFrame.
    """
    predict = partial(_predict_language, _RankTable(profiles), size)
    return with_struct_fields(
        docs_df,
        apply_arrow_udf(predict, "lang_pred string, score double", sanitize_text()),
    )


class _RankTable:
    """The n-gram ranks of all languages, indexed for fast lookup."""

    def __init__(self, profiles: Profiles):
        self.languages = sorted(profiles)
        self.grams = np.array(sorted({NGRAM_MASK + 1}.union(*profiles.values())))
        self.places = [
            np.searchsorted(self.grams, profiles[name]) for name in self.languages
        ]

    def distances(
        self, rows, ngrams, ranks, row_count: int, penalty: int
    ) -> np.ndarray:
        """Return the out-of-place distance from each language to each row."""
        indices = np.searchsorted(self.grams, ngrams)
        indices[self.grams[indices] != ngrams] = len(self.grams) - 1
        distances = np.empty((len(self.languages), row_count))
        for language, profile_indices in enumerate(self.places):
            profile_ranks = np.full(len(self.grams), 2 * penalty)
            profile_ranks[profile_indices] = np.arange(len(profile_indices))
            rank_diffs = np.minimum(np.abs(profile_ranks[indices] - ranks), penalty)
            distances[language] = np.bincount(rows, rank_diffs, row_count)
        return distances


def _predict_language(table: _RankTable, size: int, texts: pa.Array) -> dict:
    texts = to_string_list(texts)
    if not table.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    rows, ngrams, ranks = _get_top_ngrams(
        *_count_ngrams(texts, np.arange(len(texts))), size
    )
    penalty = max(size, *map(len, table.places))
    distances = table.distances(rows, ngrams, ranks, len(texts), penalty)
    max_distances = np.bincount(rows, minlength=len(texts)) * penalty
    nearest = np.where(
        max_distances > 0, distances.argmin(axis=0), len(table.languages)
    )
    return {
        "lang_pred": pa.array([*table.languages, UNDETERMINED]).take(nearest),
        "score": (max_distances - distances.min(axis=0)) / np.maximum(max_distances, 1),
    }


def _count_ngrams_by_language(batch: pa.RecordBatch) -> dict:
    languages = batch["lang"].dictionary_encode()
    keys, counts = _count_ngrams(
        to_string_list(batch["text"]), languages.indices.to_numpy()
    )
    key_languages = languages.dictionary.take(keys >> NGRAM_BITS)
    return {"lang": key_languages, "gram": keys & NGRAM_MASK, "count": counts}


def _count_ngrams(
    texts: Sequence[str], group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (group id, n-gram) keys and counts. N-grams may include word boundaries."""
    codes, starts = to_code_points(
        [text if any(map(str.isalpha, text)) else "" for text in texts]
    )
    letters = np.pad(normalize_code_points(codes, str.isalpha), (0, MAX_NGRAM_LENGTH))
    prefixes = np.repeat(group_ids.astype(np.uint64) << NGRAM_BITS, np.diff(starts))
    blocks = [
        _count_block_ngrams(
            letters[offset:], prefixes[offset : offset + BLOCK_CHARACTERS]
        )
        for offset in range(0, len(prefixes), BLOCK_CHARACTERS)
    ]
    keys, counts = map(np.concatenate, zip(*blocks, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts, _ = find_key_runs(keys)
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)


def _count_block_ngrams(
    letters: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start within the first ``len(prefixes)`` letters."""
    size = len(prefixes)
    is_letter = letters[: size + MAX_NGRAM_LENGTH] > 0
    hashes, keys = np.zeros(size, np.uint64), []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes += letters[offset : offset + size] + 1
        hashes *= HASH_MULTIPLIER
        if offset < 2:
            within_word = is_letter[:size] | is_letter[offset : offset + size]
        else:
            within_word &= is_letter[offset - 1 : offset - 1 + size]
        keys.append((hashes >> (64 - NGRAM_BITS) | prefixes).compress(within_word))
    keys = np.sort(np.concatenate(keys).view(np.int64))
    run_starts, counts = find_key_runs(keys)
    return keys[run_starts], counts


def _get_top_ngrams(
    keys: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return the group id, n-gram and rank of the ``size`` most frequent n-grams in each group."""
    group_starts, group_sizes = find_key_runs(keys >> NGRAM_BITS)
    # Subtracting counts from the cumulative sum of group maxima gives a single sort key that orders
    # by group and then by descending count.
    cumulative_maxima = np.repeat(
        np.cumsum(np.maximum.reduceat(counts, group_starts)), group_sizes
    )
    order = np.sort((cumulative_maxima - counts) << 32 | np.arange(len(keys)))
    top_sizes = np.minimum(group_sizes, size)
    top_keys = keys[order[spans(group_starts, top_sizes)] & 0xFFFFFFFF]
    return (
        top_keys >> NGRAM_BITS,
        top_keys & NGRAM_MASK,
        spans(np.zeros_like(top_sizes), top_sizes),
    )
