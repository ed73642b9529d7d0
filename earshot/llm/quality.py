"""Quality filtering by heuristics and similarity to trusted text, using only Spark expressions.

Each text is a bag of hashed n-grams: its unigrams, its bigrams and the two-character suffix of each
word. Two multinomials are fitted over the hash buckets, one on trusted documents and one on the
whole corpus. A text's score is its mean log-likelihood ratio between them, as in Xie et al.,
"Data Selection for Language Models via Importance Resampling" (2023), except that texts are
selected by a threshold instead of random sampling.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.columns import (
    join_lookup,
    hash_content,
    get_unused_column_name,
    sanitize_text,
)
from earshot.operators.joins import (
    broadcast_if_small,
    broadcast_if_within_limit,
    lookup,
)
from earshot.scratch import materialize_with_count

SYMBOL_PATTERN = "[#*$%&|<>]"
# The bucket count is capped because every task holds one value per bucket.
BUCKETS, MAX_BUCKETS = 2**16, 2**20
# Log ratios are quantised to integer multiples of this many nats, so their sums are exact.
RATIO_UNIT = 0.001


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds that a text must satisfy to be kept.

    Trusted text scores about 0 in a clean corpus and slightly higher in one with low-quality text,
    so the default ``min_score`` is negative.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.5


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, in units of ``RATIO_UNIT``."""

    log_ratios: tuple[int, ...]


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = 2.0,
) -> QualityModel:
    """Fit a model on n-gram counts from all ``docs`` and those with ``doc_id`` in ``trusted_ids``.

    Counts are pre-aggregated, so each task shuffles at most one row per bucket. Both multinomials
    are smoothed towards uniform with the same weight, equivalent to ``smoothing`` trusted n-grams
    per bucket. Without trusted text every log ratio is 0, so only the heuristic rules take effect.

    Identical texts count once, and are trusted if any copy is. Otherwise unlabelled duplicates of a
    trusted text would make its n-grams look low quality.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must lie between 1 and {MAX_BUCKETS}")
    labels = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .withColumn("trusted", F.lit(True))
    )
    labelled = join_lookup(
        docs.select("doc_id", "text"), F.col("doc_id"), broadcast_if_small(labels)
    )
    tokenized = _deduplicate_texts(labelled).select(
        "trusted", _split_on_whitespace(F.col("text")).alias("words")
    )
    # posexplode_outer stops the optimizer from splitting each text again to test for emptiness.
    words = tokenized.select("*", F.posexplode_outer("words").alias("place", "word"))
    ngram_buckets = _hash_ngram_buckets(
        F.col("word"), F.get("words", F.col("place") + 1), buckets
    )
    counts = (
        words.filter(F.isnotnull("word"))
        .select("trusted", F.explode(F.array(*ngram_buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        1, sum(row.raw for row in counts)
    )
    log_ratios = [0] * buckets
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + smoothing) / (raw_count * trusted_fraction + smoothing)
        log_ratios[bucket] = round(math.log(ratio) / RATIO_UNIT)
    return QualityModel(tuple(log_ratios))


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add or replace the quality metric and pass/fail columns, processing each text in full.

    ``n_words`` and ``word_chars`` count the words, split on ASCII whitespace, and their characters.
    ``n_symbols`` counts ``SYMBOL_PATTERN`` matches, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated trigrams.
    ``base_failed`` is true if a heuristic rule fails, ``score`` is the mean log-likelihood ratio,
    and ``kept`` is true if both the rules and the score pass. Thresholds are inclusive.

    A null or empty text gets 0 for every metric and fails. Rows are evaluated independently and
    without a shuffle: duplicates are preserved, other columns may be null, and empty input produces
    empty output.
    """
    result = F.inline(_build_quality_result(model, rules))
    return docs.drop(*docs.select(result).columns).select("*", result)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with their original columns unchanged."""
    # A plain filter would be pushed down below a repartition meant to distribute its work.
    result_col = get_unused_column_name(docs, "verdict")
    evaluated = docs.withColumn(
        result_col, F.explode(_build_quality_result(model, rules))
    )
    return evaluated.filter(F.col(result_col)["kept"]).drop(result_col)


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Return one (text, trusted) row per distinct text, grouping only texts whose hash repeats."""
    texts = labelled.select(
        hash_content(sanitize_text()).alias("address"),
        sanitize_text().alias("text"),
        "trusted",
    )
    duplicate_hashes = (
        texts.groupBy("address").count().filter("count > 1").select("address")
    )
    duplicate_hashes, row_count = materialize_with_count(duplicate_hashes)
    duplicate_hashes = broadcast_if_within_limit(duplicate_hashes, 64 * row_count)
    duplicates = lookup(texts, duplicate_hashes, "address", "left_semi").groupBy(
        "address"
    )
    merged = duplicates.agg(
        F.first("text").alias("text"), F.bool_or("trusted").alias("trusted")
    )
    return (
        lookup(texts, duplicate_hashes, "address", "left_anti")
        .union(merged)
        .drop("address")
    )


def _build_quality_result(model: QualityModel, rules: QualityRules) -> Column:
    """Build a single-element array containing a struct of all result columns."""
    text = sanitize_text()

    def compute_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN))
            .cast("bigint")
            .alias("n_symbols"),
            _count_duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
            _score(words, model).alias("score"),
        )

    def apply_rules(metrics: Column) -> Column:
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        failed = (metrics["n_words"] < rules.min_words) | (
            100 * metrics["n_repeat_words"]
            > rules.max_repeat_percent * metrics["n_words"]
        )
        return F.struct(
            *(metrics[name].alias(name) for name in count_fields),
            failed.alias("base_failed"),
            (~failed & (metrics["score"] >= rules.min_score)).alias("kept"),
            metrics["score"].alias("score"),
        )

    return F.transform(
        F.transform(F.array(_split_on_whitespace(text)), compute_metrics), apply_rules
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _split_on_whitespace(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s"), "")


def _hash_ngram_buckets(word: Column, next_word: Column, buckets: int) -> list[Column]:
    """Return a word's unigram, bigram and suffix buckets. The last word is paired with null."""
    ngrams = (word,), (word, next_word), (F.substring(word, -2, 2),)
    return [
        F.pmod(F.hash(F.lit(kind), *ngram), F.lit(buckets))
        for kind, ngram in enumerate(ngrams)
    ]


def _score(words: Column, model: QualityModel) -> Column:
    # One string literal is much faster to add to the plan than an array of literals, and
    # constant-folds to the same value.
    log_ratios = F.split(F.lit(",".join(map(str, model.log_ratios))), ",").cast(
        "array<int>"
    )

    def score_word(word: Column, pos: Column) -> Column:
        unigram, bigram, suffix = _hash_ngram_buckets(
            word, F.get(words, pos + 1), len(model.log_ratios)
        )
        return log_ratios[unigram] + log_ratios[bigram] + log_ratios[suffix]

    total = F.aggregate(
        F.transform(words, score_word), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return total * RATIO_UNIT / (3.0 * F.greatest(F.size(words), F.lit(1)))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _evaluate_once(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to keep the cost at O(n log n).

    The first sort is on integers that pack a trigram's hash in the high bits and its position in
    the low bits. Only trigrams that share a hash are sorted again, by their text.
    """

    def pack_trigram(word: Column, pos: Column) -> Column:
        trigram_hash = F.hash(word, words[pos + 1], words[pos + 2])
        return F.shiftleft(trigram_hash.cast("bigint"), 32).bitwiseOR(pos)

    def unpack_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("window"), pos.alias("place"))

    start_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    candidates = _filter_duplicate_key_entries(
        F.transform(start_words, pack_trigram), lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _filter_duplicate_key_entries(
        F.transform(candidates, unpack_trigram), lambda entry: entry["window"]
    )
    positions = F.transform(
        duplicates, lambda entry: F.sequence(entry["place"], entry["place"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicate_key_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with duplicate keys. Sorting the entries must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(F.sort_array(entries), keep_adjacent_duplicates)
