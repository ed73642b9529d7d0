"""Score documents for toxicity with a lexicon that is extended and calibrated from labels."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.abuse import EVIDENCE_SCHEMA, MASK_CHARACTERS, AbuseDetector
from earshot.llm.batches import map_slices, apply_arrow_udf, to_string_list
from earshot.llm.columns import join_lookup, get_unused_column_name, sanitize_text
from earshot.llm.lexicon import STEM_MARKER
from earshot.llm.near_duplicates import find_near_duplicates
from earshot.llm.words import deduplicate_row_id_pairs, split_words
from earshot.operators.joins import broadcast_if_small
from earshot.scratch import materialize

logger = logging.getLogger(__name__)

# Common English insults, included in the lexicon regardless of the labels.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dimwit",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "scumbag",
    "stupid",
)
# Log-odds intercept and coefficients for log(1 + peak) and log(1 + density). Used as is when there
# are no labels; calibration is regularized towards them.
PRIOR_COEFFICIENTS = (-4.5, 3.0, 3.0)

STEM_LENGTHS = (5, 6, 7)
# Assumed probabilities that a term is abusive, and that a text with an abusive term is toxic.
ABUSIVE_SHARE, TOXIC_USE = 0.002, 0.9
MIN_TERM_WEIGHT = 0.3
# One fold of the labelled texts is held out to calibrate a lexicon trained on the other folds.
CALIBRATION_FOLDS = 4
# Sentinel term counted once per text, to give the total number of texts.
ALL_TEXTS_KEY = ""


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic coefficients to score its evidence. The default needs no labels."""

    finder: AbuseDetector = field(
        default_factory=lambda: AbuseDetector(dict.fromkeys(SEED_TERMS, 1.0))
    )
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, seed_terms: Sequence[str] = SEED_TERMS
) -> ToxicityModel:
    """Learn terms, harmless lookalikes and coefficients from all (doc_id, toxic) ``labels``.

    Labels containing nulls are ignored, and a document is toxic if any of its labels is. No terms
    are learned from a single class. Without labels, the seed terms and prior coefficients are used.

    Toxic texts are deduplicated with ``find_near_duplicates``. Otherwise every rare word in a
    duplicated text would look abusive.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = broadcast_if_small(
        doc_labels.agg(F.bool_or(F.col("toxic") != 0).alias("toxic"))
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    toxic_texts = materialize(
        join_lookup(texts, F.col("doc_id"), doc_labels, "inner").filter("toxic")
    )
    duplicate_ids = (
        find_near_duplicates(toxic_texts).filter(~F.col("kept")).select("doc_id")
    )
    doc_labels = broadcast_if_small(
        doc_labels.join(duplicate_ids, "doc_id", "left_anti")
    )
    labelled = join_lookup(texts, F.col("doc_id"), doc_labels, "inner").select(
        "text", "toxic", (F.crc32("text") % CALIBRATION_FOLDS == 0).alias("aside")
    )
    counts = map_slices(
        labelled, _count_terms, "term string, aside boolean, toxic int, clean int"
    )

    def sum_counts(condition: Column) -> Column:
        indicator = condition.cast("int")
        return F.struct(
            *(F.sum(indicator * F.col(name)).alias(name) for name in ("toxic", "clean"))
        )

    all_counts = sum_counts(F.lit(True)).alias("whole")
    train_counts = sum_counts(~F.col("aside")).alias("rest")
    counts = materialize(counts.groupBy("term").agg(all_counts, train_counts))
    train_detector = _fit_lexicon(counts.select("term", "rest.*"), seed_terms)
    coefficients = _calibrate(labelled.filter("aside"), train_detector)
    return ToxicityModel(
        _fit_lexicon(counts.select("term", "whole.*"), seed_terms), coefficients
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and its supporting ``hits``, replacing any columns of those names.

    A hit is (term, edits, start, end, weight): an exact or fuzzy match of a term anywhere in the
    text, weighted by its context. Ties in weight go to the term that sorts last. Null or empty
    texts have no hits and get the baseline score. Only ``text`` is read and there is no shuffle.
    Duplicate rows are preserved, and empty input returns an empty result.
    """
    temp_column = get_unused_column_name(docs, "evidence")
    evidence = F.col(temp_column)
    linear_terms = zip(model.coefficients, _build_features(evidence), strict=True)
    log_odds = sum(coefficient * feature for coefficient, feature in linear_terms)
    return (
        docs.withColumn(
            temp_column,
            apply_arrow_udf(model.finder.evidence, EVIDENCE_SCHEMA, sanitize_text()),
        )
        .withColumns({"score": 1 / (1 + F.exp(-log_odds)), "hits": evidence["hits"]})
        .drop(temp_column)
    )


def _build_features(evidence: Column) -> list[Column]:
    return [F.lit(1.0), F.log1p(evidence["peak"]), F.log1p(evidence["density"])]


def _fit_lexicon(counts: DataFrame, seed_terms: Sequence[str]) -> AbuseDetector:
    """Weight each term by its probability of being abusive, given (term, toxic, clean) counts."""
    _, num_toxic, num_clean = counts.filter(F.col("term") == ALL_TEXTS_KEY).first() or (
        ALL_TEXTS_KEY,
        0,
        0,
    )
    counts = counts.filter(
        (F.col("term") != ALL_TEXTS_KEY) & (F.col("toxic") + F.col("clean") > 0)
    )
    base_rate = (
        min(num_toxic / (num_toxic + num_clean), TOXIC_USE) if num_toxic else TOXIC_USE
    )
    log_odds = (
        math.log(ABUSIVE_SHARE / (1 - ABUSIVE_SHARE))
        + F.col("toxic") * math.log(TOXIC_USE / base_rate)
        + F.col("clean") * math.log((1 - TOXIC_USE) / (1 - base_rate))
    )
    weight = 1 / (1 + F.exp(-log_odds))
    learned_terms = counts.filter(weight >= MIN_TERM_WEIGHT).select("term", weight)
    term_weights = dict(sorted(learned_terms.collect())) | dict.fromkeys(
        seed_terms, 1.0
    )

    neutral_terms = counts.filter(
        (F.col("clean") >= F.col("toxic")) & ~F.col("term").endswith(STEM_MARKER)
    )
    is_fuzzy_match = apply_arrow_udf(
        AbuseDetector(term_weights).are_misspellings, "boolean", F.col("term")
    )
    false_positives = neutral_terms.filter(is_fuzzy_match).select("term").collect()
    # Every task loads the full lexicon, so its size indicates per-task memory usage.
    logger.info(
        "lexicon of %d terms and %d harmless lookalikes",
        len(term_weights),
        len(false_positives),
    )
    return AbuseDetector(term_weights, frozenset(row.term for row in false_positives))


def _calibrate(labelled: DataFrame, detector: AbuseDetector) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method on a histogram of all rows' features."""
    evidence = labelled.withColumn(
        "evidence", apply_arrow_udf(detector.evidence, EVIDENCE_SCHEMA, F.col("text"))
    )
    feature_bin = F.array(
        *(F.round(feature, 1) for feature in _build_features(F.col("evidence")))
    )
    histogram = (
        evidence.groupBy(feature_bin).agg(F.count("*"), F.count_if("toxic")).collect()
    )
    if not histogram:
        return PRIOR_COEFFICIENTS
    features, text_counts, toxic_counts = map(
        np.array, zip(*sorted(histogram), strict=True)
    )
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (text_counts * probs - toxic_counts) + (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * (text_counts * probs * (1 - probs))
        ) @ features + np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 2 * np.linalg.norm(step))
    return tuple(coefficients.tolist())


def _count_terms(batch: pa.RecordBatch) -> dict:
    """Count the toxic and clean texts in a batch that contain each word and stem."""
    words = split_words(to_string_list(batch["text"]), MASK_CHARACTERS)
    rows, ids = deduplicate_row_id_pairs(words.rows, words.ids)
    vocabulary = pa.array(words.vocabulary, pa.string())
    occurrences = [
        (pa.array([ALL_TEXTS_KEY]), np.arange(len(batch)), 0),
        (vocabulary, rows, ids),
    ]
    for length in STEM_LENGTHS:
        has_suffix = (pc.utf8_length(vocabulary).to_numpy() > length)[ids]
        stems = pc.utf8_replace_slice(
            vocabulary, length, 2**31, STEM_MARKER
        ).dictionary_encode()
        stem_ids = stems.indices.to_numpy()[ids[has_suffix]]
        occurrences.append(
            (stems.dictionary, *deduplicate_row_id_pairs(rows[has_suffix], stem_ids))
        )

    group_ids = 2 * np.asarray(batch["aside"]) + np.asarray(batch["toxic"])
    terms = pa.concat_arrays([names for names, _, _ in occurrences])
    counts = np.concatenate(
        [
            np.bincount(4 * ids + group_ids[rows], minlength=4 * len(names))
            for names, rows, ids in occurrences
        ]
    ).reshape(-1, 2)
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    clean, toxic = counts[nonzero_rows].T
    return {
        "term": terms.take(nonzero_rows // 2),
        "aside": nonzero_rows % 2 == 1,
        "toxic": toxic,
        "clean": clean,
    }
