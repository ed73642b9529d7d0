"""PII redaction for direct identifiers and the terms that could disclose them.

This follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (2016). An entity c has information content IC(c) = -log P(c), of which a term t
reveals PMI(c; t) = log(P(c | t) / P(c)). The term's disclosure risk is PMI / IC: 0 if it is
independent of the entity, 1 if it uniquely identifies it. Probabilities are estimated from document
frequencies in the corpus, and a term co-occurs with an entity when one document contains both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import map_slices, offsets, apply_arrow_udf, to_string_list
from earshot.llm.columns import (
    join_lookup,
    hash_content,
    get_unused_column_name,
    sanitize_text,
    with_struct_fields,
)
from earshot.llm.identifiers import (
    DEFAULT_DETECTORS,
    Detector,
    Identifier,
    find_identifiers,
)
from earshot.llm.spans import replace_spans
from earshot.llm.words import hash_words, deduplicate_row_id_pairs, split_words
from earshot.operators.joins import (
    broadcast_if_within_limit,
    lookup,
    disable_broadcast,
    filter_by_keys,
)
from earshot.scratch import materialize, materialize_with_count, materialize_with_totals

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"
MENTIONS_SCHEMA = "terms array<string>, entities array<bigint>"
REDACTION_MARKER = "[REMOVED]"
# Length of the prefix used to generalise a word that has no taxonomy entry.
KEPT_CHARACTERS = 3


@dataclass(frozen=True)
class PrivacyPolicy:
    """The identifiers to protect and the maximum disclosure risk allowed for a term.

    Rare words correlate spuriously with any entity they co-occur with, so P(c | t) is smoothed
    towards the prior P(c). The pseudocount is ``smoothing`` times the fraction of the entity's
    texts that lack the term. A term found in exactly the entity's texts fully discloses it, however
    few those texts are. ``taxonomy`` maps lowercase words to broader terms, such as a town to its
    country.
    """

    detectors: Sequence[Detector] = DEFAULT_DETECTORS
    max_disclosure: float = 0.95
    smoothing: float = 0.5
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def broader(self, word: str) -> str:
        """Return the next more general term, or the word itself if there is none."""
        truncated = (
            f"{word[:KEPT_CHARACTERS]}*" if len(word) > KEPT_CHARACTERS + 1 else word
        )
        return self.taxonomy.get(word, truncated)


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Add or replace the ``spans`` and ``sanitised`` columns, processing each text in full.

    A span is (kind, start, end, replacement), with offsets in code points. Spans are sorted by
    start, then by detector order. Identifiers are replaced by their kind. A word that exceeds the
    disclosure limit for any protected entity also gets a span in every text that contains it:
    ``generalised`` if its broader term is safe, otherwise ``removed``. A risk exactly at the limit
    is safe. Where spans overlap, the first and longest provides the replacement.

    Texts with no identifiers or disclosive words, including null and empty texts, have no spans and
    are unchanged. Duplicate rows are preserved and count towards probabilities. Only ``text`` is
    read, and empty input produces empty output.
    """
    texts = docs.select(sanitize_text().alias("text"))
    processor = _PiiProcessor(policy)
    content_hash = hash_content(sanitize_text())
    mentions = with_struct_fields(
        texts, apply_arrow_udf(processor.mentions, MENTIONS_SCHEMA, F.col("text"))
    )
    mentions = mentions.filter(F.isnotnull("entities"))
    mentions = materialize(
        mentions.select(content_hash.alias("address"), "terms", "entities")
    )
    disclosive_terms = materialize(_find_disclosive_terms(texts, mentions, processor))
    matches = filter_by_keys(
        mentions.select("address", F.explode("terms").alias("term")),
        disclosive_terms,
        "term",
    )
    # Most disclosive terms occur only with their entity; only the rest need a full corpus scan.
    full_scan_terms = disclosive_terms.filter("scattered")
    if not full_scan_terms.isEmpty():
        terms = apply_arrow_udf(processor.terms, "array<string>", F.col("text"))
        term_lists = texts.select(content_hash.alias("address"), terms.alias("terms"))
        occurrences = term_lists.select("address", F.explode("terms").alias("term"))
        matches = matches.union(filter_by_keys(occurrences, full_scan_terms, "term"))

    terms_col = get_unused_column_name(docs, "revealing_terms")
    terms_by_text, totals = materialize_with_totals(
        matches.groupBy("address").agg(F.collect_set("term").alias(terms_col)),
        size=F.sum(
            64 + 16 * F.size(terms_col) + F.octet_length(F.concat_ws("", terms_col))
        ),
    )
    with_terms = join_lookup(
        docs, content_hash, broadcast_if_within_limit(terms_by_text, totals["size"])
    )
    result = apply_arrow_udf(
        processor.rewrite,
        f"spans {SPANS_SCHEMA}, sanitised string",
        sanitize_text(),
        F.col(terms_col),
    )
    sanitised = with_struct_fields(with_terms, result).drop(terms_col)
    return sanitised.withColumn("sanitised", F.coalesce("sanitised", "text"))


def _find_disclosive_terms(
    texts: DataFrame, mentions: DataFrame, processor: _PiiProcessor
) -> DataFrame:
    """Return each ``term`` whose disclosure risk exceeds the limit.

    ``scattered`` is false if an entity the term discloses appears in every text with that term.
    """
    num_docs, policy = texts.count(), processor.policy

    def exceeds_limit(joint_count: Column) -> Column:
        return (
            _compute_disclosure_risk(joint_count, num_docs, policy.smoothing)
            > policy.max_disclosure
        )

    partial_counts = map_slices(
        texts, processor.frequencies, "term string, count bigint"
    )
    doc_freqs = partial_counts.groupBy("term").agg(F.sum("count").alias("with_term"))
    entity_terms = lookup(
        mentions.select("address", "terms"), _get_distinct_entities(mentions), "address"
    )
    cooccurrences = entity_terms.select(
        "entity", "with_entity", F.explode("terms").alias("term")
    )
    cooccurrences = lookup(cooccurrences, disable_broadcast(doc_freqs), "term")
    # Risk grows with the co-occurrence count, so prune pairs that are safe at its upper bound.
    candidates = cooccurrences.filter(
        exceeds_limit(F.least("with_entity", "with_term"))
    )
    pair_counts = candidates.groupBy(
        "entity", "with_entity", "term", "with_term"
    ).count()
    needs_full_scan = F.bool_and(F.col("count") < F.col("with_term")).alias("scattered")
    return (
        pair_counts.filter(exceeds_limit(F.col("count")))
        .groupBy("term")
        .agg(needs_full_scan)
    )


def _get_distinct_entities(mentions: DataFrame) -> DataFrame:
    """Return distinct (address, entity, with_entity), keying each entity by a hash of its texts.

    Entities found in the same texts have the same disclosure risks, so they are merged. This avoids
    a cross product of entities and words for texts such as long address lists.
    """
    identifiers = mentions.select("address", F.explode("entities").alias("identifier"))
    texts_hash = F.xxhash64(F.sum(F.xxhash64("address").cast("decimal(38, 0)")))
    entities = identifiers.groupBy("identifier").agg(
        texts_hash.alias("entity"), F.count("*").alias("with_entity")
    )
    text_entities = (
        lookup(identifiers, entities, "identifier").drop("identifier").distinct()
    )
    text_entities, row_count = materialize_with_count(text_entities)
    return broadcast_if_within_limit(text_entities, 96 * row_count)


def _compute_disclosure_risk(
    joint_count: Column, num_docs: int, smoothing: float
) -> Column:
    """Compute disclosure risk using the ``with_entity`` and ``with_term`` document counts.

    Returns null if the entity appears in every text.
    """
    prior = F.col("with_entity") / max(1, num_docs)
    pseudocount = smoothing * (1 - joint_count / F.col("with_entity"))
    posterior = (joint_count + pseudocount * prior) / (F.col("with_term") + pseudocount)
    return 1 - F.try_divide(F.log(posterior), F.log(prior))


@dataclass(frozen=True)
class _PiiProcessor:
    """Detect and redact PII in batches of texts. A word's terms are itself and its broader term."""

    policy: PrivacyPolicy

    def frequencies(self, batch: pa.RecordBatch) -> dict:
        """Return the document frequency of each term in the batch."""
        vocabulary, _, term_ids = self._uses(batch["text"])
        return {"term": vocabulary, "count": np.bincount(term_ids)}

    def terms(self, texts: pa.Array) -> pa.Array:
        """Return the distinct terms of each text."""
        vocabulary, rows, term_ids = self._uses(texts)
        list_offsets = offsets(np.bincount(rows, minlength=len(texts))).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, vocabulary.take(term_ids))

    def mentions(self, texts: pa.Array) -> list[tuple | None]:
        """Return (terms, entity hashes) for each text, or None if it has no identifiers."""
        results = [None] * len(texts)
        identifiers_by_row = find_identifiers(texts, self.policy.detectors)
        term_lists = self.terms(
            texts.take(pa.array(list(identifiers_by_row), pa.int64()))
        )
        for (row, identifiers), terms in zip(
            identifiers_by_row.items(), term_lists, strict=True
        ):
            entity_hashes = hash_words(
                [f"{span.kind}:{span.entity}" for span in identifiers]
            )
            results[row] = to_string_list(terms.values), set(
                entity_hashes.view(np.int64).tolist()
            )
        return results

    def rewrite(self, texts: pa.Array, disclosive_terms: pa.Array) -> list[tuple]:
        """Return (spans, redacted text) for each text, or ([], None) if it needs no redaction."""
        results = [([], None)] * len(texts)
        identifiers_by_row = find_identifiers(texts, self.policy.detectors)
        for row in {
            *identifiers_by_row,
            *np.flatnonzero(disclosive_terms.is_valid()).tolist(),
        }:
            text, identifiers = texts[row].as_py(), identifiers_by_row.get(row, [])
            terms_to_redact = set(disclosive_terms[row].as_py() or ())
            words = (
                _find_non_identifier_words(text, identifiers) if terms_to_redact else []
            )
            spans = [
                (kind, start, end, f"[{kind.upper()}]")
                for kind, start, end, _ in identifiers
            ]
            for word, start, end in (
                token for token in words if token[0] in terms_to_redact
            ):
                if (broader_term := self.policy.broader(word)) in terms_to_redact:
                    spans.append(("removed", start, end, REDACTION_MARKER))
                else:
                    spans.append(("generalised", start, end, broader_term))
            spans.sort(key=lambda span: span[1])
            results[row] = spans, replace_spans(text, (span[1:] for span in spans))
        return results

    def _uses(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the batch's term vocabulary and its sorted, distinct (row, term index) pairs."""
        words = split_words(to_string_list(texts))
        all_terms = [*words.vocabulary, *map(self.policy.broader, words.vocabulary)]
        encoded = pa.array(all_terms, pa.string()).dictionary_encode()
        rows, word_ids = deduplicate_row_id_pairs(words.rows, words.ids)
        term_ids = encoded.indices.to_numpy()[
            np.concatenate([word_ids, word_ids + len(words.vocabulary)])
        ]
        return encoded.dictionary, *deduplicate_row_id_pairs(np.tile(rows, 2), term_ids)


def _find_non_identifier_words(
    text: str, identifiers: Sequence[Identifier]
) -> list[tuple[str, int, int]]:
    """Return (word, start, end) for each word that does not overlap an identifier."""
    words = split_words([text])
    keep_mask = np.ones(len(words.ids), bool)
    for span in identifiers:
        first_overlap = np.searchsorted(words.ends, span.start, "right")
        keep_mask[first_overlap : np.searchsorted(words.starts, span.end)] = False
    word_strings = map(words.vocabulary.__getitem__, words.ids[keep_mask].tolist())
    bounds = words.starts[keep_mask].tolist(), words.ends[keep_mask].tolist()
    return list(zip(word_strings, *bounds, strict=True))
