"""Detect abusive terms in text and weight each match by its context."""

from __future__ import annotations

import re
from collections.abc import Mapping, Set
from functools import cached_property

import numpy as np
import pyarrow as pa

from earshot.llm.batches import offsets, to_string_list
from earshot.llm.lexicon import Lexicon, get_max_edits
from earshot.llm.words import split_words

HITS_SCHEMA = (
    "array<struct<term: string, edits: int, start: int, end: int, weight: double>>"
)
EVIDENCE_SCHEMA = f"peak double, density double, hits {HITS_SCHEMA}"

# Characters that replace letters in an obfuscated word.
MASK_CHARACTERS = "*@$!"
# Minimum term confidence for fuzzy matching, and the weight multiplier applied per edit.
SURE_TERM, EDIT_DISCOUNT = 0.99, 0.7

CONTEXT_CHARACTERS = 120
# Patterns matching an unclosed quotation in the text before a term, keyed by closing quote.
OPEN_QUOTE_PATTERNS = {
    '"': re.compile(r'(?:^|[\s(:])"(?:[^\s"][^"\n]*)?\Z'),
    "'": re.compile(r"(?:^|[\s(:])'(?:[^\s'][^'\n]*)?\Z"),
    "”": re.compile(r"“[^”\n]*\Z"),
    "“": re.compile(r"„[^“\n]*\Z"),
    "»": re.compile(r"«[^»\n]*\Z"),
}
# Cue words shortly before a term that indicate reported speech, negation or direct address.
REPORTED_SPEECH_WORDS = {
    "said",
    "says",
    "wrote",
    "writes",
    "quoted",
    "called",
    "calling",
    "word",
    "term",
    "insult",
    "sagte",
    "nannte",
    "wort",
    "dit",
    "traité",
    "mot",
    "dijo",
    "llamó",
    "palabra",
}
NEGATION_WORDS = {
    "not",
    "never",
    "isn't",
    "aren't",
    "wasn't",
    "kein",
    "keine",
    "jamais",
    "nunca",
}
SECOND_PERSON_WORDS = {
    "you",
    "your",
    "you're",
    "bist",
    "dich",
    "toi",
    "vous",
    "eres",
    "usted",
}
CUE_WINDOW_WORDS = 4
QUOTED = 0.2
REPORTED = 0.4
DENIED = 0.4
ADDRESSED = 2.0

# Sum weights over a sliding window of this many words, so long texts don't dilute abusive passages.
WINDOW_WORDS = 200


class AbuseDetector:
    """Score occurrences of ``terms``, which maps each term to the confidence that it is abusive.

    ``harmless`` is an allowlist of ordinary words that would otherwise match as misspelled terms.
    """

    def __init__(self, terms: Mapping[str, float], harmless: Set[str] = frozenset()):
        self.terms, self.harmless = terms, harmless

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "harmless": self.harmless}

    @cached_property
    def lexicon(self) -> Lexicon:
        allow_fuzzy = {term: weight >= SURE_TERM for term, weight in self.terms.items()}
        return Lexicon(
            {
                term: get_max_edits(term) if allow_fuzzy[term] else 0
                for term in self.terms
            }
        )

    def best_match(self, word: str) -> tuple[float, str, int] | None:
        """Return (weight, term, edits) for the word's highest-weighted match, or None."""
        matches = self.lexicon.matches(word)
        if not matches or word in self.harmless or word.isdigit():
            return None
        return max(
            (self.terms[term] * EDIT_DISCOUNT**edits, term, edits)
            for term, edits in matches
        )

    def are_misspellings(self, words: pa.Array) -> list[bool]:
        """Return whether each word has a fuzzy match but no exact match."""
        word_matches = map(self.lexicon.matches, to_string_list(words))
        return [
            bool(matches) and all(edits for _, edits in matches)
            for matches in word_matches
        ]

    def evidence(self, texts: pa.Array) -> dict:
        """Return the ``EVIDENCE_SCHEMA`` fields: hits, peak window weight and weight per 100 words.

        Consecutive repeats of a word count as one hit. Density is smoothed by adding 100 to the
        word count, so that a single word can't dominate the score of a very short text.
        """
        texts = to_string_list(texts)
        words = split_words(texts, MASK_CHARACTERS)
        best_matches = list(map(self.best_match, words.vocabulary))
        is_hit = np.array([match is not None for match in best_matches], bool)[
            words.ids
        ]
        is_hit[1:] &= (words.ids[1:] != words.ids[:-1]) | (
            words.rows[1:] != words.rows[:-1]
        )
        hit_indices = np.flatnonzero(is_hit)
        rows = words.rows[hit_indices]
        hits = [[] for _ in texts]
        weights = [0.0]
        columns = (
            rows,
            words.ids[hit_indices],
            words.starts[hit_indices],
            words.ends[hit_indices],
        )
        for row, word_id, start, end in zip(
            *(column.tolist() for column in columns), strict=True
        ):
            weight, term, edits = best_matches[word_id]
            weights.append(weight * compute_context_weight(texts[row], start, end))
            hits[row].append((term, edits, start, end, weights[-1]))

        # Use fixed-point sums (integer millionths) so results don't depend on how texts are sliced.
        prefix_sums = offsets(np.rint(np.array(weights[1:]) * 1e6))
        window_ends = np.minimum(hit_indices + WINDOW_WORDS, words.firsts[rows + 1])
        peak = np.zeros(len(texts))
        np.maximum.at(
            peak,
            rows,
            (prefix_sums[hit_indices.searchsorted(window_ends)] - prefix_sums[:-1])
            / 1e6,
        )
        total_weights = (
            np.diff(prefix_sums[hit_indices.searchsorted(words.firsts)]) / 1e6
        )
        return {
            "peak": peak,
            "density": 100 * total_weights / (np.diff(words.firsts) + 100),
            "hits": hits,
        }


def compute_context_weight(text: str, start: int, end: int) -> float:
    """Return the weight multiplier for a term's context, or 1.0 if the context has no cues."""
    before = text[max(0, start - CONTEXT_CHARACTERS) : start]
    after = text[end : end + CONTEXT_CHARACTERS].partition("\n")[0]
    is_quoted = any(
        closing_quote in after and pattern.search(before)
        for closing_quote, pattern in OPEN_QUOTE_PATTERNS.items()
    )
    if is_quoted or before.rpartition("\n")[2].startswith(">"):
        return QUOTED
    sentence = re.split(r"[.!?\n]", before)[-1].lower().replace("’", "'")
    preceding_words = re.findall(r"[\w']+", sentence)[-CUE_WINDOW_WORDS:]
    for cue_words, factor in (
        (REPORTED_SPEECH_WORDS, REPORTED),
        (NEGATION_WORDS, DENIED),
        (SECOND_PERSON_WORDS, ADDRESSED),
    ):
        if not cue_words.isdisjoint(preceding_words):
            return factor
    return 1.0
