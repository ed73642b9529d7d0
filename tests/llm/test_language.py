"""Tests for language identification: rank-order distance, n-gram profiles and held-out accuracy."""

from collections import Counter

import pytest
import regex

from earshot.llm import queries
from earshot.llm.language import (
    BLOCK_CHARACTERS,
    identify_language,
    fit_language_profiles,
)
from earshot.sources.tables import create_small_df
from tests.llm.support import LONG_TEXT, collect_by_doc_id, texts_table

SAMPLES = [
    (
        "en",
        "The weather was fine, and they walked through the woods with their neighbours.",
    ),
    ("de", "Das Wetter war schön, und sie gingen mit ihren Nachbarn durch den Wald."),
    ("ru", "Погода была хорошая, и они гуляли по лесу со своими соседями."),
    ("zh", "天气很好，他们和邻居一起在树林里散步。"),
    (None, "no language"),
    ("digits", "12345"),
    ("nothing", None),
]


def learn_sample_profiles(spark, samples, **options):
    return fit_language_profiles(
        create_small_df(spark, samples, "lang string, text string"), **options
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir, documents):
    rows = collect_by_doc_id(
        queries.language_predictions(spark, medium_dir),
        "held_out",
        "lang_pred",
        "score",
    )
    is_correct = [
        lang == doc["lang"]
        for (held_out, lang, _), doc in zip(rows, documents)
        if held_out
    ]
    assert 200 < len(is_correct) < 300 and sum(is_correct) >= 0.99 * len(is_correct)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_held_out_documents_are_excluded_from_training(spark, corpus_of):
    corpus_dir = corpus_of([None] * 5 + ["only this held-out text has letters"])
    rows = collect_by_doc_id(
        queries.language_predictions(spark, corpus_dir),
        "held_out",
        "lang_pred",
        "score",
    )
    assert rows[5] == (True, "und", 0.0)


def test_distinguishes_scripts_and_marks_texts_without_letters_undetermined(spark):
    profiles = learn_sample_profiles(spark, SAMPLES)
    assert sorted(profiles) == ["de", "en", "ru", "zh"]
    mostly_german = "the weather " * 30_000 + "durch den schönen Wald " * 100_000
    lang_by_text = {
        "THEY WERE WITH THEM": "en",
        "хорошая погода": "ru",
        "他们很好": "zh",
    }
    lang_by_text |= {
        mostly_german: "de",
        None: "und",
        "": "und",
        " 12 + 3 \u0301 🎸": "und",
    }
    predictions = identify_language(texts_table(spark, lang_by_text), profiles)
    assert collect_by_doc_id(predictions, "lang_pred") == list(lang_by_text.values())


def test_scores_by_rank_distance_and_breaks_ties_alphabetically(spark):
    profile = learn_sample_profiles(spark, [("own", "a")])["own"]
    assert len(profile) == len({"a", " a", "a ", " a "})
    docs = texts_table(spark, ["A", "b"])
    tied_result = identify_language(docs, {"y": profile, "x": profile}, size=4)
    assert collect_by_doc_id(tied_result, "lang_pred", "score") == [
        ("x", 1.0),
        ("x", 0.0),
    ]
    reordered_result = identify_language(
        docs, {"x": [profile[2], profile[1], profile[0], 0]}, size=4
    )
    assert collect_by_doc_id(reordered_result, "score")[0] == pytest.approx(
        1 - (2 + 0 + 2 + 4) / 16
    )


def test_profile_includes_all_ngrams_of_multi_block_text(spark):
    text = LONG_TEXT[: 2 * BLOCK_CHARACTERS] + " éü"
    ngrams = Counter()
    for word in set(regex.findall(r"\p{L}+", text)):
        padded = f" {word} "
        ngrams.update(
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
    assert len(learn_sample_profiles(spark, [("x", text)], size=10**6)["x"]) == len(
        ngrams.keys() - {" "}
    )
