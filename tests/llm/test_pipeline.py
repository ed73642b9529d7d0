"""Tests for the corpus pipeline on injected bad documents and edge cases. The credential is fake."""

import pytest

import corpus_pipeline
from earshot.llm.corpus import Corpus
from earshot.scratch import materialize
from tests.llm.support import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    collect_by_doc_id,
    random_text,
    sha256,
    with_clashing_columns,
    write_corpus,
)

ITEM = random_text(100, 30)
CLEAN = [*(random_text(seed, 120) for seed in range(10)), LONG_TEXT]
SECRET, MASKED = (
    f"{random_text(20, 60)} {suffix}"
    for suffix in ("token = made-up-value", "[REDACTED]")
)
PLANTED = {
    "quality_rules": [
        None,
        "",
        "too short",
        "again " * 80,
        random_text(21, 900).replace(" ", "### "),
    ],
    "near_duplicates": [CLEAN[1], f"{CLEAN[2]} postscript"],
    "decontamination": [f"{random_text(22, 50)} {ITEM}"],
}


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = [*CLEAN, SECRET, *sum(PLANTED.values(), [])]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, random_text(23, 70), "en", "web", 1)]
    labels = [(doc_id, 1, 0) for doc_id in range(3, len(CLEAN))]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, ITEM)]
    )
    dropped_by_stage = PLANTED | {
        "near_duplicates": [*PLANTED["near_duplicates"], CLEAN[0]]
    }

    docs = with_clashing_columns(Corpus(spark, corpus_dir).documents())
    expected_columns = docs.columns
    expected_texts = [row[1] for row in rows]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        for text in dropped_by_stage.get(name, []):
            expected_texts.remove(text)
        if name == "secret_scan":
            expected_texts[expected_texts.index(SECRET)] = MASKED
        assert docs.columns == expected_columns
        assert sorted(row.text for row in docs.select("text").collect()) == sorted(
            expected_texts
        )
    assert docs.filter("n_chars = length(text)").count() == len(expected_texts)
    assert docs.select(*CLASHING_COLUMNS).distinct().collect() == [
        tuple(CLASHING_COLUMNS)
    ]
    encoded = (
        corpus_pipeline.tokenize(spark, docs, corpus_dir)
        .select("decoded_sha256")
        .collect()
    )
    assert sorted(row.decoded_sha256 for row in encoded) == sorted(
        map(sha256, expected_texts)
    )


@pytest.mark.parametrize(
    "texts", [[], [CLEAN[0], None, CLEAN[0]]], ids=["empty", "no labels"]
)
def test_pipeline_runs_without_documents_labels_or_benchmark_items(
    spark, corpus_of, texts
):
    result = corpus_pipeline.run(spark, corpus_of(texts))
    assert collect_by_doc_id(result, "decoded_sha256") == [
        sha256(text) for text in texts[:1]
    ]
