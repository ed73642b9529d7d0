"""Test quality metrics against a Python reference and likelihood-ratio scoring on held-out data."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from earshot.llm import queries
from earshot.llm.corpus import Corpus, is_held_out
from earshot.llm.quality import (
    QualityModel,
    QualityRules,
    fit_quality_model,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    split_words,
    random_text,
    texts_table,
)
from tests.support import executed_plan

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_quality_report_matches_reference_without_python_udfs(spark, texts, corpus_of):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "# ", "\r\n"], k=n)) for n in range(60)
    ]
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = [
        half_repeated,
        half_repeated.replace(random_text(2, 30), random_text(2, 29)),
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *texts,
    ]
    report_df = queries.quality_verdicts(spark, corpus_of(texts))
    assert not re.search("Python|Arrow|Pandas", executed_plan(report_df))
    actual = collect_by_doc_id(report_df, *METRIC_COLUMNS, "kept")
    assert [row[:-1] for row in actual] == list(map(measures, texts))
    assert [row[-1] for row in actual[:2]] == [True, False]
    assert all(kept != failed for *_, failed, kept in actual)


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    texts = ["the cat sat", "the dog sat down", "BUY!! the pills!!", "cat", None]

    def extract_features(text):
        words = split_words(text)
        return [
            *words,
            *zip(words, [*words[1:], None]),
            *(("end", w[-2:], 0) for w in words),
        ]

    trusted_counts, raw_counts = (
        Counter(sum(map(extract_features, subset), [])) for subset in (texts[:2], texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        feature: math.log(
            (trusted_counts[feature] + 0.5) / (raw_counts[feature] * scale + 0.5)
        )
        for feature in raw_counts
    }
    expected = [
        sum(map(log_ratios.get, extract_features(text)))
        / max(1, len(extract_features(text)))
        for text in texts
    ]
    docs_df = texts_table(spark, texts)
    model = fit_quality_model(
        docs_df, spark.range(4).selectExpr("id % 2 doc_id"), smoothing=0.5
    )
    assert collect_by_doc_id(
        evaluate_quality(docs_df, model), "score"
    ) == pytest.approx(expected, abs=1e-3)


def test_fit_deduplicates_so_unlabeled_duplicates_do_not_penalize_clean_text(spark):
    texts = [random_text(seed, 120) for seed in range(100)]
    docs_df = texts_table(spark, texts + [texts[-1]] * 500 + [texts[0]] * 3)
    model = fit_quality_model(
        docs_df, docs_df.where("doc_id BETWEEN 1 AND 79 OR doc_id > 600")
    )
    assert all(collect_by_doc_id(evaluate_quality(docs_df, model), "kept"))
    assert model == fit_quality_model(
        texts_table(spark, texts), docs_df.where("doc_id < 80")
    )


def test_min_score_threshold_is_inclusive(spark):
    docs_df = texts_table(spark, ["one two"])
    rules = QualityRules(min_words=2, min_score=-0.5)
    result_dfs = (
        evaluate_quality(docs_df, QualityModel((log_ratio,)), rules)
        for log_ratio in (-500, -501)
    )
    assert [collect_by_doc_id(df, "kept") for df in result_dfs] == [[True], [False]]


def test_model_classifies_held_out_documents_correctly(spark, medium_dir):
    corpus = Corpus(spark, medium_dir)
    trusted_df = corpus.labels().where((F.col("quality") == 1) & ~is_held_out())
    scored_df = evaluate_quality(
        corpus.documents(), fit_quality_model(corpus.documents(), trusted_df)
    )
    held_out_df = scored_df.where(is_held_out() & ~F.col("base_failed")).join(
        corpus.labels(), "doc_id"
    )
    confusion_counts = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert set(confusion_counts) == {(1, True), (0, False)}
