"""Edge-case tests for every operator: empty tables, nulls, duplicates and column name collisions."""

import re

import pytest
from pyspark.sql import functions as F

from earshot.llm import __main__ as command_line
from earshot.llm import bpe, queries
from earshot.llm.chunk_encoder import ChunkEncoder
from earshot.llm.corpus import get_tokenizer_path
from earshot.llm.decontamination import find_leaks
from earshot.llm.language import identify_language, fit_language_profiles
from earshot.llm.near_duplicates import find_near_duplicates
from earshot.llm.personal_data import sanitise
from earshot.llm.quality import fit_quality_model, evaluate_quality
from earshot.llm.secret_scan import Ledger, find_secrets
from earshot.llm.token_counts import count_tokens
from earshot.llm.toxicity import fit_toxicity_model, score_toxicity
from earshot.llm.url_filter import filter_urls, create_rule_table, build_blocklist_rules
from earshot.scratch import scratch_path
from earshot.sources.tables import create_small_df
from tests.llm.support import (
    CLASHING_COLUMNS,
    TEXTS_SCHEMA,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_rows

# Synthetic text that produces a finding for every operator.
TEXT = "http://casino.example.net/ you idiot, password=hunter22 is for ann@example.org and not you"
ROWS = [(1, TEXT), (1, TEXT), (None, TEXT), (None, None), (2, "")]


def round_trip(docs):
    vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary)


def toxicity(docs):
    return score_toxicity(
        docs, fit_toxicity_model(docs, docs.withColumn("toxic", F.lit(1)))
    )


def quality(docs):
    return evaluate_quality(docs, fit_quality_model(docs, docs, buckets=64))


def secrets(docs):
    return find_secrets(
        docs, Ledger(docs.sparkSession, scratch_path(docs.sparkSession, "ledger"))
    )


def urls(docs):
    rules = create_rule_table(docs.sparkSession, build_blocklist_rules())
    return filter_urls(docs.withColumn("url", F.col("text")), rules).drop("url")


def language(docs):
    return identify_language(
        docs, fit_language_profiles(docs.withColumn("lang", F.lit("en")))
    )


def leaks(docs):
    return find_leaks(docs, docs.withColumn("item_id", F.lit(7)))


def tokens(docs):
    return count_tokens(
        docs, ChunkEncoder(get_tokenizer_path(queries.COUNTING_TOKENIZER)), 40, 20
    )


@pytest.mark.parametrize(
    ("operator", "added", "probe", "of_text", "of_nothing"),
    [
        (round_trip, "token_ids decoded", "string(decoded)", TEXT, ""),
        (toxicity, "score hits", "size(hits)", 1, 0),
        (quality, "n_words kept score", "n_words", 10, 0),
        (secrets, "secrets", "size(secrets)", 1, 0),
        (urls, "host path rule verdict pattern", "verdict", "block", "allow"),
        (language, "lang_pred score", "lang_pred", "en", "und"),
        (leaks, "leaks", "size(leaks)", 1, 0),
        (sanitise, "spans sanitised", "size(spans)", 14, 0),
        (tokens, "n_tokens", "n_tokens", 26, 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_operator_processes_every_row_and_preserves_other_columns(
    spark, operator, added, probe, of_text, of_nothing
):
    result = operator(with_clashing_columns(create_small_df(spark, ROWS, TEXTS_SCHEMA)))
    assert len(set(result.columns)) == len(result.columns)
    passthrough_columns = [
        name for name in CLASHING_COLUMNS if name not in added.split()
    ]
    expected = [
        (*row, of_text if row[1] else of_nothing, *passthrough_columns) for row in ROWS
    ]
    assert_rows(
        result.select("doc_id", "text", F.expr(probe), *passthrough_columns), expected
    )


def test_near_duplicate_grouping_ignores_clashing_columns(spark):
    groups = find_near_duplicates(
        with_clashing_columns(create_small_df(spark, ROWS, TEXTS_SCHEMA))
    )
    null_id_rows = [(None, 6, None, True), (None, 0, None, True)]
    assert_rows(
        groups, [(1, 6, 1, True), (1, 6, 1, True), *null_id_rows, (2, 0, 2, True)]
    )


def test_invalid_utf8_is_read_as_replacement_character(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    assert round_trip(docs).select("decoded").first().decoded == "a\ufffd".encode()


@pytest.mark.parametrize("report", queries.REPORTS)
def test_empty_corpus_produces_empty_report_with_documented_columns(
    spark, tmp_path, monkeypatch, report
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main([report.__name__, write_corpus(tmp_path), f"{tmp_path}/report"])
    result = spark.read.parquet(f"{tmp_path}/report")
    assert result.columns == re.findall(
        r"\w+", report.__doc__.rpartition("Columns:")[2]
    )
    assert result.collect() == []
