"""Predefined corpus reports. Each runs an operator on a table and returns one row per input row."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import bpe
from earshot.llm.chunk_encoder import ChunkEncoder
from earshot.llm.columns import sanitize_text
from earshot.llm.corpus import Corpus, is_held_out, get_tokenizer_path
from earshot.llm.decontamination import find_leaks
from earshot.llm.identifiers import DEFAULT_DETECTORS
from earshot.llm.language import identify_language, fit_language_profiles
from earshot.llm.near_duplicates import find_near_duplicates
from earshot.llm.personal_data import sanitise
from earshot.llm.quality import fit_quality_model, evaluate_quality
from earshot.llm.secret_scan import BASE_RULES, Ledger, find_secrets
from earshot.llm.spans import summarize_spans
from earshot.llm.token_counts import count_tokens
from earshot.llm.toxicity import fit_toxicity_model, score_toxicity
from earshot.llm.url_filter import (
    filter_urls,
    create_rule_table,
    build_site_rule,
    build_blocklist_rules,
)
from earshot.scratch import scratch_path

TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXICITY_THRESHOLD = 0.3
# Allow/block rules for the crawl. Each applies to a host and its subdomains under a path prefix.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def load_reference_sql(query: Callable) -> str:
    """Load a query's brute-force DuckDB reference SQL from the file with the same name."""
    return (resources.files(__package__) / f"{query.__name__}.sql").read_text()


def bpe_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, returning checksums for comparing runs and tokenizers.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(TRAINING_VOCABULARY))
    encoded = bpe.encode_and_decode(Corpus(spark, data_dir).documents(), vocabulary)
    return encoded.select("doc_id", *encoding_checksums())


def encoding_checksums() -> list[Column]:
    """Return the n_tokens, ids_sha256 and decoded_sha256 columns for encoded and decoded rows."""
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    return find_near_duplicates(Corpus(spark, data_dir).documents())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for toxicity, using a model trained without the held-out labels.

    Columns: doc_id, held_out, score, predicted, n_hits.
    """
    corpus = Corpus(spark, data_dir)
    model = fit_toxicity_model(
        corpus.documents(), corpus.labels().filter(~is_held_out())
    )
    return score_toxicity(corpus.documents(), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").cast("bigint").alias("n_hits"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every text by heuristic rules and similarity to texts labelled as high quality.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    score.
    """
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents().select("doc_id", "text")
    model = fit_quality_model(docs, corpus.labels().filter("quality = 1"))
    return evaluate_quality(docs, model).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every text for credentials, starting from an empty ledger.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256, spans.
    """
    ledger = Ledger(spark, scratch_path(spark, "ledger"))
    scanned = find_secrets(Corpus(spark, data_dir).documents(), ledger)
    kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select("doc_id", *summarize_spans(F.col("secrets"), kinds))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the site rules, falling back to the blocklist rules.

    Columns: page_id, host, path, rule, verdict, pattern.
    """
    rules = create_rule_table(
        spark,
        [*(build_site_rule(*site) for site in SITE_RULES), *build_blocklist_rules()],
    )
    return filter_urls(
        Corpus(spark, data_dir).pages().select("page_id", "url"), rules
    ).drop("url")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every text's language, using profiles fitted without the held-out documents.

    Columns: doc_id, held_out, lang_pred, score.
    """
    docs = Corpus(spark, data_dir).documents()
    predictions = identify_language(
        docs, fit_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination, reporting leaked items and their positions.

    Columns: doc_id, contaminated, n_leaks, leaks.
    """
    corpus = Corpus(spark, data_dir)
    leak_count = F.size("leaks").cast("bigint")
    return find_leaks(corpus.documents(), corpus.benchmark()).select(
        "doc_id",
        (leak_count > 0).alias("contaminated"),
        leak_count.alias("n_leaks"),
        "leaks",
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the personal identifiers in every text and the words that could disclose them.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.
    """
    kinds = [detector.kind for detector in DEFAULT_DETECTORS]
    sanitised = sanitise(Corpus(spark, data_dir).documents())
    return sanitised.select("doc_id", *summarize_spans(F.col("spans"), kinds))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in every text and flag texts that exceed the model's context window.

    Columns: doc_id, n_bytes, n_tokens, over_limit.
    """
    encoder = ChunkEncoder(get_tokenizer_path(COUNTING_TOKENIZER))
    return count_tokens(Corpus(spark, data_dir).documents(), encoder).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


REPORTS = (
    bpe_encodings,
    near_duplicate_groups,
    toxicity_scores,
    quality_verdicts,
    secret_findings,
    url_verdicts,
    language_predictions,
    benchmark_leaks,
    personal_data_findings,
    document_token_counts,
)
