"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes the previous stage's output and preserves its schema, except the last, which returns
tokens. Each result is materialized as Parquet in the shared scratch directory, so losing an executor
never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import bpe
from earshot.llm.corpus import Corpus, get_tokenizer_path
from earshot.llm.decontamination import drop_contaminated
from earshot.llm.near_duplicates import drop_near_duplicates
from earshot.llm.quality import drop_low_quality, fit_quality_model
from earshot.llm.queries import TRAINING_VOCABULARY, encoding_checksums
from earshot.llm.secret_scan import Ledger, redact_secrets
from earshot.scratch import materialize, scratch_path
from earshot.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or rejected by the quality model."""
    positive_labels = Corpus(spark, sf_dir).labels().filter("quality = 1")
    return drop_low_quality(docs, fit_quality_model(docs, positive_labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Rows with no ID or no words are never treated as duplicates and are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are retained."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, preserving all rows and null values."""
    redacted = redact_secrets(docs, Ledger(spark, scratch_path(spark, "ledger")))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute a round-trip checksum that must match the input text's.

    Columns: doc_id, lang, source, token_ids, n_tokens, ids_sha256, decoded_sha256. Null text is
    encoded as an empty string.
    """
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path(TRAINING_VOCABULARY))
    decoded = bpe.encode_and_decode(docs, vocabulary)
    return decoded.select(
        "doc_id", "lang", "source", "token_ids", *encoding_checksums()
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``. An empty corpus yields an empty DataFrame."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)
