"""Readers for a folder of Parquet tables: a text corpus, its labels and an evaluation benchmark."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.files import HadoopPath

# A file up to this size may be a single row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 2**20
FOLDS, HELD_OUT_FOLD = 4, 2


@dataclass(frozen=True)
class Corpus:
    """The tables of a corpus, each stored as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents as (doc_id, text, lang, source, n_chars).

        A single small file is repartitioned across all cores.
        """
        docs_df = self._read("documents")
        path = HadoopPath(self.spark, self._path("documents"))
        if path.is_file() and path.size() <= ROW_GROUP_BYTES:
            return docs_df.repartition(
                self.spark.sparkContext.defaultParallelism, "doc_id"
            )
        return docs_df

    def labels(self) -> DataFrame:
        """Read (doc_id, quality, toxic) for a subset of the documents. Each label is 0 or 1."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items (item_id, text) that must be excluded from training."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the crawled pages as (page_id, url, html)."""
        return self._read("pages")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% held out from all training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
