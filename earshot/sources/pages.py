"""Point lookups in large Parquet files using page skipping.

Rows are sorted by key hash and written in small pages. When a micro-batch's key hashes are pushed
down as a predicate, Parquet's page index skips the pages that cannot match.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

KEY_HASH = "key_hash"
PAGE_ROWS = 500
# Batches with more keys fall back to a full scan.
MAX_PUSHED_KEYS = 2_000
# Spark pushes longer IN lists down to Parquet only as a min/max range.
VALUES_PER_LIST = 10


def with_key_hash(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(KEY_HASH, F.xxhash64(key))


def page_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that stores the output of ``with_key_hash`` in small, hash-sorted pages."""
    writer = df.sortWithinPartitions(*partition_cols, KEY_HASH).write.partitionBy(
        *partition_cols
    )
    return writer.option("parquet.page.row.count.limit", PAGE_ROWS)


class BatchKeys:
    """The distinct hashes of the ``key`` column in a micro-batch."""

    def __init__(self, batch_df: DataFrame, key: str):
        self._hashed = with_key_hash(batch_df, key).select(KEY_HASH).distinct()

    @cached_property
    def _few_hashes(self) -> list[int] | None:
        hashes = [
            key_hash
            for (key_hash,) in self._hashed.limit(MAX_PUSHED_KEYS + 1).collect()
        ]
        return hashes if len(hashes) <= MAX_PUSHED_KEYS else None

    def remainders(self, divisor: int) -> set[int]:
        """Return the set of key hashes modulo ``divisor``."""
        if self._few_hashes is not None:
            return {key_hash % divisor for key_hash in self._few_hashes}
        remainders_df = self._hashed.select(F.pmod(KEY_HASH, divisor)).distinct()
        return {remainder for (remainder,) in remainders_df.collect()}

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` by key hash, returning a superset of the rows matching the batch."""
        if self._few_hashes is not None:
            literals = [f"{key_hash}L" for key_hash in self._few_hashes]
            starts = range(0, len(literals), VALUES_PER_LIST)
            in_lists = (
                ", ".join(literals[start : start + VALUES_PER_LIST]) for start in starts
            )
            df = df.filter(
                " OR ".join(f"{KEY_HASH} IN ({x})" for x in in_lists) or "false"
            )
        return df.drop(KEY_HASH)
