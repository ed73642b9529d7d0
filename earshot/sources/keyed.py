"""Parquet tables with idempotent micro-batch appends."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from earshot.files import HadoopPath
from earshot.sources.pages import KEY_HASH, BatchKeys, page_writer, with_key_hash
from earshot.sources.tables import read_parquet
from earshot.sources.versions import Batch, VersionedFolder, Writer

Transformation = Callable[[DataFrame], DataFrame]


class AppendOnlyTable:
    """An append-only table with automatic compaction.

    Small parts are compacted before their count reaches ``max_increments``. A part of at least
    ``settled_bytes`` is settled: neither it nor any older part is rewritten, as that would stall
    the stream for no benefit. With a ``lookup_key``, parts are sorted by that column's hash to make
    point lookups cheap.
    """

    max_increments = 24
    settled_bytes: float = 2**30

    def __init__(
        self, spark: SparkSession, path: str, schema: str, lookup_key: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.lookup_key = lookup_key
        self.folder = VersionedFolder(spark, path)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table doesn't exist yet."""
        return self._read(self.folder.paths())

    def pages_of(self, batch_keys: BatchKeys) -> DataFrame:
        """Read a superset of the rows matching ``batch_keys``; the caller must filter by key."""
        schema = f"{self.schema}, {KEY_HASH} bigint"
        return batch_keys.narrow(read_parquet(self.spark, schema, self.folder.paths()))

    def read_last(self) -> DataFrame:
        """Read the most recently appended rows."""
        return self._read(self.folder.paths()[-1:])

    def append(self, df: DataFrame, batch: Batch | None = None, **notes: Any) -> None:
        """Append ``df``, unless ``batch`` is already committed."""
        if self.folder.has(batch):
            return
        settled_version = self.folder.notes.get("settled", "")
        if (
            sum(v > settled_version for v in self.folder.increments()) + 1
            >= self.max_increments
        ):
            settled_version = max(settled_version, self._merge_small_parts())
        self.folder.append(self._writer(df), batch, settled=settled_version, **notes)

    def _merge_small_parts(self) -> str:
        """Compact the newest parts into one, stopping at a part over twice their combined size.

        If compaction stops at a settled increment instead, return that increment's version name.
        """
        version_by_path = {
            path: version for version, path in self.folder.increments().items()
        }
        merge_paths = []
        total_bytes = 0
        settled_version = ""
        for path in reversed(self.folder.paths()):
            size = HadoopPath(self.spark, path).size()
            if size >= self.settled_bytes:
                settled_version = version_by_path.get(path, "")
                break
            if len(merge_paths) >= 2 and size > 2 * total_bytes:
                break
            merge_paths.append(path)
            total_bytes += size
        if len(merge_paths) >= 2:
            compacted_df = self._compacted(merge_paths)
            self.folder.replace_newest(
                len(merge_paths), self._writer(compacted_df, in_ranges=True)
            )
        return settled_version

    def _writer(self, df: DataFrame, in_ranges: bool = False) -> Writer:
        """Build a writer. ``in_ranges`` range-partitions by key hash, so a key spans few pages."""
        if self.lookup_key is None:
            return df.write.parquet
        hashed_df = with_key_hash(df, self.lookup_key)
        if in_ranges:
            hashed_df = hashed_df.repartitionByRange(KEY_HASH, *df.columns)
        return page_writer(hashed_df).parquet

    def _compacted(self, paths: list[str]) -> DataFrame:
        return self._read(paths).hint("rebalance")

    def _read(self, paths: list[str]) -> DataFrame:
        return read_parquet(self.spark, self.schema, paths)


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per key.

    Updates are appended and combined on read, so write cost scales with the update, not the table.
    ``combine`` reduces rows to one per key and must be associative and commutative, like sum or
    max. All parts stay eligible for compaction, because only a rewrite drops superseded rows.
    """

    settled_bytes = math.inf

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transformation,
        lookup_key: str | None = None,
    ):
        super().__init__(spark, path, schema, lookup_key)
        self.combine = combine

    def read(self) -> DataFrame:
        """Return one merged row per key."""
        return (
            self._compacted(self.folder.paths())
            if self.folder.increments()
            else super().read()
        )

    def _compacted(self, paths: list[str]) -> DataFrame:
        return self.combine(self._read(paths))
