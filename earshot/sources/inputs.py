"""Discovery and reading of multi-file text and Parquet inputs."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from earshot.files import HadoopPath, parse_path_list
from earshot.sources.tables import create_small_df
from earshot.sources.versions import COMMITS, VERSION_NAME, current_snapshot


class Input:
    """Files and nested folders, each detected as Parquet or text from its first file.

    Files and folders whose names start with ``_`` or ``.`` are ignored.
    """

    def __init__(self, spark: SparkSession, locations: Iterable[HadoopPath]):
        self.spark = spark
        self._texts = []
        self._tables = []
        self._partitioned = []
        for location in locations:
            if first_file := location.first_file():
                group = self._tables if first_file.is_parquet() else self._texts
                subdir = (
                    first_file.uri().removeprefix(location.uri()).rpartition("/")[0]
                )
                group = (
                    self._partitioned
                    if group is self._tables and "=" in subdir
                    else group
                )
                group.append(location)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Input:
        """Create an input from a file, folder, glob, or comma-separated list of those.

        Each entry must match an existing path. A versioned folder resolves to its current snapshot.
        """
        return cls(spark, _resolve(spark, path))

    @property
    def has_text(self) -> bool:
        return bool(self._texts)

    def text_is_marked(self, marker: str) -> bool:
        """Return whether every text location is a folder containing a file named ``marker``."""
        return all(
            not path.is_file() and (path / marker).exists() for path in self._texts
        )

    def text(self) -> DataFrame:
        """Read all text lines into a ``value`` column. Requires at least one text file."""
        return self._nested().text(_escape_glob_paths(self._texts))

    def table(self, schema: str) -> DataFrame:
        """Read all Parquet files, using partition discovery for partitioned folders."""
        dfs = list(
            map(
                self.spark.read.schema(schema).parquet,
                _escape_glob_paths(self._partitioned),
            )
        )
        if self._tables:
            dfs.append(
                self._nested().schema(schema).parquet(*_escape_glob_paths(self._tables))
            )
        return reduce(
            DataFrame.unionByName, dfs or [create_small_df(self.spark, [], schema)]
        )

    def _nested(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)


def _escape_glob_paths(locations: list[HadoopPath]) -> list[str]:
    """Escape glob characters so that Spark doesn't expand the resolved paths again."""
    return [re.sub(r"[][*?{}\\]", r"\\\g<0>", location.path) for location in locations]


def _resolve(spark: SparkSession, path: str) -> Iterator[HadoopPath]:
    for pattern in parse_path_list(spark, path):
        for location in pattern.matches():
            if location.is_file():
                yield location
            elif (location / COMMITS).names("v*"):
                yield from _resolve(spark, current_snapshot(spark, location.path))
            elif any(map(VERSION_NAME.fullmatch, location.names("v*"))):
                # The first replacement was never committed, so skip the version subfolders.
                entries = (location / "*").matches()
                yield from (
                    entry for entry in entries if not VERSION_NAME.fullmatch(entry.name)
                )
            else:
                yield location
