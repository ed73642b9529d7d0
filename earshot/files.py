"""Lightweight metadata operations for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")
PARQUET_MAGIC = b"PAR1"


class HadoopPath:
    """A local, HDFS or object store path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    def parent(self) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri().rpartition('/')[0]}/.")

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes, summed recursively for a directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        entries = self._fs.globStatus((self / pattern)._hadoop_path) or ()
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self) -> Iterator[tuple[str, int]]:
        """Yield (path, modification time) for this file or this directory's non-hidden files."""
        for entry in self._fs.listStatus(self._hadoop_path) if self.exists() else ():
            if entry.isFile() and not entry.getPath().getName().startswith(
                HIDDEN_PREFIXES
            ):
                yield entry.getPath().toString(), entry.getModificationTime()

    def is_pattern(self) -> bool:
        """Return whether this is a glob or comma-separated list rather than an existing path."""
        return bool(re.search(r"[,*?\[{]", self.path)) and not self.exists()

    def matches(self) -> list[HadoopPath]:
        """Return this path if it exists, otherwise its non-hidden glob matches.

        Raises ``FileNotFoundError`` if nothing matches.
        """
        if self.exists():
            return [self]
        entries = self._fs.globStatus(self._hadoop_path)
        if not entries:
            raise FileNotFoundError(f"nothing at {self.path}")
        glob_depth = re.split(r"[*?\[{]", self.path, maxsplit=1)[-1].count("/") + 1
        return [
            HadoopPath(self.spark, path)
            for path in (entry.getPath().toString() for entry in entries)
            if not any(
                name.startswith(HIDDEN_PREFIXES)
                for name in path.split("/")[-glob_depth:]
            )
        ]

    def first_file(self) -> HadoopPath | None:
        """Return the first non-empty, non-hidden file at or below this path, if any."""
        entries = (
            self._fs.listStatusIterator(self._hadoop_path) if self.exists() else None
        )
        while entries and entries.hasNext():
            entry = entries.next()
            candidate = HadoopPath(self.spark, entry.getPath().toString())
            if candidate.name.startswith(HIDDEN_PREFIXES) or (
                entry.isFile() and not entry.getLen()
            ):
                continue
            if first_match := candidate if entry.isFile() else candidate.first_file():
                return first_match
        return None

    def is_parquet(self) -> bool:
        """Return whether the file has a Parquet extension or Parquet magic bytes at both ends."""
        if self.path.endswith(".parquet"):
            return True
        stream = self._fs.open(self._hadoop_path)
        try:
            header = bytes(stream.readNBytes(len(PARQUET_MAGIC)))
            stream.seek(max(0, self.size() - len(PARQUET_MAGIC)))
            return header == bytes(stream.readAllBytes()) == PARQUET_MAGIC
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        parent_dir, name = self.path.rsplit("/", 1)
        temp_file = HadoopPath(self.spark, f"{parent_dir}/_{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def claim(self, name: str) -> OwnedPath:
        """Return a child path for this run to write to, failing if it already exists."""
        owned_path = OwnedPath(self.spark, f"{self.path}/{name}")
        if owned_path.exists():
            raise FileExistsError(owned_path.path)
        return owned_path


class OwnedPath(HadoopPath):
    """A path that did not exist before this run claimed it. Only owned paths can be deleted."""

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)


def parse_path_list(spark: SparkSession, path: str) -> list[HadoopPath]:
    """Split a comma-separated path list, ignoring commas in glob braces or an existing path."""
    full_path = HadoopPath(spark, path)
    parts = (
        re.split(r",(?![^{]*})", full_path.path)
        if full_path.is_pattern()
        else [full_path.path]
    )
    return [HadoopPath(spark, part) for part in parts]
