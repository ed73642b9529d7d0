"""Versioned folders with immutable data files and a commit log.

Data is written to a new ``v<number>`` subfolder and becomes visible only once a marker of the same
name exists in ``_commits``. An interrupted job leaves an uncommitted subfolder, which readers
ignore. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from earshot.files import HadoopPath, OwnedPath, parse_path_list

Writer = Callable[[str], None]

COMMITS = "_commits"
VERSION_NAME = re.compile(r"v[0-9]{10}")


class Batch(NamedTuple):
    """A micro-batch identifier, used to detect replays and make writes idempotent."""

    stream: str
    number: int


@dataclass(frozen=True)
class _CommitMarker:
    """A commit's manifest: a snapshot, the ``kept`` versions and all versions after ``after``."""

    snapshot: str | None = None
    kept: list[str] = field(default_factory=list)
    after: str = ""
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A snapshot plus the increments appended since, with commit metadata in ``notes``.

    Before the first commit, any data files in the folder root are treated as the initial snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = HadoopPath(spark, path)
        self._commits = self.root / COMMITS
        self._written_by_this_run: dict[str, tuple[OwnedPath, OwnedPath]] = {}
        self.reload()

    def reload(self) -> None:
        """Reload the commit log to pick up commits made by other jobs."""
        committed = _versions(self._commits)
        written = _versions(self.root)
        self._filled = sorted(set(committed) & set(written))
        self._last_used = max(committed + written, default="v0")
        self._last_commit = max(committed, default=None)
        if self._last_commit:
            self._marker = _CommitMarker(
                **json.loads((self._commits / self._last_commit).read_text())
            )
        else:
            self._marker = _CommitMarker(
                self.root.uri() if any(self.root.data_files()) else None
            )

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata accumulated across commits, with the latest value for each key."""
        return self._marker.notes

    @property
    def snapshot(self) -> str | None:
        """Path of the current snapshot."""
        name = self._marker.snapshot
        return name if name is None or self.is_adopted() else f"{self.root.path}/{name}"

    def is_adopted(self) -> bool:
        """Return whether the snapshot references unmanaged data rather than a written version."""
        name = self._marker.snapshot
        return name is not None and not VERSION_NAME.fullmatch(name)

    def increments(self) -> dict[str, str]:
        """Return the paths of the current increments, keyed by version name, oldest first."""
        versions = self._marker.kept + [
            v for v in self._filled if v > self._marker.after
        ]
        return {version: f"{self.root.path}/{version}" for version in versions}

    def paths(self) -> list[str]:
        """Return the paths of the current snapshot and increments, oldest first."""
        return [path for path in (self.snapshot, *self.increments().values()) if path]

    def superseded(self) -> list[str]:
        """Return the paths of committed versions that are no longer current."""
        return [f"{self.root.path}/{version}" for version in self._superseded_names()]

    def upcoming(self) -> str:
        """Return the next version name without reserving it."""
        return f"v{int(self._last_used[1:]) + 1:010d}"

    def has(self, batch: Batch | None) -> bool:
        """Return whether this micro-batch is already committed."""
        return batch is not None and batch.number <= self._marker.batches.get(
            batch.stream, -1
        )

    def adopt(self, path: str, **notes: Any) -> None:
        """Replace all content with a reference to external data, without copying or modifying it.

        For a base dataset, ``path`` may also be a glob or a comma-separated list.
        """
        spark, sources = self.root.spark, []
        for pattern in parse_path_list(spark, path):
            pattern.matches()
            sources.append(
                HadoopPath(spark, current_snapshot(spark, pattern.path)).uri()
            )
        if self.root.uri() in sources:
            raise ValueError(f"a folder can't adopt itself: {path}")
        version = self._next_name()
        self._commit(
            version,
            None,
            None,
            notes,
            snapshot=",".join(sources),
            kept=[],
            after=version,
        )

    def append(self, writer: Writer, batch: Batch | None = None, **notes: Any) -> None:
        """Append an increment, unless ``batch`` is already committed."""
        if not self.has(batch):
            self._commit(self._next_name(), writer, batch, notes)

    def replace(
        self, writer: Writer | None, batch: Batch | None = None, **notes: Any
    ) -> None:
        """Replace all content, or truncate if ``writer`` is None. Replayed batches are skipped."""
        if not self.has(batch):
            self._remove_superseded()
            version = self._next_name()
            snapshot = version if writer else None
            self._commit(
                version, writer, batch, notes, snapshot=snapshot, kept=[], after=version
            )

    def replace_newest(self, count: int, writer: Writer) -> None:
        """Replace the last ``count`` entries of ``paths`` with a single new version."""
        if count == len(self.paths()):
            self.replace(writer)
            return
        self._remove_superseded()
        retained = list(self.increments())[:-count]
        cutoff = self._last_used
        self._commit(self._next_name(), writer, None, {}, kept=retained, after=cutoff)

    def release(self, versions: list[str]) -> None:
        """Delete the given versions if this run wrote them; others stay on disk."""
        for version in self._written_by_this_run.keys() & versions:
            data_dir, marker_file = self._written_by_this_run.pop(version)
            self._filled.remove(version)
            data_dir.remove()
            if version != self._last_commit:
                marker_file.remove()

    def _superseded_names(self) -> list[str]:
        current_versions = {self._marker.snapshot, *self.increments()}
        return [version for version in self._filled if version not in current_versions]

    def _remove_superseded(self) -> None:
        """Delete superseded versions written by this run.

        Called before a replacement, so readers of the replaced version have until the next
        replacement to finish.
        """
        self.release(self._superseded_names())

    def _next_name(self) -> str:
        self._last_used = self.upcoming()
        return self._last_used

    def _commit(
        self,
        version: str,
        writer: Writer | None,
        batch: Batch | None,
        notes: dict,
        **changes: Any,
    ) -> None:
        data_dir = self.root.claim(version)
        marker_file = self._commits.claim(version)
        if writer:
            writer(data_dir.path)
        batches = self._marker.batches | ({batch.stream: batch.number} if batch else {})
        marker = replace(
            self._marker, batches=batches, notes=self.notes | notes, **changes
        )
        marker_file.create_text(json.dumps(asdict(marker)))
        self._marker, self._last_commit = marker, version
        if writer:
            self._filled.append(version)
            self._written_by_this_run[version] = data_dir, marker_file


def current_snapshot(spark: SparkSession, path: str) -> str:
    """Return the latest snapshot path if ``path`` is versioned, otherwise ``path`` itself."""
    location = HadoopPath(spark, path)
    if location.is_pattern() or not (
        _versions(location) or _versions(location / COMMITS)
    ):
        return str(path)
    folder = VersionedFolder(spark, path)
    if folder.increments():
        raise ValueError(f"the data at {path} is in several parts")
    if folder.snapshot is None:
        raise FileNotFoundError(f"no complete data at {path}")
    return folder.snapshot


def _versions(folder: HadoopPath) -> list[str]:
    return [name for name in folder.names("v*") if VERSION_NAME.fullmatch(name)]
