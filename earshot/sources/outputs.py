"""Publishing of outputs for external tools, which expect data directly at the requested path.

Outputs are staged next to that path and renamed into place when complete. The previous output is
kept as a backup, under a name that Spark and Hadoop ignore.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from earshot.files import HadoopPath

logger = logging.getLogger(__name__)

MARKER, SIGNATURE = "_SUCCESS", "earshot\n"


@contextmanager
def staging(*targets: HadoopPath) -> Iterator[HadoopPath]:
    """Yield a staging folder for ``targets``, which must all be on the same file system.

    Each target must be missing, empty or a previous output. Unpublished data is deleted on exit.
    """
    if len({target.uri() for target in targets}) < len(targets):
        raise ValueError("each result needs a path of its own")
    for target in targets:
        marker = target / MARKER
        if target.first_file() and not (
            marker.exists() and marker.read_text() == SIGNATURE
        ):
            raise FileExistsError(f"{target.path} holds other data")
    staging_dir = targets[0].parent().claim(f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging_dir
    finally:
        staging_dir.remove()


def publish(staging_dir: HadoopPath, target: HadoopPath) -> None:
    """Move ``staging_dir`` to ``target``, publishing an empty output if nothing was written."""
    marker = staging_dir / MARKER
    marker.create_text(SIGNATURE)
    target.parent().create_folder()
    if target.exists():
        backup = target.parent() / f"_{target.name}.superseded-{uuid.uuid4().hex[:8]}"
        target.move_to(backup)
        logger.info("kept the earlier %s as %s", target.path, backup.path)
    staging_dir.move_to(target)
