"""Quarantine for malformed input, so that one bad line doesn't fail a large job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from earshot.sources.keyed import AppendOnlyTable
from earshot.sources.versions import Batch

logger = logging.getLogger(__name__)

BAD_LINES_SCHEMA = "source_table string, line_no bigint, reason string, line string"


class Quarantine(AppendOnlyTable):
    """A table of malformed lines and error reasons. Streams append; batch jobs overwrite."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BAD_LINES_SCHEMA)

    def report(self, malformed_df: DataFrame) -> int:
        """Overwrite the table with ``malformed_df`` and return its row count, logged if nonzero."""
        observation = Observation()
        self.folder.replace(
            malformed_df.observe(observation, F.count("*").alias("lines")).write.parquet
        )
        count = observation.get.get("lines", 0)
        if count:
            logger.warning("set %d bad lines aside in %s", count, self.folder.snapshot)
        return count

    def add_once(self, malformed_df: DataFrame, source_id: str) -> None:
        """Append malformed lines, using ``source_id`` as the idempotency key across retries."""
        self.append(malformed_df, Batch(source_id, 0))
