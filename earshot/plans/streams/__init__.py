"""Plans that replay logged feeds through the streaming jobs until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from earshot.scratch import scratch_path
from earshot.sources.tables import Tables
from earshot.streaming.monitors import (
    BatchCounts,
    DailyAdmissions,
    RequestHeavyHitters,
    HourlyPlays,
)

# Number of micro-batches used to replay a log for jobs whose result is independent of batching.
DELIVERIES = 3
# Wall-clock seconds per hour of event time when the log simulates a live feed.
SECONDS_PER_HOUR = 0.25
