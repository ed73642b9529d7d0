"""Queries that replay the request log against the serving rules, without training a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from earshot.sources.tables import Tables

# Retraining thresholds to compare: the default and three larger values.
THRESHOLDS = (5, 50, 500, 5_000)
