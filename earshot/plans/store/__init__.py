"""Updating, reading, validating and exporting the recommendation store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from earshot.jobs.recommend import recommend_for_all_users
from earshot.operators.list_quality import compute_cell_statuses
from earshot.operators.recommend import TOP_K
from earshot.scratch import scratch_path
from earshot.sources import lines
from earshot.sources.tables import Tables


def stale_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored recommendation for staleness against the current base dataset and model.

    The status is the first match among heard, unknown_user, unknown_artist, out_of_top_ten and
    current.

    Returns (user_name, artist, status, current_score).
    """
    tables = Tables(spark, data_dir)
    return compute_cell_statuses(
        tables.read("recommendation_cells"), tables.model(), tables.base()
    )
