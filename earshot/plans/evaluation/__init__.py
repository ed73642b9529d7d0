"""Queries that evaluate the saved model's quality and its staleness relative to the base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from earshot.operators.list_quality import (
    compute_artist_exposure,
    compute_ranking_metrics,
)
from earshot.operators.ratings import add_ratings, rating_triples
from earshot.sources.tables import Tables


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG at 10 for each user against the test split.

    Evaluates rankings because users see lists, not predicted ratings. Artists in a user's training
    or validation data are neither recommended nor counted as relevant.

    Returns (user_id, relevant, hits, precision_at_10, recall_at_10, ndcg_at_10).
    """
    tables = Tables(spark, data_dir)
    return compute_ranking_metrics(tables.model(), tables.base())


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each artist is recommended with its current listener count.

    Detects a model that recommends the same few artists to everyone. Every artist in the model has
    a row, including those that are never shown.

    Returns (artist_id, top_ten_users, shown_users, listeners, shown_share).
    """
    tables = Tables(spark, data_dir)
    exposure = compute_artist_exposure(tables.model(), tables.base())
    return exposure.withColumnRenamed("listed_users", "top_ten_users")
