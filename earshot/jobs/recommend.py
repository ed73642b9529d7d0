"""Batch jobs that write recommendations for every user to the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.ids import NAME_COLUMNS, with_ids
from earshot.model import PRODUCTION_SETTINGS, Settings
from earshot.operators.cells import as_puts
from earshot.operators.evaluation import squared_error
from earshot.operators.joins import disable_broadcast
from earshot.operators.names import artist_dictionary
from earshot.operators.prediction import predict
from earshot.operators.ratings import add_ratings
from earshot.operators.recommend import (
    TOP_K,
    explode_serving_lists,
    recommend,
    serving_lists,
)
from earshot.operators.training import fit_explicit
from earshot.scratch import materialize
from earshot.session import run_concurrently
from earshot.sources import lines
from earshot.sources.models import ModelFolder
from earshot.sources.plays import PlayBase
from earshot.sources.quarantine import Quarantine
from earshot.sources.store import RecommendationStore
from earshot.sources.text_files import read_lines


def recommend_for_all_users(
    spark: SparkSession,
    base_path: str,
    model_path: str,
    store_path: str,
    k: int = TOP_K,
) -> DataFrame:
    """Upsert the saved model's recommendations for all base users and return the store's cells."""
    recommendations = recommend(
        ModelFolder(spark, model_path).load(), PlayBase(spark, base_path).read(), k
    )
    store = RecommendationStore(spark, store_path)
    store.apply(as_puts(recommendations, store.next_generation()))
    return store.read()


def recommend_from_export(
    spark: SparkSession,
    export_path: str,
    model_path: str,
    store_path: str,
    quarantine_path: str,
    settings: Settings = PRODUCTION_SETTINGS,
    k: int = TOP_K,
) -> DataFrame:
    """Train and save a model from a raw play export, then upsert its recommendations.

    Returns one row per user with ratings: rating_count, fit_mse, the model's top_ids, and the
    recommended ``artists`` with their ``scores``.
    """
    parsed = lines.parse_plays(read_lines(spark, export_path))
    plays, _ = run_concurrently(
        spark,
        lambda: materialize(
            with_ids(
                add_ratings(lines.valid_rows(parsed).select(*NAME_COLUMNS, "plays"))
            )
        ),
        lambda: Quarantine(spark, quarantine_path).report(
            lines.malformed_rows(parsed, "play_lines")
        ),
    )
    ratings = plays.filter(F.isnotnull("rating"))
    model = ModelFolder(spark, model_path).save(fit_explicit(ratings, settings))

    fit_metrics = (
        predict(model, ratings)
        .groupBy("user_id", "user_name")
        .agg(
            F.count("*").alias("rating_count"), F.avg(squared_error()).alias("fit_mse")
        )
    )
    recommendations = serving_lists(model, plays, artist_dictionary(plays), k)
    user_results = materialize(
        fit_metrics.join(disable_broadcast(recommendations), "user_id")
    )
    store = RecommendationStore(spark, store_path)
    store.apply(as_puts(explode_serving_lists(user_results), store.next_generation()))
    return user_results.select(
        "user_name",
        "rating_count",
        "fit_mse",
        "top_ids",
        F.col("unheard.artist").alias("artists"),
        F.col("unheard.score").alias("scores"),
    )
