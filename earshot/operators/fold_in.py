"""Fold-in: compute factor vectors for new users and artists without retraining the model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.model import PRODUCTION_SETTINGS, FactorModel
from earshot.operators.half_step import solve_factors, materialize_factors
from earshot.operators.prediction import with_vectors


def fold_in(
    model: FactorModel,
    ratings: DataFrame,
    regularization: float = PRODUCTION_SETTINGS.regularization,
) -> DataFrame:
    """Fit factors for each new id, using the ratings whose other side is already in the model.

    Returns (side, id, features, rating_count), as an ALS half-step would.
    """
    is_new_user = F.isnull("user_vector")
    is_new_artist = F.isnull("artist_vector")
    usable_ratings = with_vectors(model, ratings, keep_unknown=True).filter(
        is_new_user != is_new_artist
    )
    terms = usable_ratings.select(
        F.when(is_new_user, "user").otherwise("artist").alias("side"),
        F.when(is_new_user, F.col("user_id")).otherwise(F.col("artist_id")).alias("id"),
        F.coalesce("user_vector", "artist_vector").alias("partner"),
        F.lit(1).alias("count"),
        F.lit(1.0).alias("weight"),
        F.col("rating").alias("target"),
        (F.col("rating") * F.col("rating")).alias("squares"),
    )
    factors = materialize_factors(
        solve_factors(terms, ["side", "id"], model.rank, regularization)
    )
    return factors.select("side", "id", "features", "rating_count")
