"""Rating queries and data quality checks on the underlying base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.ids import with_ids
from earshot.operators.audience import estimate_quantiles
from earshot.operators.ratings import (
    changed_ratings,
    add_ratings,
    add_ratings_ieee,
    rating_triples,
    compute_user_max_plays,
)
from earshot.scratch import scratch_path
from earshot.sources.tables import Tables


def user_max_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's maximum play count, which is used to normalize their ratings.

    The maximum is taken over individual rows; duplicate pairs aren't summed first.

    Returns (user_name, max_plays, row_count).
    """
    return compute_user_max_plays(Tables(spark, data_dir).base())


def play_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a rating to every base row; NaN or -Infinity if the user's maximum play count is 0.

    A user's most played artist is rated 10 and the others proportionally, which puts light and
    heavy listeners on the same scale.

    Returns (user_name, user_id, artist, artist_id, plays, rating).
    """
    rated = with_ids(add_ratings_ieee(Tables(spark, data_dir).base()))
    return rated.select(
        "user_name", "user_id", "artist", "artist_id", "plays", "rating"
    )


def split_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating triples for model comparison, normalizing each split independently.

    Taking a user's maximum per split (``folder``) keeps held-out plays from leaking into training
    ratings. Rows whose maximum is 0 are dropped.

    Returns (folder, user_id, artist_id, rating).
    """
    return rating_triples(Tables(spark, data_dir).base(), ["folder"])


def ratings_changed_by_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ratings that merging the delta would insert or update, with old and new values.

    A single play can change all of a user's ratings by raising their maximum. Those rows are
    included, so the result is a complete change set for syncing a copy of the ratings.

    Returns (user_name, artist, old_plays, new_plays, old_rating, new_rating).
    """
    tables = Tables(spark, data_dir)
    return changed_ratings(tables.base(), tables.delta())


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of plays and ratings for each split.

    Shows how much per-split normalization shifts the distribution. Estimates come from sketches, so
    no sort is needed. Each is an observed value with a rank error below 0.1%; the counts are exact.

    Returns (folder, measure, percentile, value_count, estimate).
    """
    rated = add_ratings(Tables(spark, data_dir).base(), ["folder"])
    return estimate_quantiles(rated, "folder", ["plays", "rating"])
