"""Convert play counts to ratings on a ten-point scale.

Inputs have the columns (user_name, artist, plays). Users are keyed by name, so two names whose
ids collide each keep their own maximum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.ids import ID_COLUMNS, NAME_COLUMNS, with_ids
from earshot.operators.joins import (
    join_aggregates,
    key_hash,
    filter_by_keys,
    materialize_and_check_size,
)
from earshot.scratch import materialize

# The rating of a user's most played artist.
MAX_RATING = 10.0


def rating(plays_col: str, max_plays_col: str, scale: float = MAX_RATING) -> Column:
    """Normalize plays by the user's maximum play count; null where the maximum is 0."""
    return F.try_divide(F.col(plays_col) * float(scale), F.col(max_plays_col))


def compute_user_max_plays(
    plays: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each user's highest single-row play count (``max_plays``) and ``row_count``."""
    return plays.groupBy("user_name", *group_cols).agg(
        F.max("plays").alias("max_plays"), F.count("*").alias("row_count")
    )


def add_ratings(
    plays: DataFrame, group_cols: Sequence[str] = (), scale: float = MAX_RATING
) -> DataFrame:
    """Add ``rating`` to every row; it is null for users whose maximum play count is 0.

    Groups defined by ``group_cols``, such as the split, are normalized independently. The maxima
    are aggregated and joined back because a window would send a hot key, such as a shared account,
    to a single task. This scans ``plays`` more than once, so materialize expensive inputs first.
    """
    joined = join_aggregates(
        plays, compute_user_max_plays(plays, group_cols), ["user_name", *group_cols]
    )
    return joined.select(
        *plays.columns, rating("plays", "max_plays", scale).alias("rating")
    )


def add_ratings_ieee(plays: DataFrame) -> DataFrame:
    """Like ``add_ratings``, with IEEE 754 division by zero: NaN for 0 plays, else -Infinity."""
    zero_division_result = F.when(F.col("plays") == 0, math.nan).otherwise(-math.inf)
    return add_ratings(plays).withColumn(
        "rating", F.coalesce("rating", zero_division_result)
    )


def rating_triples(plays: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return (user_id, artist_id, rating) training triples, dropping rows with a null rating."""
    rated = add_ratings(plays, group_cols).filter(F.isnotnull("rating"))
    return with_ids(rated).select(*group_cols, *ID_COLUMNS, "rating")


def aggregate_pair_stats(
    triples: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the ratings of each id pair into ``weight``, ``mean`` and ``scatter``.

    ``weight`` is the count and ``scatter`` is the sum of squared deviations. A prediction's total
    squared error on the pair is ``scatter + weight * (prediction - mean) ** 2``, so these are
    sufficient statistics, and heavily duplicated pairs are combined before the shuffle.
    """
    return triples.groupBy(*group_cols, *ID_COLUMNS).agg(
        F.count("*").alias("weight"),
        F.avg("rating").alias("mean"),
        (F.var_pop("rating") * F.count("*")).alias("scatter"),
    )


def union_plays(*dfs: DataFrame) -> DataFrame:
    """Union the (user_name, artist, plays) rows of all inputs."""
    return reduce(
        DataFrame.unionByName, (df.select(*NAME_COLUMNS, "plays") for df in dfs)
    )


def sum_plays(*dfs: DataFrame) -> DataFrame:
    """Sum plays per user and artist across all inputs, as 64-bit integers."""
    return union_plays(*dfs).groupBy(*NAME_COLUMNS).agg(F.sum("plays").alias("plays"))


def cluster_by_user(plays: DataFrame) -> DataFrame:
    """Cluster rows by user, for a table that will be read many times.

    Aggregation spreads a user's rows across all partitions. Co-locating them improves compression
    and map-side aggregation of the maximum. Rebalancing splits a skewed user across tasks.
    """
    return plays.hint("rebalance", "user_name").sortWithinPartitions("user_name")


def merge_play_totals(totals: DataFrame, delta: DataFrame) -> DataFrame:
    """Add the plays in ``delta`` to ``totals``, which must already have one row per pair.

    If the delta is small, only the affected pairs are shuffled; other rows pass through in order.
    Otherwise everything is re-aggregated and clustered with ``cluster_by_user``.
    """
    delta_totals, is_small = materialize_and_check_size(sum_plays(delta))
    if not is_small:
        return cluster_by_user(sum_plays(totals, delta_totals))
    # Hash collisions are harmless: an unaffected pair is re-aggregated to the same total.
    delta_hashes = F.broadcast(
        delta_totals.select(key_hash(NAME_COLUMNS).alias("_hash"))
    )
    is_affected = key_hash(NAME_COLUMNS) == F.col("_hash")
    updated_totals = sum_plays(
        totals.join(delta_hashes, is_affected, "left_semi"), delta_totals
    )
    return union_plays(
        totals.join(delta_hashes, is_affected, "left_anti"), updated_totals
    )


def changed_ratings(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the changed rows of ``compare_ratings``, aggregating only the users in ``delta``."""
    affected_plays = filter_by_keys(base, delta, "user_name")
    return compare_ratings(affected_plays, delta).filter("changed").drop("changed")


def compare_ratings(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the plays and rating of every pair before and after adding ``delta`` to ``base``.

    ``changed`` flags pairs whose play count changes and all pairs of a user whose maximum changes.
    """
    combined = base.select(
        *NAME_COLUMNS, "plays", F.col("plays").alias("old")
    ).unionByName(delta.select(*NAME_COLUMNS, "plays"), allowMissingColumns=True)
    totals = materialize(
        combined.groupBy(*NAME_COLUMNS).agg(
            F.sum("old").alias("old_plays"), F.sum("plays").alias("new_plays")
        )
    )
    maxima = totals.groupBy("user_name").agg(
        F.max("old_plays").alias("old_max"),
        F.max("new_plays").alias("new_max"),
        F.count("*").alias("row_count"),
    )
    is_unchanged = F.equal_null("old_plays", "new_plays") & F.equal_null(
        "old_max", "new_max"
    )
    return join_aggregates(totals, maxima, ["user_name"]).select(
        *totals.columns,
        rating("old_plays", "old_max").alias("old_rating"),
        rating("new_plays", "new_max").alias("new_rating"),
        (~is_unchanged).alias("changed"),
    )
