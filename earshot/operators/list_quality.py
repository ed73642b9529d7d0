"""Recommendation list metrics: ranking quality, artist exposure, staleness and churn."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.ids import ID_COLUMNS, NAME_COLUMNS, with_ids
from earshot.model import FactorModel
from earshot.operators.joins import disable_broadcast
from earshot.operators.ordering import collect_in_rank_order
from earshot.operators.prediction import score, with_vectors
from earshot.operators.recommend import (
    TOP_K,
    filter_model_users,
    heard_pairs,
    mark_heard,
    top_artists,
)
from earshot.operators.splits import TEST
from earshot.scratch import materialize


def compute_ranking_metrics(
    model: FactorModel, plays: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Evaluate each user's top ``k`` against the artists they played only in the test split.

    Artists they played in other splits are excluded from the list. Returns the ``relevant`` and
    ``hits`` counts, and precision, recall and normalized discounted cumulative gain at ``k``.
    """
    is_held_out = F.every(F.col("folder") == TEST).alias("held_out")
    pairs = materialize(with_ids(plays).groupBy(ID_COLUMNS).agg(is_held_out))
    relevant = pairs.filter("held_out")
    recs = top_artists(model, k, without=pairs.filter(~F.col("held_out")))
    per_user = (
        relevant.join(disable_broadcast(recs), ID_COLUMNS, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("relevant"),
            F.count("place").alias("hits"),
            F.zeroifnull(F.sum(1 / F.log2(F.col("place") + 1))).alias("gain"),
        )
    )
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    ideal_dcg = F.element_at(
        F.lit(ideal_dcgs), F.least("relevant", F.lit(k)).cast("int")
    )
    return per_user.join(model.users, "user_id", "left_semi").select(
        "user_id",
        "relevant",
        "hits",
        (F.col("hits") / k).alias(f"precision_at_{k}"),
        (F.col("hits") / F.col("relevant")).alias(f"recall_at_{k}"),
        (F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def compute_artist_exposure(
    model: FactorModel, plays: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Count users who have each model artist in their top ``k``, are shown it or have heard it."""
    heard = heard_pairs(plays).distinct().withColumn("heard", F.lit(True))
    pairs = top_artists(model, k).join(heard, ID_COLUMNS, "full")
    counts = pairs.groupBy("artist_id").agg(
        F.count("place").alias("listed_users"),
        F.count_if(F.isnull("heard")).alias("shown_users"),
        F.count("heard").alias("listeners"),
    )
    artists = (
        model.artists.select("artist_id").join(counts, "artist_id", "left").fillna(0)
    )
    artists = materialize(artists)
    total_shown = artists.agg(F.sum("shown_users")).scalar()
    return artists.withColumn("shown_share", F.try_divide("shown_users", total_shown))


def compute_cell_statuses(
    cells: DataFrame, model: FactorModel, plays: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Label each stored recommendation as current, or with the first reason it is stale."""
    stored_recs = with_ids(cells.select(NAME_COLUMNS))
    current_recs = top_artists(filter_model_users(model, stored_recs), k).select(
        *ID_COLUMNS, "place"
    )
    joined = mark_heard(stored_recs, heard_pairs(plays)).join(
        disable_broadcast(current_recs), ID_COLUMNS, "left"
    )
    status = (
        F.when(F.col("heard"), "heard")
        .when(F.isnull("user_vector"), "unknown_user")
        .when(F.isnull("artist_vector"), "unknown_artist")
        .when(F.isnull("place"), "out_of_top_ten")
        .otherwise("current")
    )
    return with_vectors(model, joined, keep_unknown=True).select(
        *NAME_COLUMNS, status.alias("status"), score(model).alias("current_score")
    )


def compute_list_churn(
    old_model: FactorModel, new_model: FactorModel, k: int = TOP_K
) -> DataFrame:
    """Return both top ``k`` lists and their overlap count (``kept``) for users in both models."""
    old_recs, new_recs = (
        top_artists(model, k)
        .groupBy("user_id")
        .agg(collect_in_rank_order("artist_id").alias(name))
        for model, name in (
            (old_model, "old_artist_ids"),
            (new_model, "new_artist_ids"),
        )
    )
    overlap_count = F.size(F.array_intersect("old_artist_ids", "new_artist_ids"))
    return old_recs.join(disable_broadcast(new_recs), "user_id").withColumn(
        "kept", overlap_count
    )
