"""Top-k recommendation lists.

``plays`` has the columns (user_name, artist, plays). An artist counts as heard if the user has a
row for it, regardless of play count. Names whose ids collide share a listening history. ``heard``
holds the id pairs of those rows and may contain duplicates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions.ids import ID_COLUMNS, NAME_COLUMNS, name_id, with_ids
from earshot.model import FactorModel
from earshot.operators.joins import (
    broadcast_if_small,
    lookup,
    disable_broadcast,
    filter_by_keys,
    materialize_and_check_size,
)
from earshot.operators.matching import (
    as_candidates,
    as_queries,
    top_matches,
    top_matches_of_few,
)
from earshot.operators.names import artist_dictionary
from earshot.operators.ordering import (
    explode_range,
    collect_in_rank_order,
    add_row_numbers,
    top_per_group,
)
from earshot.operators.prediction import get_known_ids
from earshot.scratch import materialize

# The length of a recommendation list.
TOP_K = 10


def heard_pairs(plays: DataFrame) -> DataFrame:
    """Return the (user_id, artist_id) of each row, without deduplicating."""
    return with_ids(plays).select(ID_COLUMNS)


def heard_pairs_for_artists(artists: DataFrame, plays: DataFrame) -> DataFrame:
    """Return (user_id, artist_id, artist) for plays of ``artists``, whose ids must be distinct.

    Top-k lists cover a small part of the catalogue, so most plays are dropped before any shuffle.
    """
    plays = plays.withColumn("artist_id", name_id("artist"))
    heard = lookup(plays, artists.select("artist_id"), "artist_id", "left_semi")
    return heard.select(name_id("user_name").alias("user_id"), "artist_id", "artist")


def filter_model_users(model: FactorModel, users: DataFrame) -> FactorModel:
    """Return the model with only the user vectors whose ``user_id`` occurs in ``users``."""
    user_ids = users.select("user_id").distinct()
    return replace(model, users=model.users.join(user_ids, "user_id", "left_semi"))


def select_unknown_user_rows(model: FactorModel, df: DataFrame) -> DataFrame:
    """Return the rows whose ``user_name`` maps to an id missing from the model."""
    known_ids = get_known_ids(model, "user")
    return lookup(with_ids(df), known_ids, "user_id", "left_anti").select(df.columns)


def top_artists(
    model: FactorModel, k: int = TOP_K, without: DataFrame | None = None
) -> DataFrame:
    """Find each user's top ``k`` artists, excluding the pairs in ``without``.

    Returns (user_id, place, artist_id, score).
    """
    column_mapping = {"user_id": "query_id", "artist_id": "candidate_id"}
    excluded = (
        None
        if without is None
        else without.select(ID_COLUMNS).withColumnsRenamed(column_mapping)
    )
    users = as_queries(model.users, "user_id")
    artists = as_candidates(model.artists, "artist_id")
    return top_matches(users, artists, k, excluded).toDF(
        "user_id", "place", "artist_id", "score"
    )


def top_users(
    model: FactorModel, k: int = TOP_K, without: DataFrame | None = None
) -> DataFrame:
    """Find each artist's top ``k`` users, excluding the pairs in ``without``.

    Returns (artist_id, place, user_id, score).
    """
    column_mapping = {"artist_id": "query_id", "user_id": "candidate_id"}
    excluded = (
        None
        if without is None
        else without.select(ID_COLUMNS).withColumnsRenamed(column_mapping)
    )
    artists = as_queries(model.artists, "artist_id")
    users = as_candidates(model.users, "user_id")
    matches = top_matches_of_few(artists, users, k, excluded)
    return matches.toDF("artist_id", "place", "user_id", "score")


def mark_heard(df: DataFrame, heard: DataFrame) -> DataFrame:
    """Add a boolean ``heard`` column. Assumes no id pair occurs more than a few times in ``df``."""
    pairs = heard.select(ID_COLUMNS).distinct().withColumn("heard", F.lit(True))
    joined = df.join(disable_broadcast(pairs), ID_COLUMNS, "left")
    return joined.select(*df.columns, F.isnotnull("heard").alias("heard"))


def drop_heard(top_k: DataFrame, heard: DataFrame, k: int = TOP_K) -> DataFrame:
    """Remove heard artists from ``top_artists`` results and re-rank, without backfilling."""
    unheard = mark_heard(top_k, heard).filter(~F.col("heard")).drop("heard")
    return top_per_group(unheard, "user_id", ["place"], k)


def apply_serving_rule(
    top_k: DataFrame, heard: DataFrame, artist_lookup: DataFrame
) -> DataFrame:
    """Add the ``artist`` name and the serving flags to ``top_artists`` rows.

    Heard artists are neither ``shown`` nor replaced. If a remaining id has no name, the model is
    out of sync with the plays: the user isn't ``servable`` and is shown nothing.
    """
    artist_names = artist_lookup.select("artist_id", "artist")
    is_heard_or_named = F.col("heard") | F.isnotnull("artist")
    # Each window partition holds only a user's top-k list, never their full history.
    return (
        lookup(mark_heard(top_k, heard), artist_names, "artist_id", "left")
        .withColumn(
            "servable", F.every(is_heard_or_named).over(Window.partitionBy("user_id"))
        )
        .withColumn("shown", F.col("servable") & ~F.col("heard"))
    )


def recommend(model: FactorModel, plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute the recommendations that would be served to each user in ``plays``.

    Returns (user_name, place, artist_id, artist, score).
    """
    top_k = materialize(top_artists(model, k))
    heard = materialize(
        heard_pairs_for_artists(
            broadcast_if_small(top_k.select("artist_id").distinct()), plays
        )
    )
    shown = apply_serving_rule(top_k, heard, artist_dictionary(heard)).filter("shown")
    recommendations = top_per_group(shown, "user_id", ["place"], k)
    users = with_ids(plays.select("user_name").distinct())
    return users.join(disable_broadcast(recommendations), "user_id").select(
        "user_name", "place", "artist_id", "artist", "score"
    )


def serving_lists(
    model: FactorModel, plays: DataFrame, artist_lookup: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Apply the serving rule and return (user_id, top_ids, unheard, servable) per model user.

    ``top_ids`` is the unfiltered top ``k``. ``unheard`` holds the shown recommendations in rank
    order, as (artist_id, artist, score) structs; it may be empty.
    """
    top_k = materialize(top_artists(model, k))
    top_k_artists = (
        top_k.select("artist_id").distinct().join(artist_lookup, "artist_id", "left")
    )
    top_k_artists = broadcast_if_small(top_k_artists.select("artist_id", "artist"))
    flagged = apply_serving_rule(
        top_k, heard_pairs_for_artists(top_k_artists, plays), top_k_artists
    )
    entries = flagged.withColumn("entry", F.struct("artist_id", "artist", "score"))
    return entries.groupBy("user_id").agg(
        collect_in_rank_order("artist_id").alias("top_ids"),
        collect_in_rank_order("entry", F.col("shown")).alias("unheard"),
        F.every("servable").alias("servable"),
    )


def explode_serving_lists(df: DataFrame) -> DataFrame:
    """Explode (user_name, unheard) rows into (user_name, artist_id, artist, score)."""
    return df.select("user_name", F.inline("unheard"))


def recommend_full_lists(
    model: FactorModel, plays: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return ``k`` artists per model user, excluding heard and unnamed ones before ranking."""
    artist_lookup = materialize(artist_dictionary(plays).select("artist_id", "artist"))
    filtered_model = replace(
        model, artists=model.artists.join(artist_lookup, "artist_id", "left_semi")
    )
    recommendations = lookup(
        top_artists(filtered_model, k, heard_pairs(plays)),
        artist_lookup,
        "artist_id",
        "left",
    )
    return recommendations.select("user_id", "place", "artist_id", "artist", "score")


def recommend_popular(users: DataFrame, plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the ``k`` unheard artists with the most listeners for each distinct ``user_name``.

    For a user who has heard ``h`` artists, these are among the ``h + k`` most popular. Only those
    candidates are generated, so the cost stays proportional to the size of the histories.
    """
    pairs = plays.select(NAME_COLUMNS).distinct()
    listener_counts = pairs.groupBy("artist").agg(F.count("*").alias("listeners"))
    chart = add_row_numbers(
        listener_counts, [F.desc("listeners"), "artist"], "chart_place"
    )
    users, is_small = materialize_and_check_size(users)
    user_plays = lookup(
        plays, F.broadcast(users) if is_small else users, "user_name", "left_semi"
    )
    history = user_plays.select(NAME_COLUMNS).distinct()
    search_depths = users.join(
        history.groupBy("user_name").count(), "user_name", "left"
    ).select("user_name", (F.zeroifnull("count") + k).alias("depth"))
    heard_ranks = lookup(history, chart, "artist", "left").select(
        "user_name", "chart_place"
    )
    unheard_ranks = explode_range(search_depths, "depth", "chart_place").join(
        disable_broadcast(heard_ranks), ["user_name", "chart_place"], "left_anti"
    )
    recommendations = lookup(
        top_per_group(unheard_ranks, "user_name", ["chart_place"], k),
        chart,
        "chart_place",
    )
    return recommendations.select("user_name", "place", "artist", "listeners")


def recommend_neighbours(
    plays: DataFrame, neighbours: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Recommend unheard neighbours of the artists in each user's history.

    ``neighbours`` lists up to ``k`` (artist, place, other_artist) rows per artist. Each heard
    artist gives ``k`` votes to its first neighbour, one fewer to its second, and so on.

    Returns (user_name, place, artist, votes).
    """
    history = plays.select(NAME_COLUMNS).distinct()
    vote_totals = (
        lookup(history, neighbours, "artist")
        .groupBy("user_name", F.col("other_artist").alias("artist"))
        .agg(F.sum(k + 1 - F.col("place")).alias("votes"))
    )
    unheard = vote_totals.join(disable_broadcast(history), NAME_COLUMNS, "left_anti")
    recommendations = top_per_group(
        unheard, "user_name", [F.desc("votes"), "artist"], k
    )
    return recommendations.select("user_name", "place", "artist", "votes")


def get_user_histories(users: DataFrame, plays: DataFrame) -> DataFrame:
    """Return user_id, heard_count and ascending ``artist_ids`` for each distinct ``user_name``."""
    users = with_ids(users)
    heard = filter_by_keys(heard_pairs(plays), users, "user_id").distinct()
    histories = heard.groupBy("user_id").agg(
        F.sort_array(F.collect_list("artist_id")).alias("ids")
    )
    artist_ids = F.coalesce("ids", F.array())
    return users.join(disable_broadcast(histories), "user_id", "left").select(
        "user_name",
        "user_id",
        F.size(artist_ids).cast("bigint").alias("heard_count"),
        artist_ids.alias("artist_ids"),
    )
