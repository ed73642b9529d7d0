"""Audience queries computed directly from play data, without a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import components
from earshot.operators.audience import build_artist_chart, estimate_listeners
from earshot.operators.co_listening import find_co_listened_artists
from earshot.operators.ratings import union_plays
from earshot.operators.recommend import TOP_K, get_user_histories
from earshot.sources import lines
from earshot.sources.tables import Tables


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by listener count, with total plays and mean rating.

    Ties are broken by plays and then by name.

    Returns (artist, listeners, total_plays, mean_rating, place).
    """
    return build_artist_chart(Tables(spark, data_dir).base())


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and estimate listeners per artist across the base, delta and request log.

    Gives current figures without waiting for a merge. Play counts are exact; listener counts are
    typically within 2%, and users are deduplicated across the three inputs.

    Returns (artist, plays, listeners).
    """
    tables = Tables(spark, data_dir)
    request_plays = lines.to_play_rows(tables.requests())
    return estimate_listeners(union_plays(tables.base(), tables.delta(), request_plays))


def requester_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artist ids that each requesting user has already heard.

    These are the artists that serving would exclude, so histories are keyed by user id and read
    from the base table only. Users missing from the base have an empty history.

    Returns (user_name, user_id, heard_count, artist_ids).
    """
    tables = Tables(spark, data_dir)
    return get_user_histories(
        tables.requests().select("user_name").distinct(), tables.base()
    )


def co_listened_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, find the ten artists that share the most listeners with it.

    Includes artists missing from the model. Counts are exact and cover every account. ``overlap``
    normalizes the count by the combined audience, which distinguishes closely related artists from
    ones that are merely popular.

    Returns (artist, place, other_artist, shared_listeners, overlap).
    """
    return find_co_listened_artists(Tables(spark, data_dir).base(), TOP_K)


def listening_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's connected component in the user-artist graph.

    Two users are connected if a path of shared artists links them. Each component is labelled with
    its smallest user name. Model scores across different components are meaningless.

    Returns (user_name, component, component_users, component_artists).
    """
    return components.listening_components(Tables(spark, data_dir).base())
