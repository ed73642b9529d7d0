"""Predictions, recommendations and nearest neighbours from the saved model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.ids import ID_COLUMNS, NAME_COLUMNS, with_ids
from earshot.operators.approximate import (
    approximate_neighbours,
    approximate_top_matches,
)
from earshot.operators.co_listening import find_co_listened_artists
from earshot.operators.fold_in import fold_in
from earshot.operators.joins import lookup
from earshot.operators.matching import as_candidates, as_queries
from earshot.operators.prediction import predict
from earshot.operators.ratings import union_plays, rating_triples, sum_plays
from earshot.operators.recommend import (
    TOP_K,
    drop_heard,
    heard_pairs,
    select_unknown_user_rows,
    recommend,
    recommend_full_lists,
    recommend_neighbours,
    recommend_popular,
    top_artists,
    top_users,
)
from earshot.operators.similarity import explain_cells, nearest_artists
from earshot.scratch import materialize
from earshot.sources.tables import Tables

# Target recall for the approximate searches. The documented recall is 90% and 80%; the safety
# margin is several times the sampling error of the tuning sample.
ARTIST_RECALL = 0.97
NEIGHBOUR_RECALL = 0.9


def top_artists_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten highest-scoring artists, including those already heard.

    The search is exact, and ties are broken by ascending artist id.

    Returns (user_id, place, artist_id, score).
    """
    return top_artists(Tables(spark, data_dir).model())


def recommend_unheard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute what each user would be served: their top ten minus heard artists, with names.

    Heard artists aren't replaced, so a list may be short. A user gets no recommendations if their
    list would contain an artist id with no name in the base table.

    Returns (user_name, place, artist_id, artist, score).
    """
    tables = Tables(spark, data_dir)
    return recommend(tables.model(), tables.base())


def recommend_ten_unheard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a full list of ten unheard artists to each user, regardless of history size.

    The serving rule filters after taking the top ten, which leaves heavy listeners with few
    results. This query excludes heard and unnamed artists before ranking.

    Returns (user_id, place, artist_id, artist, score).
    """
    tables = Tables(spark, data_dir)
    return recommend_full_lists(tables.model(), tables.base())


def popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten popular artists to each requesting user who is missing from the model.

    Serving rejects these cold-start users. This fallback offers the artists with the most
    listeners, excluding those the user has heard.

    Returns (user_name, place, artist, listeners).
    """
    tables = Tables(spark, data_dir)
    requesters = tables.requests().select("user_name").distinct()
    return recommend_popular(
        select_unknown_user_rows(tables.model(), requesters), tables.base()
    )


def recommend_by_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend co-listened artists to users who are in the base table but not in the model.

    Each heard artist votes for the artists that share the most listeners with it, so this works
    even if none of the user's artists are in the model.

    Returns (user_name, place, artist, votes).
    """
    tables = Tables(spark, data_dir)
    plays = materialize(
        select_unknown_user_rows(tables.model(), tables.base().select(NAME_COLUMNS))
    )
    return recommend_neighbours(
        plays, find_co_listened_artists(tables.base(), TOP_K, only=plays)
    )


def top_users_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each artist, find the ten highest-scoring users who haven't heard it.

    Useful for promoting an artist. Ties are broken by ascending user id.

    Returns (artist_id, place, user_id, score).
    """
    tables = Tables(spark, data_dir)
    return top_users(tables.model(), without=heard_pairs(tables.base()))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored recommendation, find the most similar artist in the user's history.

    Provides "because you listened to" explanations, based on the cosine similarity of the artist
    vectors. Recommendations with nothing to compare against are kept, with nulls.

    Returns (user_name, artist, because_of, similarity).
    """
    tables = Tables(spark, data_dir)
    return explain_cells(
        tables.read("recommendation_cells"), tables.base(), tables.model()
    )


def fold_in_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in vectors for users and artists missing from the model, one row per dimension.

    Each vector is fitted with one least-squares step against the other side's saved vectors, using
    ratings from the base and delta combined. The saved vectors stay fixed.

    Returns (side, id, dimension, weight, rating_count).
    """
    tables = Tables(spark, data_dir)
    plays = materialize(sum_plays(tables.base(), tables.delta()))
    vectors = fold_in(tables.model(), rating_triples(plays))
    exploded = vectors.select("*", F.posexplode("features").alias("position", "weight"))
    return exploded.selectExpr(
        "side", "id", "position + 1 AS dimension", "weight", "rating_count"
    )


def recommend_to_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend artists to users missing from the model, using vectors fitted to their plays.

    Covers cold-start users until the next retraining. As in serving, heard artists are dropped from
    the top ten and not replaced.

    Returns (user_id, place, artist_id, score).
    """
    tables = Tables(spark, data_dir)
    model = tables.model()
    all_plays = union_plays(tables.base(), tables.delta())
    new_user_plays = materialize(sum_plays(select_unknown_user_rows(model, all_plays)))
    user_vectors = fold_in(model, rating_triples(new_user_plays)).selectExpr(
        "id AS user_id", "features"
    )
    return drop_heard(
        top_artists(replace(model, users=user_vectors)), heard_pairs(new_user_plays)
    )


def approx_top_artists_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's approximate top ten artists, with 90% recall.

    Scores a candidate shortlist per cluster of similar users, for catalogues too large to score
    exhaustively. Only candidate selection is approximate; every returned score is exact.

    Returns (user_id, place, artist_id, score).
    """
    model = Tables(spark, data_dir).model()
    users = as_queries(model.users, "user_id")
    artists = as_candidates(model.artists, "artist_id")
    matches = approximate_top_matches(users, artists, TOP_K, ARTIST_RECALL)
    return matches.toDF("user_id", "place", "artist_id", "score")


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's ten approximate nearest neighbours by cosine similarity, with 80% recall.

    Users are compared only if their vectors point in a similar direction. Zero vectors have no
    direction and are excluded.

    Returns (user_id, place, neighbour_id, similarity).
    """
    users = as_queries(Tables(spark, data_dir).model().users, "user_id")
    matches = approximate_neighbours(users, TOP_K, NEIGHBOUR_RECALL)
    return matches.toDF("user_id", "place", "neighbour_id", "similarity")
