"""Cosine similarity between a model's artist vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.ids import NAME_COLUMNS, name_id
from earshot.functions.numbers import is_nonzero
from earshot.kernels.explanations import explain_tiles
from earshot.model import FactorModel
from earshot.operators.joins import lookup, filter_by_keys
from earshot.operators.matching import as_queries
from earshot.operators.neighbours import find_exact_neighbours
from earshot.operators.ordering import top_per_group

EXPLANATIONS_SCHEMA = (
    "user_name string, artist string, because_of string, similarity double"
)
ARTISTS_PER_TILE = 1_000


def nearest_artists(model: FactorModel, k: int) -> DataFrame:
    """Find each artist's ``k`` nearest neighbours, excluding zero vectors on both sides.

    Returns (artist_id, place, similar_id, similarity).
    """
    matches = find_exact_neighbours(as_queries(model.artists, "artist_id"), k)
    return matches.toDF("artist_id", "place", "similar_id", "similarity")


def explain_cells(
    recommendations: DataFrame,
    plays: DataFrame,
    model: FactorModel,
    tile_size: int = ARTISTS_PER_TILE,
) -> DataFrame:
    """For each (user_name, artist) row, find the most similar other artist in the user's history.

    Adds ``because_of`` and ``similarity``, both null if no comparison is possible. A user's
    recommendations and history are sorted together and compared within the partition, which avoids
    generating a row per comparison.
    """
    recommendations = recommendations.select(NAME_COLUMNS)
    history = (
        filter_by_keys(plays, recommendations, "user_name")
        .select(NAME_COLUMNS)
        .distinct()
    )
    combined = recommendations.selectExpr("*", "false AS heard").union(
        history.selectExpr("*", "true")
    )
    vectors = model.artists.filter(is_nonzero("features"))
    comparable = lookup(
        combined.withColumn("artist_id", name_id("artist")),
        vectors,
        "artist_id",
        "left_semi",
    )
    tile_matches = (
        lookup(_assign_tiles(comparable, tile_size), vectors, "artist_id")
        .repartition("user_name", "tile")
        .sortWithinPartitions("user_name", "tile", "heard", "artist")
        .mapInArrow(explain_tiles, EXPLANATIONS_SCHEMA)
    )
    candidates = tile_matches.unionByName(recommendations, allowMissingColumns=True)
    return top_per_group(
        candidates, NAME_COLUMNS, [F.desc("similarity"), "because_of"], 1
    ).drop("place")


def _assign_tiles(df: DataFrame, tile_size: int) -> DataFrame:
    """Add ``tile``, splitting skewed users into a grid of tiles that can run in parallel.

    Most users fit in one tile. Each recommendation is replicated across its grid row, and each
    heard artist across its grid column.
    """
    is_heard = F.col("heard")
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    grid_sizes = df.groupBy("user_name").agg(
        (F.floor(F.count_if(~is_heard) / tile_size) + 1).alias("rows"),
        (F.floor(F.count_if(is_heard) / tile_size) + 1).alias("columns"),
    )
    joined = lookup(df, grid_sizes.filter(num_rows * num_cols > 1), "user_name", "left")
    bucket = F.pmod(
        F.xxhash64("artist"), F.when(is_heard, num_cols).otherwise(num_rows)
    )
    replica_index = F.explode(
        F.sequence(F.lit(0), F.when(is_heard, num_rows).otherwise(num_cols) - 1)
    )
    tile = F.when(is_heard, F.col("along") * num_cols + bucket).otherwise(
        bucket * num_cols + F.col("along")
    )
    replicated = joined.fillna(1, ["rows", "columns"]).withColumn(
        "along", replica_index
    )
    return replicated.select(*df.columns, tile.alias("tile"))
