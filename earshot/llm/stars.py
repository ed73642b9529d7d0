"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step aggregates a
minimum per node and joins it back to the edges, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import lookup
from earshot.scratch import materialize_with_count, materialize_with_totals


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for non-root nodes. A component's id is its root: its min node.

    ``input_edges`` has two id columns. Edges are materialized after each pair of steps to keep the
    query plan short and avoid recomputing earlier iterations if an executor is lost.
    """
    id_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*id_columns).alias("high"), F.least(*id_columns).alias("low")
    )
    edges, num_changed = materialize_with_count(edges.filter("high > low"))
    while num_changed:
        edges, totals = materialize_with_totals(
            _small_star(_large_star(edges)), moved=F.count_if("moved")
        )
        num_changed = totals["moved"]
    return edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_min_neighbour = F.col("low") == F.col("least")
    updated_edges = lookup(edges, min_neighbours, "high").select(
        F.when(is_min_neighbour, F.col("high")).otherwise(F.col("low")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
