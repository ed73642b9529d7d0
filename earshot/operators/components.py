"""Connected components of the bipartite user-artist listening graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.ids import NAME_COLUMNS
from earshot.kernels.forest import find_roots
from earshot.operators.joins import join_aggregates, lookup
from earshot.scratch import materialize, materialize_with_count
from earshot.session import task_count

LINKS_PER_TASK = 500_000


def listening_components(
    plays: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (user_name, component, component_users, component_artists) for each user.

    A component is labelled by its lowest user name. Each user is first contracted into one anchor
    artist, which gets an edge to all their artists. This leaves a much smaller, artist-only graph.
    """
    anchors = materialize(
        plays.groupBy("user_name").agg(
            F.min("artist").alias("node"), F.count("*").alias("row_count")
        )
    )
    with_anchors = join_aggregates(plays.select(NAME_COLUMNS), anchors, ["user_name"])
    artist_roots = find_component_roots(
        with_anchors.select("node", "artist"), links_per_task
    )

    user_roots = lookup(anchors, artist_roots, "node", "left").select(
        "user_name", "root"
    )
    members = user_roots.unionByName(artist_roots, allowMissingColumns=True)
    components = members.groupBy("root").agg(
        F.min("user_name").alias("component"),
        F.count("user_name").alias("row_count"),
        F.count("node").alias("component_artists"),
    )
    user_components = join_aggregates(user_roots, components, ["root"]).drop("root")
    return user_components.withColumnRenamed("row_count", "component_users")


def find_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, root) for every node in an edge list; connected nodes share a root.

    Each iteration finds the components within each partition, then merges every node into the
    lowest-ranked root that any partition assigned it. Ranks are reseeded every iteration, so even a
    long chain shrinks by a constant factor and the number of iterations is logarithmic.
    """
    edges, num_edges = materialize_with_count(edges.toDF("one", "other").distinct())
    root_mappings = []
    while num_edges or not root_mappings:
        num_tasks = task_count(edges.sparkSession, num_edges, 5_000, links_per_task)
        root_mappings.append(
            materialize(_merge_nodes(edges, num_tasks, seed=len(root_mappings)))
        )
        edges, num_edges = materialize_with_count(
            _contract_edges(edges, root_mappings[-1])
        )
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        roots = materialize(_relabel(mapping, "root", roots))
    return roots


def _merge_nodes(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    return (
        edges.repartition(num_tasks, "one", "other")
        .withColumns({"one_rank": hash_node("one"), "other_rank": hash_node("other")})
        .mapInArrow(find_roots, "node string, root string")
        .groupBy("node")
        .agg(F.min_by("root", hash_node("root")).alias("root"))
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Map both endpoints to their roots, then drop self-loops and duplicate edges."""
    relabelled = _relabel(_relabel(edges, "one", roots), "other", roots)
    return (
        relabelled.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
        )
        .distinct()
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    labelled = lookup(df, roots.toDF(column, "_label"), column, "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
