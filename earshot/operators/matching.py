"""Exact top-k search by dot product, without materializing the cross join.

Queries are (query_id, features) rows, candidates are (candidate_id, features) rows, and ``barred``
holds the (query_id, candidate_id) pairs to exclude, duplicates allowed. Results are
(query_id, place, candidate_id, score); ties go to the lower candidate id.

If one side is verified to be small, it is broadcast and the other is scanned. Otherwise both are
partitioned into tiles of bounded size, and each query's candidates are pruned by norm.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.numbers import l2_normalize, is_nonzero, l2_norm
from earshot.kernels.matching import (
    BOUND_MARGIN,
    match_candidates,
    match_queries,
    match_tile,
    build_candidate_blocks,
    with_score_thresholds,
)
from earshot.operators.joins import lookup
from earshot.operators.ordering import top_per_group
from earshot.scratch import materialize
from earshot.session import task_count

MATCHES_SCHEMA = "query_id bigint, place int, candidate_id bigint, score double"

# Ratio of the largest to the smallest norm in a band. The float range allows about 2,000 bands.
BAND_RATIO = 1.1
ZERO_BAND = -(2**31)


@dataclass(frozen=True)
class SearchLimits:
    """Size thresholds that select the search strategy; they don't affect the result.

    They are the maximum number of vectors to broadcast, the target maximum for one side of a tile,
    and the maximum number of partial matches that all tasks together may return unpruned.
    """

    broadcast: int = 200_000
    tile: int = 50_000
    partial_matches: int = 5_000_000


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    barred: DataFrame | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the top ``k`` candidates per query. Fastest when candidates are the smaller side."""
    candidate_table = _collect_if_small(candidates, limits)
    if candidate_table is None:
        return _search_bands(queries, candidates, k, barred, limits)
    return _scan_queries(
        _with_exclusions(queries, candidates, barred), candidate_table, k
    )


def top_matches_of_few(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    barred: DataFrame | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the same result as ``top_matches``. Fastest when queries are the smaller side."""
    query_table = _collect_if_small(queries, limits)
    if query_table is None:
        return _search_bands(queries, candidates, k, barred, limits)
    scan_side = _with_exclusions(candidates, queries, barred)
    num_tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if len(query_table) * k * num_tasks <= limits.partial_matches:
        return merge_top_k(_scan_candidates(scan_side, query_table, k), k)
    return merge_top_k(
        scan_in_two_waves(materialize(scan_side), query_table, k, num_tasks), k
    )


def scan_in_two_waves(
    candidates: DataFrame, queries: pa.Table, k: int, num_tasks: int
) -> DataFrame:
    """Return partial matches containing each query's top ``k``; reduce them with ``merge_top_k``.

    The first pass scores 1 / sqrt(num_tasks) of the candidates. The second returns the rest only
    where they beat a query's ``k``-th match from the first. This yields about 2 k sqrt(num_tasks)
    rows per query, versus ``k`` from every task in a single pass. ``candidates`` is read twice, but
    no pair is scored twice.
    """
    num_partitions = math.isqrt(num_tasks)
    is_sampled = F.pmod(F.xxhash64("candidate_id"), F.lit(num_partitions)) == 0
    sample = candidates.filter(is_sampled).repartition(num_partitions, "candidate_id")
    sample_matches = materialize(merge_top_k(_scan_candidates(sample, queries, k), k))
    with_thresholds = with_score_thresholds(
        queries, sample_matches.filter(F.col("place") == k).toArrow()
    )
    return sample_matches.unionByName(
        _scan_candidates(candidates.filter(~is_sampled), with_thresholds, k)
    )


def search_cells(
    cell_queries: DataFrame,
    cell_candidates: DataFrame,
    k: int,
    barred: DataFrame | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Match queries to candidates in the same ``cell``; reduce the result with ``merge_top_k``.

    Both inputs are read more than once. An oversized cell is split into a grid of tiles, and each
    tile returns its own top ``k`` per query. The caller must bound the number of cells.
    """
    grid = materialize(
        _count_splits_per_cell(cell_queries, "slices", limits).join(
            _count_splits_per_cell(cell_candidates, "parts", limits), "cell"
        )
    )
    num_tiles = grid.agg(F.sum(F.col("slices") * F.col("parts"))).first()[0] or 0
    num_tasks = task_count(grid.sparkSession, num_tiles, fewest_rows=1, most_rows=32)
    cell_candidates = cell_candidates.join(grid, "cell").withColumn(
        "part", _hash_to_split("candidate_id", "parts")
    )
    cell_queries = cell_queries.join(grid, "cell").withColumn(
        "slice", _hash_to_split("query_id", "slices")
    )
    cell_queries = cell_queries.withColumn("part", _explode_splits("parts"))
    if barred is not None:
        join_keys = ["query_id", "cell", "part"]
        cell_exclusions = lookup(
            barred,
            cell_candidates.select("candidate_id", "cell", "part"),
            "candidate_id",
        )
        excluded_ids = cell_exclusions.groupBy(join_keys).agg(
            F.collect_set("candidate_id").alias("barred")
        )
        cell_queries = cell_queries.join(excluded_ids, join_keys, "left")
    tile_keys = ["cell", "part", "slice"]
    left, right = (
        side.drop("slices", "parts")
        .repartition(num_tasks, *tile_keys)
        .groupBy(tile_keys)
        for side in (
            cell_queries,
            cell_candidates.withColumn("slice", _explode_splits("slices")),
        )
    )
    return left.cogroup(right).applyInArrow(
        lambda queries, candidates: match_tile(queries, candidates, k), MATCHES_SCHEMA
    )


def merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Merge partial results into each query's top ``k``."""
    return top_per_group(matches, "query_id", [F.desc("score"), "candidate_id"], k)


def drop_self_matches(matches: DataFrame, k: int) -> DataFrame:
    """Drop self-matches from a top ``k + 1`` search of a table against itself, keeping ``k``."""
    return merge_top_k(matches.filter(F.col("query_id") != F.col("candidate_id")), k)


def normalize_features(vectors: DataFrame) -> DataFrame:
    """L2-normalize ``features`` so dot products are cosine similarities, dropping zero vectors."""
    return vectors.filter(is_nonzero("features")).withColumn(
        "features", l2_normalize("features")
    )


def as_queries(vectors: DataFrame, id_col: str) -> DataFrame:
    return vectors.select(F.col(id_col).alias("query_id"), "features")


def as_candidates(vectors: DataFrame, id_col: str) -> DataFrame:
    return vectors.select(F.col(id_col).alias("candidate_id"), "features")


def _collect_if_small(vectors: DataFrame, limits: SearchLimits) -> pa.Table | None:
    """Return all rows if within the broadcast limit, else None. Collects at most limit + 1 rows."""
    rows = vectors.limit(limits.broadcast + 1).toArrow()
    return rows if len(rows) <= limits.broadcast else None


def _scan_queries(queries: DataFrame, candidates: pa.Table, k: int) -> DataFrame:
    candidates_bc = queries.sparkSession.sparkContext.broadcast(candidates)

    def scan(batches):
        blocks = build_candidate_blocks(candidates_bc.value)
        return (match_queries(batch, blocks, k) for batch in batches)

    return queries.mapInArrow(scan, MATCHES_SCHEMA)


def _scan_candidates(candidates: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    queries_bc = candidates.sparkSession.sparkContext.broadcast(queries)
    return candidates.mapInArrow(
        lambda batches: match_candidates(batches, queries_bc.value, k), MATCHES_SCHEMA
    )


def _with_exclusions(
    scan_side: DataFrame, broadcast_side: DataFrame, barred: DataFrame | None
) -> DataFrame:
    """Add each scanned row's excluded broadcast-side ids. The broadcast limit bounds each list."""
    scan_key = scan_side.columns[0]
    broadcast_key = broadcast_side.columns[0]
    if barred is None:
        # Vectors are small but expensive to score, so their file splits would give too few tasks.
        return scan_side.repartition(scan_key)
    exclusions = barred.join(
        F.broadcast(broadcast_side.select(broadcast_key)), broadcast_key, "left_semi"
    )
    excluded_ids = exclusions.groupBy(scan_key).agg(
        F.collect_set(broadcast_key).alias("barred")
    )
    return scan_side.join(excluded_ids.hint("merge"), scan_key, "left")


def _search_bands(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    barred: DataFrame | None,
    limits: SearchLimits,
) -> DataFrame:
    """Run an exact search between two large sides, pruning by norm.

    A first scan of the largest-norm candidates gives a lower bound on each query's ``k``-th score.
    All candidates are then bucketed into bands of similar norm, and a query probes only the bands
    whose maximum norm times its own norm reaches that bound.
    """
    queries = materialize(queries.withColumn("length", l2_norm("features")))
    candidates_with_norm = candidates.withColumn("length", l2_norm("features"))
    band = F.coalesce(F.floor(F.log(BAND_RATIO, "length")), F.lit(ZERO_BAND))
    cell_candidates = materialize(candidates_with_norm.withColumn("cell", band))
    thresholds = _compute_score_thresholds(
        queries.drop("length"), cell_candidates, k, barred, limits
    )
    bands = cell_candidates.groupBy("cell").agg(
        (F.max("length") * BOUND_MARGIN).alias("length")
    )
    all_bands = bands.agg(F.collect_list(F.struct("cell", "length"))).scalar()
    eligible_bands = F.filter(
        "bands", lambda b: b["length"] * F.col("length") >= F.col("floor")
    )
    cell_queries = (
        queries.join(thresholds, "query_id", "left")
        .fillna(-math.inf, "floor")
        .withColumn("bands", all_bands)
        .select(
            "query_id",
            "features",
            "floor",
            F.explode(eligible_bands["cell"]).alias("cell"),
        )
    )
    return merge_top_k(
        search_cells(
            materialize(cell_queries), cell_candidates.drop("length"), k, barred, limits
        ),
        k,
    )


def _compute_score_thresholds(
    queries: DataFrame,
    candidates_with_norm: DataFrame,
    k: int,
    barred: DataFrame | None,
    limits: SearchLimits,
) -> DataFrame:
    """Return (query_id, floor): each query's ``k``-th score among the largest-norm candidates."""
    top_by_norm = (
        candidates_with_norm.orderBy(F.desc("length"), "candidate_id")
        .select("candidate_id", "features")
        .limit(min(limits.tile, limits.broadcast))
    )
    matches = _scan_queries(
        _with_exclusions(queries, top_by_norm, barred), top_by_norm.toArrow(), k
    )
    return matches.filter(F.col("place") == k).selectExpr("query_id", "score AS floor")


def _count_splits_per_cell(
    df: DataFrame, output_col: str, limits: SearchLimits
) -> DataFrame:
    return df.groupBy("cell").agg(F.ceil(F.count("*") / limits.tile).alias(output_col))


def _hash_to_split(key: str, num_splits_col: str) -> Column:
    return F.pmod(F.xxhash64(key), num_splits_col)


def _explode_splits(num_splits_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_splits_col) - 1))
