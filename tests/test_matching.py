"""Exact and approximate top-k search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.kernels.arrays import from_matrix
from earshot.kernels.matching import match_queries, build_candidate_blocks
from earshot.operators.approximate import (
    approximate_neighbours,
    approximate_top_matches,
)
from earshot.operators.matching import (
    SearchLimits,
    merge_top_k,
    normalize_features,
    scan_in_two_waves,
    top_matches,
    top_matches_of_few,
)
from earshot.operators.neighbours import find_exact_neighbours, plan_cell_probes
from earshot.operators.similarity import explain_cells
from earshot.plans import recommendations
from earshot.plans.recommendations import ARTIST_RECALL, NEIGHBOUR_RECALL
from earshot.scratch import materialize
from earshot.sources.tables import Tables, create_small_df
from tests import brute_force
from tests.support import assert_rows, collect_rows, vector_table

TINY_LIMITS = SearchLimits(broadcast=12, tile=7)
MULTI_PASS_LIMITS = SearchLimits(partial_matches=0)


def random_vectors(seed, count, rank=4, copies=0.3):
    """Generate vectors keyed by ID, with widely varying norms, many duplicates and some zeros."""
    rng = np.random.default_rng(seed)
    vectors = (rng.normal(size=(count, rank)) * rng.lognormal(size=(count, 1))).astype(
        np.float32
    )
    vectors[rng.random(count) < copies] = vectors[:1] * 3
    vectors[rng.random(count) < 0.05] = 0
    return dict(
        zip((rng.permutation(count) - count // 2).tolist(), vectors.astype(float))
    )


def expected_matches(queries, candidates, k, exclusions=()):
    rows = []
    for key, query in queries.items():
        excluded_ids = {
            candidate_id for query_id, candidate_id in exclusions if query_id == key
        }
        matches = brute_force.top_k_matches(query, candidates, k, excluded_ids)
        rows += [(key, rank, *match) for rank, match in enumerate(matches, start=1)]
    return rows


def validate_and_compute_recall(result_df, queries, candidates, others_only=False):
    """Assert that each query's matches are complete, sorted and correctly scored; return recall@10."""
    ids = np.array(list(candidates))
    matrix = np.array(list(candidates.values()))
    matches_by_query = {key: [] for key in queries}
    hits = []
    for key, *row in sorted(collect_rows(result_df)):
        matches_by_query[key].append(row)
    for key, rows in matches_by_query.items():
        top_scores = np.sort((matrix @ queries[key])[(ids != key) | (not others_only)])[
            -10:
        ]
        assert [rank for rank, _, _ in rows] == list(range(1, len(top_scores) + 1))
        assert len(
            {match_id for _, match_id, _ in rows} - {key if others_only else None}
        ) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        assert all(
            abs(score - queries[key] @ candidates[match_id]) < 1e-9
            for _, match_id, score in rows
        )
        hits += [score >= top_scores[0] - 1e-9 for _, _, score in rows]
    return np.mean(hits) if hits else 1.0


def normalize_vectors(vectors):
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if vector.any()
    }


@settings(max_examples=25, deadline=None, database=None)
@given(seed=st.integers(0, 10**6), count=st.integers(0, 1500), k=st.integers(1, 12))
def test_pruned_search_within_task_matches_brute_force(seed, count, k):
    queries = random_vectors(seed, 12)
    candidates = random_vectors(seed + 1, count)
    exclusions = [row[::2] for row in expected_matches(queries, candidates, 2 * k)[::3]]
    excluded_ids = pa.array(
        [[c for q, c in exclusions if q == key] for key in queries],
        pa.list_(pa.int64()),
    )

    def to_arrow_table(id_col, vectors):
        features = from_matrix(np.array(list(vectors.values())).reshape(-1, 4))
        return pa.table(
            {id_col: pa.array(vectors.keys(), pa.int64()), "features": features}
        )

    query_table = to_arrow_table("query_id", queries).append_column(
        "barred", excluded_ids
    )
    actual = match_queries(
        query_table,
        build_candidate_blocks(to_arrow_table("candidate_id", candidates)),
        k,
    )
    expected = expected_matches(queries, candidates, k, exclusions)
    assert [tuple(row.values())[:3] for row in actual.to_pylist()] == [
        row[:3] for row in expected
    ]


@pytest.mark.parametrize("search", [top_matches, top_matches_of_few])
@pytest.mark.parametrize(
    "limits",
    [SearchLimits(), TINY_LIMITS, MULTI_PASS_LIMITS],
    ids=["broadcast", "tiles", "waves"],
)
def test_search_is_exact_above_and_below_broadcast_limit(spark, search, limits):
    queries = random_vectors(1, 40)
    candidates = random_vectors(2, 90)
    exclusions = [row[::2] for row in expected_matches(queries, candidates, 8)[::2]] * 2
    exclusions += [(0, key) for key in list(candidates)[3:]] + [
        (1, key) for key in candidates
    ]
    exclusions += [(999, 0), (2, 999)]
    result_df = search(
        vector_table(spark, "query_id", queries),
        vector_table(spark, "candidate_id", candidates),
        5,
        create_small_df(spark, exclusions, "query_id bigint, candidate_id bigint"),
        limits,
    )
    assert_rows(result_df, expected_matches(queries, candidates, 5, exclusions))


def test_two_pass_scan_prunes_partial_matches(spark):
    queries = random_vectors(6, 30)
    candidates = random_vectors(7, 3_000)
    num_tasks = 64
    query_table = vector_table(spark, "query_id", queries).toArrow()
    candidates_df = vector_table(spark, "candidate_id", candidates).repartition(
        num_tasks, "candidate_id"
    )
    partial_df = materialize(
        scan_in_two_waves(candidates_df, query_table, 5, num_tasks)
    )
    assert_rows(merge_top_k(partial_df, 5), expected_matches(queries, candidates, 5))
    assert (
        max(count for _, count in partial_df.groupBy("query_id").count().collect())
        < 5 * num_tasks / 3
    )


@pytest.mark.parametrize("count", [0, 3])
def test_two_pass_scan_handles_fewer_than_k_first_pass_matches(spark, count):
    queries = random_vectors(8, 4)
    candidates = random_vectors(9, count)
    queries_df = vector_table(spark, "query_id", queries)
    candidates_df = vector_table(spark, "candidate_id", candidates)
    result_df = top_matches_of_few(
        queries_df, candidates_df, 5, limits=MULTI_PASS_LIMITS
    )
    assert_rows(result_df, expected_matches(queries, candidates, 5))


def test_neighbour_search_above_broadcast_limit_is_exact_and_prunes_most_pairs(spark):
    rng = np.random.default_rng(5)
    clustered = rng.normal(size=(12, 10))[rng.integers(12, size=1_500)]
    clustered += rng.normal(scale=0.1, size=clustered.shape)
    clustered[:200], clustered[200] = clustered[0], 0
    vectors = dict(enumerate(clustered.astype(np.float32).astype(float)))
    vectors_df = vector_table(spark, "query_id", vectors)
    limits = SearchLimits(broadcast=100, tile=80)
    neighbours_df = find_exact_neighbours(vectors_df, 10, limits)
    assert (
        validate_and_compute_recall(
            neighbours_df,
            normalize_vectors(vectors),
            normalize_vectors(vectors),
            others_only=True,
        )
        == 1
    )
    assert_rows(neighbours_df, find_exact_neighbours(vectors_df, 10).collect())
    cell_dfs = plan_cell_probes(normalize_features(vectors_df), 11, limits)
    probe_counts, cell_sizes = (
        dict(df.groupBy("cell").count().collect()) for df in cell_dfs
    )
    assert (
        sum(count * cell_sizes.get(cell, 0) for cell, count in probe_counts.items())
        < 0.2 * 1_500**2
    )


def test_explanations_are_independent_of_tile_size(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    inputs = (tables.read("recommendation_cells"), tables.base(), tables.model())
    assert_rows(explain_cells(*inputs, tile_size=3), explain_cells(*inputs).collect())


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_approximate_queries_meet_recall_targets(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users = brute_force.vectors(data_dir, "user")
    artists = brute_force.vectors(data_dir, "artist")
    top_artists_df = recommendations.approx_top_artists_per_user(spark, data_dir)
    assert validate_and_compute_recall(top_artists_df, users, artists) >= 0.9
    neighbours_df = recommendations.approx_similar_users(spark, data_dir)
    assert (
        validate_and_compute_recall(
            neighbours_df,
            normalize_vectors(users),
            normalize_vectors(users),
            others_only=True,
        )
        >= 0.8
    )


@pytest.mark.parametrize("count", [1, 6, 3000])
def test_approximate_search_handles_unclustered_data_with_duplicates(spark, count):
    queries = random_vectors(3, count, 10)
    candidates = random_vectors(4, count, 10, copies=0)
    queries_df = vector_table(spark, "query_id", queries)
    limits = SearchLimits(tile=300)
    candidates_df = vector_table(spark, "candidate_id", candidates)
    matches_df = approximate_top_matches(
        queries_df, candidates_df, 10, ARTIST_RECALL, limits
    )
    assert validate_and_compute_recall(matches_df, queries, candidates) >= 0.9
    neighbours_df = approximate_neighbours(queries_df, 10, NEIGHBOUR_RECALL, limits)
    assert (
        validate_and_compute_recall(
            neighbours_df,
            normalize_vectors(queries),
            normalize_vectors(queries),
            others_only=True,
        )
        >= 0.8
    )
