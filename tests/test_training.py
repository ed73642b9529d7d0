"""Test training jobs: deterministic results exactly, others by fit and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest
from earshot.jobs.recommend import recommend_from_export
from earshot.model import FactorModel, Settings
from earshot.operators.alternating import RatingPairs
from earshot.operators.fold_in import fold_in
from earshot.operators.prediction import predict, predict_with_models
from earshot.plans import recommendations, training
from earshot.sources.tables import create_small_df
from tests import brute_force
from tests.brute_force import (
    transpose_ratings,
    solve_ridge,
    squared_errors,
    rating_triples,
    variance,
)
from tests.support import (
    assert_rows,
    executed_plan,
    simulate_executor_loss,
    vector_table,
    write_text,
)

TRIPLES_SCHEMA = "user_id bigint, artist_id bigint, rating double"
FAST_SETTINGS = Settings(rank=2, iterations=2)


def saved_vectors(data_dir):
    return brute_force.vectors(data_dir, "user"), brute_force.vectors(
        data_dir, "artist"
    )


def merged_plays(data_dir):
    return brute_force.sum_plays(
        brute_force.base(data_dir) + brute_force.delta(data_dir)
    )


def assert_vectors_fit(rows, ratings):
    counts = Counter(
        key for rating in ratings for key in zip(("user", "artist"), rating)
    )
    assert sorted(((row.side, row.id), row.rating_count) for row in rows) == sorted(
        counts.items()
    )
    users, artists = (
        {row.id: np.array(row.features) for row in rows if row.side == side}
        for side in ("user", "artist")
    )
    assert {len(row.features) for row in rows} == {10}
    assert np.mean(squared_errors(ratings, users, artists)) < variance(ratings) / 4


def test_als_splits_hot_key_across_tasks_and_matches_exact_solution(spark, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(1)
    artists = dict(
        enumerate(rng.normal(size=(400, 3)).astype(np.float32).astype(float))
    )
    ratings = [(-1, artist, rng.uniform(0, 10)) for artist in [*artists, 0, 0, 0]]
    ratings += [
        (u, int(a), rng.uniform(0, 10)) for u in range(100) for a in rng.choice(400, 4)
    ]
    users, _ = solve_ridge(ratings, artists)
    users = {
        user: vector.astype(np.float32).astype(float) for user, vector in users.items()
    }
    pairs = RatingPairs.of(create_small_df(spark, ratings, TRIPLES_SCHEMA))
    settings = Settings(rank=3)
    hot_key_counts_df = (
        pairs.by_key["user_id"]
        .filter("user_id = -1")
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(count for _, count in hot_key_counts_df.collect()) < 200
    model = next(pairs.iterate(settings, vector_table(spark, "user_id", users)))
    plan = executed_plan(pairs.refit("user_id", model.artists, settings))
    assert (
        plan.count("Exchange hash") == 1
        and "partial_sum" in plan.split("Exchange hash")[1]
    )
    expected, counts = solve_ridge(
        ratings, solve_ridge(transpose_ratings(ratings), users)[0]
    )
    actual = {row.user_id: row for row in model.users.collect()}
    assert {user: row.rating_count for user, row in actual.items()} == counts
    assert all(np.allclose(actual[user].features, expected[user]) for user in expected)


def test_implicit_als_matches_dense_weighted_solution_after_executor_loss(spark):
    rng = np.random.default_rng(2)
    strengths = rng.uniform(1, 4, (30, 12)) * (rng.random((30, 12)) < 0.2)
    strengths[0], strengths[:, 0] = 1.0, 2.0
    interactions = [
        (*pair, strength) for pair, strength in np.ndenumerate(strengths) if strength
    ]
    users = rng.integers(-8, 8, (30, 3)) / 4

    def solve_factors(matrix, fixed_factors):
        for row in matrix:
            weighted = fixed_factors.T * (1 + 2.0 * row)
            gram = weighted @ fixed_factors + 0.1 * np.count_nonzero(row) * np.eye(3)
            yield np.linalg.solve(gram, weighted @ (row > 0))

    expected = list(
        solve_factors(strengths, np.array(list(solve_factors(strengths.T, users))))
    )
    initial_users_df = vector_table(spark, "user_id", dict(enumerate(users)))
    pairs = RatingPairs.of(
        create_small_df(spark, interactions, TRIPLES_SCHEMA), confidence=2.0
    )
    simulate_executor_loss(spark)
    model = next(pairs.iterate(Settings(rank=3, regularization=0.1), initial_users_df))
    actual = [row.features for row in sorted(model.users.collect())]
    assert np.allclose(actual, expected, atol=1e-6)


def test_fold_in_logs_increased_regularization(spark, caplog):
    ratings_df = create_small_df(spark, [(1, 7, 5.0)], TRIPLES_SCHEMA)
    for scale, should_log in ((1.0, False), (1e9, True)):
        artists_df = vector_table(spark, "artist_id", {7: [scale, scale]})
        fold_in(
            FactorModel(vector_table(spark, "user_id", {}), artists_df, 2), ratings_df
        )
        assert ("raised the penalty of 1 vectors" in caplog.text) == should_log


def test_predict_with_models_supports_mixed_ranks(spark):
    def make_model(user_vector, artist_vector):
        users_df = vector_table(spark, "user_id", {1: user_vector})
        return FactorModel(
            users_df,
            vector_table(spark, "artist_id", {7: artist_vector}),
            len(user_vector),
        )

    models = [
        make_model([1.0, 2.0], [3.0, 4.0]),
        make_model([5.0], [-1.0]),
        make_model([0.0, 2.0], [9.0, 1.0]),
    ]
    pairs_df = create_small_df(
        spark, [(1, 7), (2, 7)], "user_id bigint, artist_id bigint"
    )
    known_user_rows = [(1, 7, 1, 11.0), (1, 7, 2, -5.0), (1, 7, 3, 2.0)]
    assert_rows(
        predict_with_models(models, pairs_df),
        known_user_rows + [(2, 7, model_id, None) for model_id in (1, 2, 3)],
    )


def test_fold_in_matches_least_squares_for_new_users_and_artists(spark, data_dir):
    ratings, (users, artists) = rating_triples(merged_plays(data_dir)), saved_vectors(
        data_dir
    )
    sides = {
        "user": (ratings, users, artists),
        "artist": (transpose_ratings(ratings), artists, users),
    }
    expected = []
    for side, (side_ratings, existing_factors, fixed_factors) in sides.items():
        new_factors, counts = solve_ridge(
            [rating for rating in side_ratings if rating[0] not in existing_factors],
            fixed_factors,
        )
        for key, vector in new_factors.items():
            expected += [
                (side, key, *entry, counts[key]) for entry in enumerate(vector, start=1)
            ]
    assert_rows(
        recommendations.fold_in_newcomers(spark, data_dir), expected, tolerance=1e-8
    )


def test_new_user_recommendations_filter_played_artists_from_top_ten(spark, data_dir):
    plays, (users, artists) = merged_plays(data_dir), saved_vectors(data_dir)
    new_factors, _ = solve_ridge(
        [rating for rating in rating_triples(plays) if rating[0] not in users], artists
    )
    histories = brute_force.user_histories(plays)
    expected = []
    for user, vector in new_factors.items():
        matches = brute_force.top_k_matches(vector, artists)
        unheard = [(key, score) for key, score in matches if key not in histories[user]]
        expected += [
            (user, rank, *match) for rank, match in enumerate(unheard, start=1)
        ]
    assert_rows(
        recommendations.recommend_to_new_users(spark, data_dir),
        expected,
        tolerance=1e-8,
    )
