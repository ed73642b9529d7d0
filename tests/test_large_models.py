"""Test that large jobs never collect user vectors or names to the driver, even for a broadcast."""

import pytest
from pyspark.sql import functions as F
from earshot.jobs.recommend import recommend_from_export
from earshot.model import Settings
from earshot.operators import joins
from earshot.operators.ratings import merge_play_totals, add_ratings
from earshot.scratch import materialize
from tests.support import NO_BROADCASTS, assert_rows, track_result_bytes

USERS, ARTISTS = 20_000, 51
ONE_ITERATION = Settings(iterations=1)
SIZES = {"user": USERS, "artist": ARTISTS}


@pytest.fixture(scope="module")
def base_path(spark, tmp_path_factory):
    """Write synthetic plays with two artists per user, rated 5 and 10, and return the path."""
    path = str(tmp_path_factory.mktemp("many") / "base")
    spark.range(2 * USERS, numPartitions=4).selectExpr(
        "sha1(string(id div 2)) AS user_name",
        f"string(pmod(hash(id div 2) + id % 2 * (1 + id % 7), {ARTISTS})) AS artist",
        "1 + id % 2 AS plays",
    ).write.parquet(path)
    return path


@pytest.fixture
def plays(spark, base_path):
    return spark.read.parquet(base_path)


@pytest.fixture(autouse=True)
def little_is_collected(spark, configure):
    """Assert stage results stay small, even though all vectors or names fit the broadcast limit."""
    configure(NO_BROADCASTS | {joins.BROADCAST_LIMIT_KEY: str(200 * USERS)})
    with track_result_bytes(spark) as result_bytes:
        yield
    assert max(result_bytes) < 20 * USERS


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_add_ratings(plays, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(joins, "key_hash", lambda keys: F.xxhash64(*keys) % USERS)
    null_user_df = plays.limit(1).withColumn("user_name", F.lit(None))
    rating_counts_df = (
        add_ratings(materialize(plays.union(null_user_df))).groupBy("rating").count()
    )
    assert_rows(rating_counts_df.fillna(-1), [(5.0, USERS), (10.0, USERS), (-1.0, 1)])


def test_merge_play_totals_with_delta_for_every_user(plays):
    totals_df = merge_play_totals(plays, plays.filter("plays = 1"))
    assert_rows(totals_df.groupBy("plays").count(), [(2, 2 * USERS)])


def test_recommend_from_export(spark, plays, tmp_path):
    paths = [
        str(tmp_path / name) for name in ("export", "model", "store", "quarantine")
    ]
    plays.select(
        F.concat_ws("\t", "user_name", F.lit(""), "artist", "plays")
    ).write.text(paths[0])
    users_df = recommend_from_export(spark, *paths, ONE_ITERATION)
    assert_rows(
        users_df.groupBy("rating_count", F.size("top_ids")).count(), [(2, 10, USERS)]
    )
