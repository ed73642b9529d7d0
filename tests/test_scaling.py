"""Scalability tests for pushdown, broadcast limits, skew handling and recomputation."""

import pytest
from pyspark.sql import functions as F

from earshot.operators.joins import (
    BROADCAST_LIMIT_KEY,
    MAX_HOT_KEYS,
    lookup,
    filter_by_keys,
)
from earshot.operators.ordering import top_per_group
from earshot.operators.ratings import (
    merge_play_totals,
    cluster_by_user,
    add_ratings,
    sum_plays,
)
from earshot.plans import ratings, recommendations
from earshot.plans.catalog import QUERIES
from earshot.scratch import materialize
from tests.support import (
    NO_BROADCASTS,
    assert_rows,
    executed_plan,
    simulate_executor_loss,
    plays_table,
)

ROWS = 6 * MAX_HOT_KEYS
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return play records in eight partitions, with a third of the rows belonging to one user."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'guest', string(id div 3)) AS user_name",
        "string(id % 5) AS artist",
        "if(id % 3 = 2, 8, 2) AS plays",
    )


def max_task_row_share(df):
    """Return the largest output partition's row count as a fraction of ROWS."""
    partition_counts = df.groupBy(F.spark_partition_id()).count().collect()
    return max(count for _, count in partition_counts) / ROWS


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["few users", "many users"]
)
def test_add_ratings_distributes_hot_key_across_tasks(skewed, configure, settings):
    configure(settings | NO_PARTITION_COALESCING)
    ratings_df = add_ratings(skewed)
    assert max_task_row_share(ratings_df) < 0.15
    assert_rows(
        ratings_df.groupBy("rating").count(), [(10.0, 2 * ROWS // 3), (2.5, ROWS // 3)]
    )


def test_lookup_against_aggregate_allows_aqe_skew_join(skewed, configure):
    configure(NO_BROADCASTS | NO_PARTITION_COALESCING)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    plays_df = skewed.withColumn("payload", F.rand(0))
    joined_df = lookup(plays_df, skewed.groupBy("user_name").count(), "user_name")
    assert max_task_row_share(joined_df.filter("payload < count")) < 0.15


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = executed_plan(top_per_group(skewed, "user_name", ["artist"], 2))
    assert "Partial" in plan[plan.index("Exchange") :].split("WindowGroupLimit")[1]


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100", True), ("20", False)])
def test_broadcasts_only_tables_within_limit(
    spark, skewed, configure, limit, is_broadcast
):
    configure(NO_BROADCASTS | {BROADCAST_LIMIT_KEY: limit})
    filtered_df = filter_by_keys(
        skewed, plays_table(spark, [("7", "", 1), ("8", "", 1)]), "user_name"
    )
    assert ("BroadcastExchange" in executed_plan(filtered_df)) == is_broadcast
    assert filtered_df.count() == 4


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["small delta", "large delta"]
)
def test_incremental_play_totals_match_full_recomputation(spark, configure, settings):
    configure(settings)
    totals_df = materialize(
        plays_table(spark, [("u", "a", 2**31 - 1), ("u", "b", -1), ("", "", 0)])
    )
    delta_df = plays_table(spark, [("u", "a", 1), ("u", "a", 1), ("new", "a", 1)])
    merged_df = merge_play_totals(totals_df, delta_df)
    assert_rows(merged_df, sum_plays(totals_df, delta_df).collect())
    assert ("LeftAnti, BuildRight" in executed_plan(merged_df)) == (not settings)


def test_cluster_by_user_colocates_rows_but_splits_hot_key(skewed, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "140k"})
    clustered_df = materialize(cluster_by_user(skewed.withColumn("payload", F.rand(0))))
    file_counts = clustered_df.groupBy("user_name").agg(
        F.count_distinct("_metadata.file_name").alias("files")
    )
    file_counts = dict(file_counts.collect())
    assert file_counts["guest"] > 1
    assert sum(count == 1 for count in file_counts.values()) > 0.8 * len(file_counts)


def test_recommend_unheard_avoids_user_artist_cross_join(spark, small_dir, configure):
    configure(NO_BROADCASTS)
    plan = executed_plan(recommendations.recommend_unheard(spark, small_dir))
    for operator in (
        "CartesianProduct",
        "Broadcast",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert operator not in plan


@pytest.mark.parametrize(
    "name",
    ["listening_components"],
)
def test_result_survives_executor_loss(spark, odd_dir, name):
    result_df = QUERIES[name](spark, odd_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_rows(result_df, expected)
