"""Compare every query expressible in SQL against DuckDB; the rest must handle empty input."""

import re

import duckdb
import pytest

from earshot.plans.catalog import QUERIES
from earshot.plans.expected import expected_sql
from earshot.sources.tables import SCHEMAS
from tests.support import NO_BROADCASTS, assert_rows

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if expected_sql(query)]
QUERIES_WITH_BROADCASTS = [
    "popular_fallback",
    "ratings_changed_by_delta",
]


def run_query(spark, data_dir, name):
    """Run the query, assert that its columns match its docstring, and return the result."""
    result_df = QUERIES[name](spark, data_dir)
    assert result_df.columns == re.findall(
        r"\w+", QUERIES[name].__doc__.rpartition("Returns")[2]
    )
    return result_df


def assert_matches_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(expected_sql(QUERIES[name]))
        result_df = run_query(spark, data_dir, name)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    assert_matches_sql(spark, request.getfixturevalue(tables), name)


@pytest.mark.parametrize("name", QUERIES_WITH_BROADCASTS)
def test_query_matches_reference_sql_with_broadcasts_disabled(
    spark, odd_dir, configure, name
):
    configure(NO_BROADCASTS)
    assert_matches_sql(spark, odd_dir, name)


def test_top_users_match_reference_sql_with_many_shuffle_partitions(
    spark, medium_dir, configure
):
    configure({"spark.sql.shuffle.partitions": "256"})
    assert_matches_sql(spark, medium_dir, "top_users_per_artist")
