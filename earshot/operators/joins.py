"""Skew-tolerant joins, for when one user or artist accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.scratch import materialize_with_totals

JoinKeys = str | Sequence[str]

# Session config key and default for the maximum size of a broadcast table, in bytes.
BROADCAST_LIMIT_KEY = "spark.earshot.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Fixed size of a field in a broadcast table, excluding string or array contents.
FIELD_BYTES = 16
# The limit is divided by this for tables that are rebuilt for every iteration or model.
REPEATED_BROADCAST_DIVISOR = 16

# A key is hot if it has more than 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys.
MAX_HOT_KEYS = 10_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that the library broadcasts."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_repeated_broadcast_limit(spark: SparkSession) -> int:
    """Return a reduced broadcast limit for repeatedly rebuilt tables, as each one is collected."""
    return get_broadcast_limit(spark) // REPEATED_BROADCAST_DIVISOR


def broadcast_if_within_limit(df: DataFrame, size: int) -> DataFrame:
    """Broadcast ``df`` if ``size``, an upper bound in bytes, is within the broadcast limit."""
    return F.broadcast(df) if size <= get_broadcast_limit(df.sparkSession) else df


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a table of numbers and strings, and check whether it fits the broadcast limit."""
    materialized, totals = materialize_with_totals(df, size=_estimate_size_bytes(df))
    return materialized, totals["size"] <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a table of numbers and strings, and broadcast it if it fits the limit."""
    materialized, is_small = materialize_and_check_size(df)
    return F.broadcast(materialized) if is_small else materialized


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the plays but looks small compressed."""
    return df.hint("merge")


def join_aggregates(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join ``summary``, a per-key aggregate of ``df``, back onto every row of ``df``.

    ``summary`` must have a ``row_count`` column, and is eagerly materialized and measured. A small
    summary is broadcast to avoid shuffling ``df``. A medium-sized one with a single join key is
    broadcast with the key replaced by its hash, after a collision check. Otherwise only hot keys
    are broadcast, and the remaining rows are shuffled.
    """
    summary, totals = materialize_with_totals(
        summary,
        size=_estimate_size_bytes(summary),
        compact_size=_estimate_size_bytes(summary.drop(*keys))
        + FIELD_BYTES * F.count("*"),
        count=F.sum("row_count"),
        largest=F.max("row_count"),
    )
    if totals["size"] <= get_repeated_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(summary), keys, "left")
    if len(keys) == 1 and totals["compact_size"] <= get_broadcast_limit(
        df.sparkSession
    ):
        compact = (
            summary.dropna(subset=keys).withColumn("_hash", key_hash(keys)).drop(*keys)
        )
        if compact.groupBy("_hash").count().filter(F.col("count") > 1).isEmpty():
            joined = df.join(
                F.broadcast(compact), key_hash(keys) == F.col("_hash"), "left"
            )
            return joined.select(*keys, *joined.drop(*keys, "_hash").columns)
    # With one row per key the summary partitions evenly, and a shuffle hash join avoids sorting df.
    hinted_summary = summary.hint("shuffle_hash")
    hot_threshold = totals["count"] // MAX_HOT_KEYS
    if totals["largest"] <= hot_threshold:
        return df.join(hinted_summary, keys, "left")
    hot_summary = F.broadcast(summary.filter(F.col("row_count") > hot_threshold))
    non_hot_rows = df.join(hot_summary, keys, "left_anti").join(
        hinted_summary, keys, "left"
    )
    return df.join(hot_summary, keys).unionByName(non_hot_rows)


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash to replace ``keys`` in a broadcast, or null if any key is null."""
    return F.when(
        F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys)), F.xxhash64(*keys)
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a skewed partition evenly, even among identical rows, but only
    if both sides come directly from the join's own shuffle and no later step relies on that
    partitioning. A plain join to a per-key aggregate meets neither condition. A null-safe join
    partitions on derived keys that no upstream or downstream aggregate shares, so it meets both.
    """
    aliases = {key: f"_{key}" for key in ([keys] if isinstance(keys, str) else keys)}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``; a small key set avoids shuffling ``df``."""
    return lookup(
        df, broadcast_if_small(keys_df.select(key).distinct()), key, "left_semi"
    )


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, keys: JoinKeys, name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging matches in ``lookup_df``, which needs unique keys."""
    flags = lookup_df.select(keys).withColumn(name, F.lit(True))
    return lookup(df, flags, keys, "left").withColumn(name, F.isnotnull(name))


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size, in bytes, of a table of numbers and strings."""
    string_sizes = (
        F.octet_length(name) for name, sql_type in df.dtypes if sql_type == "string"
    )
    return F.sum(
        sum(map(F.zeroifnull, string_sizes), F.lit(FIELD_BYTES * len(df.columns)))
    )
