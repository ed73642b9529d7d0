"""Streaming monitors for the request feed: traffic, first requests, top artists and heavy hitters.

By default there is no watermark, so late requests are always counted. The two stateful jobs accept
a ``lateness`` watermark delay, such as ``"2 days"``, after which state and late data are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.clock import epoch_second, utc_date, utc_hour
from earshot.functions.ids import with_ids
from earshot.operators.joins import with_match_flag
from earshot.operators.ordering import add_running_total, top_per_group
from earshot.operators.recommend import TOP_K
from earshot.sources import lines
from earshot.sources.keyed import KeyedTable, AppendOnlyTable
from earshot.sources.versions import Batch
from earshot.streaming.job import StreamJob


class BatchCounts(StreamJob):
    """Count requests, distinct users and malformed lines per second of arrival time.

    Counts per second and user are additive, so they are stored in a table, not in streaming state.
    """

    SCHEMA = "batch_second bigint, user_name string, requests bigint, malformed bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, self.SCHEMA, self._add_up)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return lines.parse_requests(stream_df).select(
            epoch_second("received_at").alias("batch_second"),
            "user_name",
            F.lit(1).alias("requests"),
            F.isnotnull("reason").cast("int").alias("malformed"),
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        self.table.append(self._add_up(batch_df), batch)

    def result(self) -> DataFrame:
        """Return (batch_second, requests, users, malformed, requests_so_far)."""
        counts_per_second = (
            self.table.read()
            .groupBy("batch_second")
            .agg(
                F.sum("requests").alias("requests"),
                F.count("*").alias("users"),
                F.sum("malformed").alias("malformed"),
            )
        )
        return add_running_total(
            counts_per_second, ["batch_second"], "requests", "requests_so_far"
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("batch_second", "user_name").agg(
            F.sum("requests").alias("requests"), F.sum("malformed").alias("malformed")
        )


class DailyAdmissions(StreamJob):
    """Admit only each user's first request per UTC day, since the model is updated daily."""

    output_mode = "update"
    SCHEMA = (
        "request_date date, user_name string, first_request_no bigint, skipped bigint"
    )

    def __init__(self, spark: SparkSession, path: str, lateness: str | None = None):
        self.table = KeyedTable(spark, path, self.SCHEMA, self._latest)
        self.lateness = lateness

    def plan(self, stream_df: DataFrame) -> DataFrame:
        requests = _with_event_time(lines.parse_requests(stream_df), self.lateness)
        first_request_no = F.min(F.struct("received_at", "request_no"))["request_no"]
        daily_requests = requests.groupBy(
            F.window("event_time", "1 day"), "user_name"
        ).agg(
            first_request_no.alias("first_request_no"),
            (F.count("*") - 1).alias("skipped"),
        )
        request_date = utc_date(_window_start()).alias("request_date")
        return daily_requests.select(
            request_date, "user_name", "first_request_no", "skipped"
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        _store_updates(self.table, batch_df, batch)

    def result(self) -> DataFrame:
        """Return (request_date, user_name, first_request_no, skipped)."""
        return self.table.read()

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.groupBy("request_date", "user_name").agg(
            F.max_by("first_request_no", "skipped").alias("first_request_no"),
            F.max("skipped").alias("skipped"),
        )


class HourlyPlays(StreamJob):
    """Count plays per artist and UTC hour."""

    output_mode = "update"
    SCHEMA = "hour_start bigint, artist string, plays bigint"

    def __init__(self, spark: SparkSession, path: str, lateness: str | None = None):
        self.table = KeyedTable(spark, path, self.SCHEMA, self._latest)
        self.lateness = lateness

    def plan(self, stream_df: DataFrame) -> DataFrame:
        plays = _with_event_time(
            lines.valid_rows(lines.parse_requests(stream_df)), self.lateness
        )
        hourly_plays = plays.groupBy(F.window("event_time", "1 hour"), "artist").agg(
            F.count("*").alias("plays")
        )
        return hourly_plays.select(
            _window_start().alias("hour_start"), "artist", "plays"
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        _store_updates(self.table, batch_df, batch)

    def result(self, k: int = TOP_K) -> DataFrame:
        """Return the top ``k`` artists per hour: (request_date, request_hour, place, artist, plays)."""
        ranked = top_per_group(
            self.table.read(), "hour_start", [F.desc("plays"), "artist"], k
        )
        return ranked.select(
            utc_date(F.col("hour_start")).alias("request_date"),
            utc_hour(F.col("hour_start")).alias("request_hour"),
            "place",
            "artist",
            "plays",
        )

    def top_artists(self, model_artists: DataFrame, k: int = TOP_K) -> DataFrame:
        """Return ``result`` with an ``in_model`` flag for artists whose id is in ``model_artists``."""
        return with_match_flag(
            with_ids(self.result(k)), model_artists, "artist_id", "in_model"
        ).drop("artist_id")

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.groupBy("hour_start", "artist").agg(F.max("plays").alias("plays"))


class RequestHeavyHitters(StreamJob):
    """Find the most frequent users with a Misra-Gries summary of a fixed number of counters.

    Each batch is merged into the summary, then all counts are decremented by the largest count that
    no longer fits. Estimates never overcount, and undercount by at most the sum of the decrements,
    which is bounded by ``1 / (counters + 1)`` of all requests regardless of arrival order.
    """

    SCHEMA = "user_name string, requests bigint"

    def __init__(self, spark: SparkSession, path: str, counters: int = 2_000):
        self.table = AppendOnlyTable(spark, path, self.SCHEMA)
        self.counters = counters

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        combined = batch_df.select("user_name", F.lit(1).alias("requests")).unionByName(
            self.table.read()
        )
        counts = combined.groupBy("user_name").agg(F.sum("requests").alias("requests"))
        top_users = counts.orderBy(F.desc("requests"), "user_name").limit(
            self.counters + 1
        )
        decrement = F.when(F.count("*") > self.counters, F.min("requests")).otherwise(0)
        summary = (
            top_users.agg(
                F.collect_list(F.struct("*")).alias("leaders"), decrement.alias("cut")
            )
            .select(F.inline("leaders"), "cut")
            .select("user_name", (F.col("requests") - F.col("cut")).alias("requests"))
            .filter(F.col("requests") > 0)
        )
        self.table.folder.replace(
            summary.write.parquet, batch, total=self._total() + batch_df.count()
        )

    def result(self, min_share: float = 0.005) -> DataFrame:
        """Return (user_name, requests, total_requests) for users who may have ``min_share`` of the total."""
        total = self._total()
        threshold = total * min_share - total / (self.counters + 1)
        heavy_hitters = self.table.read().filter(F.col("requests") >= threshold)
        return heavy_hitters.withColumn("total_requests", F.lit(total).cast("bigint"))

    def _total(self) -> int:
        return self.table.folder.notes.get("total", 0)


def _with_event_time(requests: DataFrame, lateness: str | None) -> DataFrame:
    events = requests.withColumn(
        "event_time", F.timestamp_seconds(epoch_second("received_at"))
    )
    return events.withWatermark("event_time", lateness) if lateness else events


def _window_start() -> Column:
    return F.unix_seconds("window.start")


def _store_updates(table: KeyedTable, updates: DataFrame, batch: Batch) -> None:
    if table.folder.has(batch):
        # Consume the replayed batch: Spark commits its streaming state only once all rows are read.
        updates.write.format("noop").mode("append").save()
    else:
        table.append(updates, batch)
