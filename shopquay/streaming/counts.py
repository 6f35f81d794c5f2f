"""Running counts per time window, computed by a streaming aggregation and upserted as they change.

There is no watermark, so late rows are always counted. The state holds one row per window and
group, so it grows with the time range covered rather than with data volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopquay.functions.times import HOUR, WEEK, period_index, period_start
from shopquay.quality.suites import HAS_PASSENGERS, HAS_PICKUP, PLAUSIBLE_SURCHARGE
from shopquay.sources.merged import MergedTable
from shopquay.streaming.runs import StreamRunner

DEFAULT_WINDOW = timedelta(minutes=5)

_MONITORED_CHECKS = {
    "null_pickups": HAS_PICKUP,
    "null_passengers": HAS_PASSENGERS,
    "bad_surcharges": PLAUSIBLE_SURCHARGE,
}


class StreamingEventCounts:
    """Event counts per event-time window and lowercased event type."""

    def __init__(
        self, spark: SparkSession, path: str, window: timedelta = DEFAULT_WINDOW
    ) -> None:
        self.table = _create_counts_table(spark, path, "window_start", "event_type")
        self._window = window

    def follow(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Update the counts from an event stream."""
        counts = events.groupBy(
            period_start("event_time", self._window).alias("window_start"),
            F.lower("event_type").alias("event_type"),
        ).agg(F.count("*").alias("event_count"))
        return _start_upsert_stream(counts, self.table, runner)

    def read(self) -> DataFrame:
        """Return one row per window and event type that has events."""
        schema = "window_start timestamp_ltz, event_type string, event_count bigint"
        return self.table.read(StructType.fromDDL(schema))


class StreamingTripQuality:
    """Trip data quality results per vendor and UTC pickup hour. Late rows can change a result."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = _create_counts_table(spark, path, "pickup_hour", "vendor_id")

    def follow(self, trips: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Update the quality report from a stream of trips."""
        violation_counts = [
            F.count_if(check.violated()).alias(name)
            for name, check in _MONITORED_CHECKS.items()
        ]
        counts = trips.groupBy(
            "vendor_id", period_start("pickup_datetime", HOUR).alias("pickup_hour")
        ).agg(F.count("*").alias("row_count"), *violation_counts)
        return _start_upsert_stream(counts, self.table, runner)

    def read(self) -> DataFrame:
        """Return the counts and a ``passed`` flag per vendor and hour, including null keys."""
        counts_ddl = ", ".join(
            f"{name} bigint" for name in ("row_count", *_MONITORED_CHECKS)
        )
        schema = StructType.fromDDL(
            f"vendor_id bigint, pickup_hour timestamp_ltz, {counts_ddl}"
        )
        return self.table.read(schema).withColumn(
            "passed", F.greatest(*_MONITORED_CHECKS) == 0
        )


def _create_counts_table(
    spark: SparkSession, path: str, time_col: str, group_col: str
) -> MergedTable:
    """Create a table that merges idempotently by max. Counts only grow, so the max is the latest."""

    def merge_counts(df: DataFrame) -> DataFrame:
        max_counts = [
            F.max(name).alias(name)
            for name in df.columns
            if name not in (time_col, group_col)
        ]
        return df.groupBy(time_col, group_col).agg(*max_counts)

    return MergedTable(spark, path, merge_counts, period_index(time_col, WEEK))


def _start_upsert_stream(
    counts: DataFrame, table: MergedTable, runner: StreamRunner
) -> StreamingQuery:
    return runner.for_each_batch(counts, lambda batch, _: table.upsert(batch), "update")
