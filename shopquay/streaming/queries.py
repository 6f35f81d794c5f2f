"""Streaming queries that use a directory of Parquet tables as file sources.

Each query processes the available files, stops, restarts from its checkpoint to pick up any new
files, and returns the stored result. Output and checkpoints go to fresh scratch directories.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopquay import schemas
from shopquay.events.messages import RECORD_KEY
from shopquay.sources.files import read_parquet, read_table, table_path
from shopquay.sources.streams import stream_files
from shopquay.streaming import landing
from shopquay.streaming.carts import StreamingAbandonedCarts
from shopquay.streaming.counts import StreamingEventCounts, StreamingTripQuality
from shopquay.streaming.customers import (
    StreamingAgeHistogram,
    StreamingCustomers,
    write_segment_stream,
)
from shopquay.streaming.events import StreamingEvents, StreamingSessions
from shopquay.streaming.publishing import publish_to_folder
from shopquay.streaming.runs import StreamRunner
from shopquay.workspace import new_scratch_path

_SCHEMAS = {
    "click_messages": schemas.MESSAGE_SCHEMA,
    "clickstream": schemas.EVENT_SCHEMA,
    "ecommerce": schemas.CUSTOMER_SCHEMA,
    "ecommerce_changes": schemas.CUSTOMER_CHANGE_SCHEMA,
    "trips": schemas.TRIP_SCHEMA,
}


def stream_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events to a directory that simulates the topic, and return the messages."""
    path = new_scratch_path(spark, "messages")
    events = _stream_table(spark, data_dir, "clickstream")
    _process_backlog(events, lambda df, runner: publish_to_folder(df, path, runner))
    messages = read_parquet(spark, path, schemas.MESSAGE_SCHEMA)
    return messages.select(F.col("msg_offset").alias("id"), "msg_key", "payload")


def stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated topic records, each landed as a typed event or quarantined."""
    path = new_scratch_path(spark, "topic")
    messages = _stream_table(spark, data_dir, "click_messages")
    _process_backlog(messages, lambda df, runner: landing.land_stream(df, path, runner))
    return landing.read_records(spark, path).select(
        *RECORD_KEY, "status", *schemas.EVENT_COLUMNS
    )


def stream_late_event_cutoff(
    spark: SparkSession, data_dir: str, max_delay: timedelta = landing.DEFAULT_MAX_DELAY
) -> DataFrame:
    """Route records to the on-time and late partitions, and return hourly lateness metrics."""
    path = new_scratch_path(spark, "lateness")
    messages = _stream_table(spark, data_dir, "click_messages")
    _process_backlog(
        messages, lambda df, runner: landing.split_by_delay(df, path, runner, max_delay)
    )
    return landing.hourly_lateness(landing.read_records(spark, path))


def stream_deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events, keeping the record that arrived first."""
    events = StreamingEvents(spark, new_scratch_path(spark, "events"))
    _process_backlog(_stream_table(spark, data_dir, "click_messages"), events.follow)
    return events.read()


def stream_five_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site events per five-minute window and event type."""
    counts = StreamingEventCounts(spark, new_scratch_path(spark, "event-counts"))
    _process_backlog(_stream_table(spark, data_dir, "clickstream"), counts.follow)
    return counts.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user sessions, including open ones."""
    sessions = StreamingSessions(spark, new_scratch_path(spark, "sessions"))
    _process_backlog(_stream_table(spark, data_dir, "clickstream"), sessions.follow)
    return sessions.read()


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart adds with no matching purchase within an hour."""
    carts = StreamingAbandonedCarts(spark, new_scratch_path(spark, "carts"))
    _process_backlog(_stream_table(spark, data_dir, "clickstream"), carts.follow)
    return carts.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip data quality results per vendor and pickup hour."""
    quality = StreamingTripQuality(spark, new_scratch_path(spark, "trip-quality"))
    _process_backlog(_stream_table(spark, data_dir, "trips"), quality.follow)
    return quality.read()


def stream_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customers in the default segment to Parquet, and return the output."""
    path = new_scratch_path(spark, "segment")
    customers = _stream_table(spark, data_dir, "ecommerce")
    _process_backlog(
        customers, lambda df, runner: write_segment_stream(df, path, runner)
    )
    return read_parquet(spark, path, schemas.CUSTOMER_SCHEMA)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table, including tombstones, after applying the change stream."""
    return _apply_customer_changes(
        spark, data_dir, StreamingCustomers(spark, new_scratch_path(spark, "customers"))
    )


def stream_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published age histogram after applying the change stream."""
    return _apply_customer_changes(
        spark, data_dir, StreamingAgeHistogram(spark, new_scratch_path(spark, "ages"))
    )


def _apply_customer_changes(
    spark: SparkSession,
    data_dir: str,
    target: StreamingCustomers | StreamingAgeHistogram,
) -> DataFrame:
    target.start_from(read_table(spark, data_dir, "ecommerce"))
    _process_backlog(_stream_table(spark, data_dir, "ecommerce_changes"), target.follow)
    return target.read()


def _stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, table), _SCHEMAS[table])


def _process_backlog(
    stream_df: DataFrame,
    start_query: Callable[[DataFrame, StreamRunner], StreamingQuery],
) -> None:
    """Run the query twice, since each run processes only the files available when it starts."""
    runner = StreamRunner(new_scratch_path(stream_df.sparkSession, "progress"))
    start_query(stream_df, runner).awaitTermination()
    start_query(stream_df, runner).awaitTermination()
