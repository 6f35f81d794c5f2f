"""Publish site events to the topic consumed by the streaming landing job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopquay.schemas import EVENT_COLUMNS
from shopquay.streaming.runs import StreamRunner

FOLDER_PARTITIONS = 12
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def publish_to_topic(
    events: DataFrame, brokers: str, topic: str, runner: StreamRunner
) -> StreamingQuery:
    """Publish events to Kafka at least once, keyed by user id. Requires Spark's Kafka connector."""
    messages = events.select(
        F.col("user_id").alias("key"), _build_payload().alias("value")
    )
    kafka_options = {"kafka.bootstrap.servers": brokers, "topic": topic}
    return runner.start(messages.writeStream.format("kafka").options(**kafka_options))


def publish_to_folder(
    events: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Write each event exactly once to a Parquet directory that simulates the topic.

    Rows have the schema a consumer would receive, with the event id as the offset.
    """
    messages = events.select(
        F.col("id").alias("msg_offset"),
        F.pmod(F.hash("user_id"), F.lit(FOLDER_PARTITIONS)).alias("partition_no"),
        F.current_timestamp().alias("received_at"),
        F.col("user_id").alias("msg_key"),
        _build_payload().alias("payload"),
    )
    return runner.start(messages.writeStream.format("parquet").option("path", path))


def _build_payload() -> Column:
    return F.to_json(F.struct(*EVENT_COLUMNS), _JSON_TIMESTAMP_OPTIONS)
