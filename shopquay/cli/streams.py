"""Commands that run streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from shopquay import schemas
from shopquay.cli import options as shared
from shopquay.cli.options import add_command, add_option, require_option
from shopquay.sources.files import read_parquet
from shopquay.sources.streams import stream_files, stream_topic
from shopquay.streaming.carts import StreamingAbandonedCarts
from shopquay.streaming.counts import StreamingEventCounts, StreamingTripQuality
from shopquay.streaming.customers import (
    StreamingAgeHistogram,
    StreamingCustomers,
    write_segment_stream,
)
from shopquay.streaming.events import StreamingEvents, StreamingSessions
from shopquay.streaming.landing import DEFAULT_MAX_DELAY, land_stream, split_by_delay
from shopquay.streaming.publishing import publish_to_folder, publish_to_topic
from shopquay.streaming.runs import StreamRunner

_INPUT_SCHEMAS = {
    "landing": schemas.MESSAGE_SCHEMA,
    "late-cutoff": schemas.MESSAGE_SCHEMA,
    "events": schemas.MESSAGE_SCHEMA,
    "event-counts": schemas.EVENT_SCHEMA,
    "sessions": schemas.EVENT_SCHEMA,
    "abandoned-carts": schemas.EVENT_SCHEMA,
    "trip-quality": schemas.TRIP_SCHEMA,
    "segment": schemas.CUSTOMER_SCHEMA,
    "customers": schemas.CUSTOMER_CHANGE_SCHEMA,
    "age-histogram": schemas.CUSTOMER_CHANGE_SCHEMA,
}
_LIVE_TABLES = {
    "events": StreamingEvents,
    "event-counts": StreamingEventCounts,
    "sessions": StreamingSessions,
    "abandoned-carts": StreamingAbandonedCarts,
    "trip-quality": StreamingTripQuality,
    "customers": StreamingCustomers,
    "age-histogram": StreamingAgeHistogram,
}


def register(subparsers: Any) -> None:
    """Register the streaming subcommands."""
    stream_parser = add_command(subparsers, "stream", stream)
    stream_parser.add_argument("job", choices=_INPUT_SCHEMAS)
    add_option(
        stream_parser,
        "--brokers",
        "Kafka brokers to read messages from, in place of --input",
    )
    add_option(
        stream_parser,
        "--start-from",
        "customers, age-histogram: Parquet dataset of customers",
    )
    max_delay = DEFAULT_MAX_DELAY.total_seconds()
    add_option(
        stream_parser,
        "--max-delay",
        "late-cutoff: seconds allowed",
        None,
        max_delay,
        float,
    )
    shared.add_segment_args(stream_parser)

    publish_parser = add_command(subparsers, "publish", publish)
    add_option(
        publish_parser,
        "--brokers",
        "Kafka brokers to send messages to, in place of --output",
    )
    for parser in (stream_parser, publish_parser):
        add_option(parser, "--input", "folder in which Parquet files arrive")
        add_option(
            parser, "--time-column", "the time of an event in them", None, "event_time"
        )
        add_option(parser, "--topic", "the Kafka topic")
        add_option(parser, "--output", "folder that the job maintains")
        add_option(parser, "--progress", "folder from which the job resumes")
        add_option(
            parser,
            "--every",
            "trigger interval; without it the job ends once caught up",
        )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    runner = StreamRunner(require_option(options, "progress"), options.every)
    _start(spark, options, require_option(options, "output"), runner).awaitTermination()


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish incoming events to the event topic, resuming from the checkpoint."""
    runner = StreamRunner(require_option(options, "progress"), options.every)
    events = _files(spark, options, schemas.EVENT_SCHEMA)
    if options.brokers:
        query = publish_to_topic(
            events, options.brokers, require_option(options, "topic"), runner
        )
    else:
        query = publish_to_folder(events, require_option(options, "output"), runner)
    query.awaitTermination()


def _start(
    spark: SparkSession, options: Namespace, output: str, run: StreamRunner
) -> StreamingQuery:
    stream_df = _read_input_stream(spark, options)
    match options.job:
        case "landing":
            return land_stream(stream_df, output, run)
        case "late-cutoff":
            return split_by_delay(
                stream_df, output, run, timedelta(seconds=options.max_delay)
            )
        case "segment":
            return write_segment_stream(
                stream_df, output, run, shared.segment_from_options(options)
            )
    table = _LIVE_TABLES[options.job](spark, output)
    if (
        isinstance(table, StreamingCustomers | StreamingAgeHistogram)
        and options.start_from
    ):
        table.start_from(read_parquet(spark, options.start_from))
    return table.follow(stream_df, run)


def _read_input_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    schema = _INPUT_SCHEMAS[options.job]
    if not options.brokers:
        return _files(spark, options, schema)
    if schema != schemas.MESSAGE_SCHEMA:
        raise shared.UsageError(f"the job {options.job!r} reads files, not a topic")
    return stream_topic(spark, options.brokers, require_option(options, "topic"))


def _files(spark: SparkSession, options: Namespace, schema: StructType) -> DataFrame:
    column_mapping = {"event_time": options.time_column}
    file_schema = StructType(
        [StructField(column_mapping.get(c.name, c.name), c.dataType) for c in schema]
    )
    return stream_files(spark, require_option(options, "input"), file_schema).toDF(
        *schema.names
    )
