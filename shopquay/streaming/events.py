"""Event and session tables, updated incrementally from a stream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopquay.events.messages import (
    ARRIVAL_ORDER,
    first_per_event,
    extract_valid_records,
)
from shopquay.events.visits import SESSION_GAP, to_single_event_sessions
from shopquay.functions.times import DAY, to_micros, period_index
from shopquay.operators.sessions import merge_sessions
from shopquay.schemas import EVENT_SCHEMA, EVENT_COLUMNS, MESSAGE_SCHEMA
from shopquay.sources.merged import MergedTable, id_range_bucket
from shopquay.streaming.runs import StreamRunner

_STORED_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, *[MESSAGE_SCHEMA[name] for name in ARRIVAL_ORDER]]
)
_SESSION_SCHEMA = (
    StructType([EVENT_SCHEMA["user_id"]])
    .add("session_start", "timestamp")
    .add("session_end", "timestamp")
    .add("event_count", "long")
)


class StreamingEvents:
    """The topic's events, deduplicated across producer retries and consumer redeliveries.

    Each event is stored with its record's arrival metadata, so the earliest record is kept even
    when it is read out of order, and duplicates are detected however late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergedTable(spark, path, first_per_event, id_range_bucket("id"))

    def follow(self, messages: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Update the table from a stream of topic messages."""
        records = extract_valid_records(messages)
        return runner.for_each_batch(records, lambda batch, _: self.table.upsert(batch))

    def read(self) -> DataFrame:
        """Return one row per event id."""
        return self.table.read(_STORED_EVENT_SCHEMA).select(*EVENT_COLUMNS)


class StreamingSessions:
    """User sessions, including open ones. Late events can extend or merge existing sessions."""

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP
    ) -> None:
        merge_fn = partial(merge_sessions, key="user_id", gap=gap, event_count=F.sum)
        expires_at = F.timestamp_micros(F.unix_micros("session_end") + to_micros(gap))
        day_range = period_index("session_start", DAY), period_index(expires_at, DAY)
        self.table = MergedTable(spark, path, merge_fn, *day_range)

    def follow(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Update the table from an event stream."""
        return runner.upsert_once(
            to_single_event_sessions(events).select(*_SESSION_SCHEMA.names), self.table
        )

    def read(self) -> DataFrame:
        """Return one row per session."""
        return self.table.read(_SESSION_SCHEMA)
