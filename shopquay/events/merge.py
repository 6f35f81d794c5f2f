"""Merge the batch snapshot and topic events into a single event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.events.messages import first_per_event, extract_valid_records
from shopquay.ingest.targets import Target
from shopquay.operators.joins import broadcast_if_small
from shopquay.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from shopquay.sources.keyed import key_span
from shopquay.workspace import materialize

SNAPSHOT = "snapshot"
STREAM = "stream"
BOTH = "both"

_STORED_EVENT_SCHEMA = StructType([*EVENT_SCHEMA]).add("origin", "string")


def topic_events(messages: DataFrame) -> DataFrame:
    """Eagerly parse and deduplicate topic events, keeping the first valid record for each id."""
    events = first_per_event(extract_valid_records(messages)).select(*EVENT_COLUMNS)
    return materialize(events, "topic-events")


def initialize_from_snapshot(table: Target, snapshot: DataFrame) -> int:
    """Overwrite the event table with ``snapshot`` and return the number of rows written."""
    return table.replace(
        snapshot.select(*EVENT_COLUMNS, F.lit(SNAPSHOT).alias("origin"))
    )


def insert_new_events(table: Target, stream_events: DataFrame) -> int:
    """Append the ``stream_events`` whose id is not in the table and return the inserted row count.

    Existing rows are never updated, and the merge is idempotent. Only stored ids within the id
    range of ``stream_events`` are read.
    """
    id_range = key_span(stream_events, "id")
    if id_range.rows == 0:
        return 0
    existing_ids = (
        table.read(_STORED_EVENT_SCHEMA)
        .select("id")
        .where(F.col("id").between(id_range.first, id_range.last))
    )
    return table.append(
        stream_events.join(existing_ids, "id", "left_anti").withColumn(
            "origin", F.lit(STREAM)
        )
    )


def read_events_with_origin(table: Target, stream_events: DataFrame) -> DataFrame:
    """Read stored events, setting ``origin`` to ``both`` for snapshot events also in the stream.

    A topic covers a small, recent id range of the table, so only that range is joined.
    """
    stored_events = table.read(_STORED_EVENT_SCHEMA)
    id_range = key_span(stream_events, "id")
    if id_range.rows == 0:
        return stored_events
    in_range = F.col("id").between(id_range.first, id_range.last)
    stream_ids = broadcast_if_small(
        stream_events.select("id", F.lit(True).alias("_streamed")), id_range.rows
    )
    in_both = (F.col("origin") == SNAPSHOT) & F.col("_streamed")
    return (
        stored_events.where(in_range)
        .join(stream_ids, "id", "left")
        .select(
            *EVENT_COLUMNS,
            F.when(in_both, BOTH).otherwise(F.col("origin")).alias("origin"),
        )
        .unionByName(stored_events.where(~in_range))
    )
