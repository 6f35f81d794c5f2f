"""Sessionization of user events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopquay.events.types import PURCHASE, is_event_type
from shopquay.operators.sessions import merge_sessions

SESSION_GAP = timedelta(minutes=30)


def to_single_event_sessions(events: DataFrame) -> DataFrame:
    """Add the columns that represent each event as a single-event session, ready for merging."""
    event_time = F.col("event_time")
    return events.withColumns(
        {
            "session_start": event_time,
            "session_end": event_time,
            "event_count": F.lit(1).cast("long"),
        }
    )


def sessionize_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its event and purchase counts and entry and exit pages.

    Sessions are numbered per user. Inactivity of exactly ``gap`` does not start a new session.
    Events with the same timestamp are ordered by id.
    """
    page_event = F.struct("event_time", "id", "page_url")
    event_sessions = to_single_event_sessions(events).withColumns(
        {
            "purchase_count": is_event_type(PURCHASE).cast("long"),
            "entry": page_event,
            "exit": page_event,
        }
    )
    sessions = merge_sessions(
        event_sessions,
        "user_id",
        gap,
        event_count=F.sum,
        purchase_count=F.sum,
        entry=F.min,
        exit=F.max,
    )
    session_no = F.row_number().over(
        Window.partitionBy("user_id").orderBy("session_start")
    )
    return sessions.select(
        "user_id",
        session_no.cast("long").alias("session_no"),
        "session_start",
        "session_end",
        "event_count",
        "purchase_count",
        F.col("entry.page_url").alias("entry_page"),
        F.col("exit.page_url").alias("exit_page"),
    )
