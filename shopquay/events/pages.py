"""Page-level session metrics: entries, exits, bounces and dwell time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.events.types import PURCHASE, is_event_type
from shopquay.events.visits import SESSION_GAP, to_single_event_sessions
from shopquay.functions.structs import explode_records
from shopquay.functions.times import to_micros
from shopquay.functions.urls import url_path
from shopquay.operators.scans import with_previous_value
from shopquay.operators.sessions import merge_sessions
from shopquay.schemas import require_columns
from shopquay.workspace import materialize

PAGE_REPORT_INPUT_COLUMNS = ("id", "event_time", "user_id", "event_type", "page_url")
_SESSION_COUNT_COLUMNS = ("entries", "exits", "bounces", "buying_entries")


def page_report(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the event count, session entries and exits, and mean dwell time for each page.

    ``bounces`` counts entries whose session reaches no other page, and ``buying_entries`` those
    whose session includes a purchase. ``mean_seconds`` is the mean time to the session's next
    event, or null if no event on the page is followed by one.
    """
    page_events = require_columns(events, PAGE_REPORT_INPUT_COLUMNS).select(
        "id",
        "event_time",
        "user_id",
        url_path("page_url").alias("page"),
        is_event_type(PURCHASE).alias("bought"),
    )
    page_events = materialize(page_events, "page-views")
    facts = _compute_dwell_times(page_events, gap).unionByName(
        _get_entry_exit_pages(page_events, gap), allowMissingColumns=True
    )
    mean_dwell_micros = F.try_divide(
        F.sum(F.col("stay").cast("decimal(20)")).cast("double"), F.count("stay")
    )
    return facts.groupBy("page").agg(
        *(
            F.count_if(name).alias(name)
            for name in ("event_count", *_SESSION_COUNT_COLUMNS)
        ),
        (mean_dwell_micros / 1e6).alias("mean_seconds"),
    )


def _compute_dwell_times(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return each event's page and the microseconds until the next event in its session."""
    event_micros = F.unix_micros("event_time")
    desc_sort_keys = {
        "age": F.bitwise_not(event_micros),
        "recency": F.bitwise_not("id"),
    }
    keyed_df = events.withColumns(desc_sort_keys)
    with_next_df = with_previous_value(
        keyed_df, ["user_id"], list(desc_sort_keys), event_micros, "next"
    )
    dwell_micros = F.col("next") - event_micros
    return with_next_df.select(
        "page",
        F.lit(True).alias("event_count"),
        F.when(dwell_micros <= to_micros(gap), dwell_micros).alias("stay"),
    )


def _get_entry_exit_pages(events: DataFrame, gap: timedelta) -> DataFrame:
    """Return two rows per session: one for its entry page and one for its exit page."""
    page_event = F.struct("event_time", "id", "page")
    page = F.col("page")
    event_sessions = to_single_event_sessions(events).withColumns(
        {"entry": page_event, "exit": page_event, "least": page, "greatest": page}
    )
    sessions = merge_sessions(
        event_sessions,
        "user_id",
        gap,
        entry=F.min,
        exit=F.max,
        least=F.min,
        greatest=F.max,
        bought=F.max,
    )
    entry_exit_rows = (
        (
            F.col("entry.page"),
            True,
            False,
            F.col("least") == F.col("greatest"),
            F.col("bought"),
        ),
        (F.col("exit.page"), False, True, False, False),
    )
    columns = ("page", *_SESSION_COUNT_COLUMNS)
    return sessions.select(
        explode_records(dict(zip(columns, row, strict=True)) for row in entry_exit_rows)
    )
