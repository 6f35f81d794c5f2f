"""Temporal splits of events into a training history and a holdout week."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.functions.times import WEEK, timestamp_literal, to_micros


class TemporalSplit(NamedTuple):
    """Events split at ``cutoff``. Both ``start`` and ``cutoff`` are in epoch microseconds."""

    history: DataFrame
    future: DataFrame
    start: int
    cutoff: int


def split_at(events: DataFrame, start: int, cutoff: int) -> TemporalSplit:
    """Split ``events``, which begin at ``start``; those at or after ``cutoff`` go to ``future``."""
    is_history = F.col("event_time") < timestamp_literal(cutoff)
    return TemporalSplit(
        events.where(is_history), events.where(~is_history), start, cutoff
    )


def hold_out_last_week(events: DataFrame) -> TemporalSplit:
    """Split ``events`` 168 hours before the latest event."""
    event_micros = F.unix_micros("event_time")
    start, end = events.agg(F.min(event_micros), F.max(event_micros)).first()
    return split_at(events, start or 0, (end or 0) - to_micros(WEEK))
