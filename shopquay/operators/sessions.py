"""Sessionisation of activity intervals by key."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopquay.functions.times import to_micros, period_index


def merge_sessions(
    stretches: DataFrame, key: str, gap: timedelta, **measures: Callable[[str], Column]
) -> DataFrame:
    """Merge the intervals of each ``key`` that overlap or are at most ``gap`` apart.

    Each row of ``stretches`` is an interval from ``session_start`` to ``session_end``. It may be a
    single event or an existing session, so results can be merged again with late-arriving events.
    ``measures`` maps each additional column to its aggregate function, such as ``F.sum``.

    Intervals that start in the same ``gap``-long period always share a session and are combined on
    the map side. However many events a key has, its window processes at most one row per period.
    """
    agg_funcs = {"session_start": F.min, "session_end": F.max, **measures}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    by_period = stretches.groupBy(
        key, period_index("session_start", gap).alias("_period")
    )

    key_window = Window.partitionBy(key).orderBy("_period")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    idle_micros = F.unix_micros("session_start") - F.unix_micros(
        F.max("session_end").over(preceding_window)
    )
    return (
        by_period.agg(*agg_exprs)
        .withColumn("_after_silence", idle_micros > to_micros(gap))
        .withColumn("_session", F.count_if("_after_silence").over(running_window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
