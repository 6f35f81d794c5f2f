"""UTC date and timestamp functions, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the whole periods from the epoch to ``timestamp``, negative before the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return F.timestamp_micros(period_index(timestamp, period) * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the UTC week of ``timestamp``."""
    return F.trunc(utc_date(timestamp), "week")


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds; supports predicate pushdown."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text with ``Z`` or an offset, truncated to microseconds; null if invalid."""
    # The cast requires seconds before the time zone and a dot as the decimal separator.
    normalized = F.regexp_replace(
        F.translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    parsed = F.coalesce(
        text.try_cast("timestamp_ltz"), normalized.try_cast("timestamp_ltz")
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), parsed)
