"""Validation, normalization and deduplication of raw clickstream events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.events.types import EVENT_TYPES
from shopquay.schemas import EVENT_COLUMNS
from shopquay.sources.files import write_and_read, write_parquet


def clean_events(events: DataFrame) -> DataFrame:
    """Keep events of a known type, lowercase and trim their type and device, and deduplicate.

    Rows that differ only in ``id`` after normalization are duplicates of one event. The smallest
    id is kept, and ``copies`` holds the original row count.
    """
    return (
        events.where(_has_known_type())
        .withColumns({name: _tidy(name) for name in ("event_type", "device")})
        .groupBy(*EVENT_COLUMNS[1:])
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select(*EVENT_COLUMNS, "copies")
    )


def publish_clean_events(
    events: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the clean table and the quarantine of unknown types; return the clean table."""
    write_parquet(events.where(~_has_known_type()), quarantine_path)
    return write_and_read(clean_events(events), path)


def _tidy(column_name: str) -> Column:
    return F.trim(F.lower(column_name))


def _has_known_type() -> Column:
    return _tidy("event_type").isin(*EVENT_TYPES).eqNullSafe(True)
