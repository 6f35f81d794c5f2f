"""Pipeline that snapshots the event source and publishes the page report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopquay.events.pages import PAGE_REPORT_INPUT_COLUMNS, page_report
from shopquay.ingest.snapshot import ingest_snapshot
from shopquay.ingest.targets import Target
from shopquay.schemas import SOURCE_TIME_COLUMN, rename_time_column, require_columns
from shopquay.sources.files import write_and_read
from shopquay.sources.keyed import DataFrameSource, Source


def snapshot_and_report(
    source: Source,
    snapshot: Target,
    report_path: str,
    time_column: str = SOURCE_TIME_COLUMN,
) -> DataFrame:
    """Overwrite ``snapshot``, rebuild the page report from it, and return the stored report.

    The snapshot keeps the source column names. A missing column raises before anything is written.
    """
    source_df = source.read()
    require_columns(
        rename_time_column(source_df, time_column), PAGE_REPORT_INPUT_COLUMNS
    )
    ingest_snapshot(DataFrameSource(source_df), snapshot)
    return write_and_read(
        page_report(rename_time_column(snapshot.read(), time_column)), report_path
    )
