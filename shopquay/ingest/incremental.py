"""Incremental ingestion: an initial full load, then only rows above the high watermark."""

from __future__ import annotations

import logging
import time
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.ingest.marks import MarkFile
from shopquay.ingest.recent import RecentKeys
from shopquay.ingest.targets import Target
from shopquay.sources.keyed import Source, key_span
from shopquay.workspace import CountedDataFrame, ScratchDir

logger = logging.getLogger(__name__)

DEFAULT_KEY = "id"


class LoadResult(NamedTuple):
    """The outcome of a run: load mode, number of rows written and resulting watermark."""

    mode: Literal["full", "delta", "skipped"]
    row_count: int
    mark: int | None


def ingest_incremental(
    source: Source,
    target: Target,
    watermark_file: MarkFile,
    key: str = DEFAULT_KEY,
    recent: RecentKeys | None = None,
) -> LoadResult:
    """Load rows of ``source`` whose unique, increasing integer ``key`` is above the watermark.

    Without a stored watermark the target is overwritten with all rows; otherwise new rows are
    appended. A run without new rows is a no-op. An invalid watermark or key fails before any write.

    Concurrent inserts are not lost, because the upper bound is fixed before reading and becomes
    the new watermark. Interruptions do not create duplicates, because the run after an incomplete
    one skips keys that are already in the target.

    Transactions can commit out of key order. With ``recent``, these late-arriving rows are loaded
    too, however far below the watermark they are. Updates and deletes are not captured, and rows
    with a null key are included only in a full load. Only one run may write to a target at a time.
    """
    watermark = watermark_file.read()
    if watermark is None:
        result = _load_full(source, target, watermark_file, key, recent)
    elif watermark_file.was_committed() and not target.exists():
        raise FileNotFoundError(
            f"{watermark_file} holds the mark of {target}, which is gone"
        )
    elif recent is None:
        result = _load_above_watermark(source, target, watermark_file, key, watermark)
    else:
        result = _load_unseen_keys(
            source, target, watermark_file, key, watermark, recent
        )
    logger.info("Ingest into %s: %s", target, result)
    return result


def _load_full(
    source: Source,
    target: Target,
    watermark_file: MarkFile,
    key: str,
    recent: RecentKeys | None,
) -> LoadResult:
    span = source.key_span(key)
    if span.rows == 0:
        return LoadResult("skipped", 0, None)
    rows_written = target.replace(source.read_range(key, upto=span.last))
    if span.last is not None:
        watermark_file.announce(span.last)
        if recent:
            recent.start_over(
                _read_landed_keys(source, target, key, span.first), span.last
            )
        watermark_file.commit(span.last)
    return LoadResult("full", rows_written, span.last)


def _load_above_watermark(
    source: Source, target: Target, watermark_file: MarkFile, key: str, watermark: int
) -> LoadResult:
    span = source.key_span(key, watermark)
    if span.rows == 0:
        return LoadResult("skipped", 0, watermark)
    batch_df = source.read_range(key, watermark, span.last)
    with ScratchDir(batch_df.sparkSession, "ingest") as scratch:
        if watermark_file.may_lag(watermark):
            landed_keys = scratch.save_counted(
                _read_landed_keys(source, target, key, span.first)
            )
            batch_df = _join_on_keys(batch_df, key, landed_keys, "left_anti")
        watermark_file.announce(span.last)
        rows_written = target.append(batch_df)
    watermark_file.commit(span.last)
    return LoadResult("delta", rows_written, span.last)


def _load_unseen_keys(
    source: Source,
    target: Target,
    watermark_file: MarkFile,
    key: str,
    watermark: int,
    recent: RecentKeys,
) -> LoadResult:
    """Materialize the unseen keys first, then load only the matching rows.

    The target is read only if an unseen key is at or below the watermark, or the last run did not
    finish.
    """
    scan_started_at = time.time()
    keys_df = source.read_range(key, recent.floor()).select(key)
    with ScratchDir(keys_df.sparkSession, "ingest") as scratch:
        pending_df = unseen_df = scratch.save(recent.unseen(keys_df).toDF(key))
        span = key_span(unseen_df, key)
        if span.rows == 0:
            return LoadResult("skipped", 0, watermark)
        next_watermark, rows_written = max(watermark, span.last), 0
        if span.first <= watermark or watermark_file.may_lag(watermark):
            landed_df = _read_landed_keys(source, target, key, span.first)
            pending_df = scratch.save(
                unseen_df.join(landed_df.hint("merge"), key, "left_anti")
            )
            span = key_span(pending_df, key)
        watermark_file.announce(next_watermark)
        if span.rows:
            lower_bound = span.first - 1 if span.first > -(2**63) else None
            batch_df = source.read_range(key, lower_bound, span.last)
            rows_written = target.append(
                _join_on_keys(
                    batch_df, key, CountedDataFrame(pending_df, span.rows), "left_semi"
                )
            )
        watermark_file.commit(next_watermark)
        # If the run is interrupted before recording these keys, the next run checks the target.
        recent.add(unseen_df, next_watermark, scan_started_at)
    return LoadResult("delta", rows_written, next_watermark)


def _read_landed_keys(
    source: Source, target: Target, key: str, min_key: int
) -> DataFrame:
    """Read target keys at or above ``min_key``. Column statistics let the scan skip older files."""
    return target.read(StructType([source.schema[key]])).where(F.col(key) >= min_key)


def _join_on_keys(
    batch_df: DataFrame, key: str, keys: CountedDataFrame, how: str
) -> DataFrame:
    return batch_df.join(
        keys.lookup().toDF("_listed"), F.col(key) == F.col("_listed"), how
    )
