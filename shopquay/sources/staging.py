"""Staged overwrites that replace a Parquet dataset only after writing and validating new data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shopquay.sources.files import write_and_read
from shopquay.sources.storage import StoragePath


@contextmanager
def staged_replacement(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Write ``rows`` to a staging directory, yield the staged data, then swap it into ``path``.

    If the body raises, ``path`` is unchanged. ``rows`` may be read from ``path`` itself. The swap
    is two renames and deletes nothing: the previous files are kept in :func:`get_backup_dir` for
    rollback until an operator or a retention policy removes them.
    """
    spark = rows.sparkSession
    finish_replacement(spark, path)
    target_dir = StoragePath(spark, path)
    staged_dir = _beside(spark, path, "staging").new_child(
        f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    try:
        yield write_and_read(rows, str(staged_dir), partition_by)
    except Exception:
        staged_dir.remove()
        raise
    if target_dir.exists():
        target_dir.move_to(get_backup_dir(spark, path) / staged_dir.name)
    staged_dir.move_to(target_dir)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Complete a swap that was interrupted between its two renames, if there is one."""
    target_dir = StoragePath(spark, path)
    staging_root = _beside(spark, path, "staging")
    if target_dir.exists():
        return
    interrupted = set(staging_root.names()).intersection(
        get_backup_dir(spark, path).names()
    )
    if interrupted:
        (staging_root / max(interrupted)).move_to(target_dir)


def get_backup_dir(spark: SparkSession, path: str) -> StoragePath:
    """Return the backup directory for ``path``, which has one subdirectory per replacement."""
    return _beside(spark, path, "replaced")


def _beside(spark: SparkSession, path: str, suffix: str) -> StoragePath:
    """Return a hidden sibling of ``path`` that readers of the parent directory ignore."""
    parent, sep, name = path.rstrip("/").rpartition("/")
    return StoragePath(spark, f"{parent}{sep}.{name}.{suffix}")
