"""Compact the small files left by frequent ingest runs into files near a target size."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable
from functools import reduce
from operator import truediv
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StructType

from shopquay.session import map_concurrently
from shopquay.sources.files import COMPACTION_JOURNAL, write_and_read, write_parquet
from shopquay.sources.storage import OwnedPath, StoragePath

logger = logging.getLogger(__name__)

DEFAULT_TARGET_BYTES = 128 * 2**20
STAGING_DIR = "_compactions"
# Maximum bytes sorted per task. Rows are many times larger in memory than on disk.
SORT_BYTES = 128 * 2**20
_FIELD_BYTES = 16
_MAX_CONCURRENT_MOVES = 128


class CompactionResult(NamedTuple):
    """Data file counts before and after compaction, and the number of rows rewritten."""

    files_before: int
    files_after: int
    rows_rewritten: int


class _FileSwap(NamedTuple):
    """A replacement of ``old`` files with ``new`` files in the directory of ``partition``.

    The name of a new file staged in a subdirectory includes that subdirectory.
    """

    partition: tuple[str, ...]
    old: list[str]
    new: list[str]
    rows: int


def compact_folder(
    spark: SparkSession,
    path: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    key: str = "id",
) -> CompactionResult:
    """Compact a Parquet directory and its partitions concurrently, leaving the rows unchanged.

    Only files below half the target size are rewritten, so the cost scales with the data added
    since the last compaction. Files that arrive during the run are not touched. If the ``key``
    column exists, the output is range-partitioned and sorted by it to preserve data skipping.
    Each task sorts at most about ``SORT_BYTES``, regardless of the target and directory sizes.

    New files are written to a hidden staging directory and their row count is validated. Then a
    journal is written, the small files are moved out and the new files are moved in. A failure
    before the journal is written leaves the data unchanged; after that, the next run completes the
    moves. While the journal is pending, the library rejects reads and appends. The original files
    are not deleted: they stay in ``_compactions/<run>/old`` until an operator removes them.
    """
    if target_bytes < 1:
        raise ValueError(f"The target size must be positive, not {target_bytes}")
    root = StoragePath(spark, path)
    if not root.exists():
        raise FileNotFoundError(f"There is no folder {path}")
    if (root / "_spark_metadata").exists():
        raise ValueError(
            f"{path} keeps its own list of files, which a compaction would break"
        )
    _apply_journal(spark, root)

    sizes = _list_file_sizes(spark, root)
    work = (root / STAGING_DIR).new_child("run")
    small_files = {
        partition: {
            name: size for name, size in files.items() if size < target_bytes / 2
        }
        for partition, files in sizes.items()
    }
    try:
        swaps = map_concurrently(
            spark,
            lambda part: _rewrite_files(
                spark, root, part, small_files[part], work, target_bytes, key
            ),
            [partition for partition, files in small_files.items() if len(files) > 1],
        )
    except Exception:
        work.remove()
        raise
    if swaps:
        (root / COMPACTION_JOURNAL).create(
            json.dumps({"run": work.name, "exchanges": swaps})
        )
        _apply_journal(spark, root)
    files_before = sum(map(len, sizes.values()))
    reduction = sum(len(swap.old) - len(swap.new) for swap in swaps)
    result = CompactionResult(
        files_before, files_before - reduction, sum(swap.rows for swap in swaps)
    )
    logger.info("Compacted %s: %s", path, result)
    return result


def _list_file_sizes(
    spark: SparkSession, root: StoragePath
) -> dict[tuple[str, ...], dict[str, int]]:
    """Return the file sizes in ``root`` and its nested partitions, keyed by partition path."""
    sizes, level = {}, [()]
    while level:
        listings = map_concurrently(
            spark, lambda partition: _join_path(root, partition).listing(), level
        )
        entries = list(zip(level, listings, strict=True))
        sizes |= {partition: files for partition, (files, _folders) in entries}
        level = [
            (*parent, name)
            for parent, (_, names) in entries
            for name in names
            if "=" in name
        ]
    return sizes


def _rewrite_files(
    spark: SparkSession,
    root: StoragePath,
    partition: tuple[str, ...],
    sizes: dict[str, int],
    work: OwnedPath,
    target: int,
    key: str,
) -> _FileSwap:
    """Compact the files in ``sizes`` into the staging directory and validate the row count."""
    folder = _join_path(root, partition)
    staged = _join_path(work / "new", partition) / "files"

    def read_files(names: Iterable[str]) -> DataFrame:
        return spark.read.parquet(
            *[f"{folder}/{name}" for name in names], mergeSchema=True
        )

    df = read_files(sizes)
    (row_count, memory_bytes), file_count = _count_rows_and_bytes(df), math.ceil(
        sum(sizes.values()) / target
    )
    if file_count > 1:
        # Footers dominate small files, so write one sample file to estimate the compacted size.
        sample_dir = work.new_child("trial")
        sample_df = read_files(
            sorted(sizes, key=sizes.get, reverse=True)[::file_count]
        ).coalesce(1)
        sample_fraction = write_and_read(sample_df, str(sample_dir)).count() / max(
            row_count, 1
        )
        file_count = math.ceil(
            sum(sample_dir.listing()[0].values()) / (sample_fraction or 1) / target
        )
        sample_dir.remove()
    chunks_per_file = (
        math.ceil(memory_bytes / file_count / SORT_BYTES) if key in df.columns else 1
    )
    if chunks_per_file > 1:
        chunks_dir = work.new_child("pieces")
        write_parquet(_in_files(df, file_count * chunks_per_file, key), str(chunks_dir))
        names, rows_written = _concatenate_files(
            spark, chunks_dir, df.schema, staged, chunks_per_file
        )
        chunks_dir.remove()
    else:
        rows_written = write_and_read(
            _in_files(df, file_count, key), str(staged)
        ).count()
        names = staged.names()
    if rows_written != row_count:
        raise RuntimeError(
            f"Compacting {folder} gave {rows_written} rows instead of {row_count}"
        )
    return _FileSwap(partition, sorted(sizes), names, row_count)


def _count_rows_and_bytes(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated in-memory size in bytes."""
    renamed_df = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))
    lengths = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in renamed_df.schema
        if not isinstance(field.dataType, NumericType | DatetimeType)
    ]
    row_bytes = sum(lengths, F.lit(_FIELD_BYTES * len(rows.columns)).cast("bigint"))
    row_count, total_bytes = renamed_df.agg(F.count("*"), F.sum(row_bytes)).first()
    return row_count, total_bytes or 0


def _concatenate_files(
    spark: SparkSession,
    pieces: StoragePath,
    schema: StructType,
    staged: StoragePath,
    each: int,
) -> tuple[list[str], int]:
    """Concatenate adjacent files in groups of ``each``. Return the new file names and row count."""
    sorted_names = sorted(
        pieces.names(), key=lambda name: (int(name.split("-")[1]), name)
    )

    def concatenate_group(start: int) -> tuple[list[str], int]:
        # Scan each file separately: a multi-file scan would reorder them by size.
        names = sorted_names[start : start + each]
        folder = staged / str(start)
        scans = [
            spark.read.schema(schema).parquet(f"{pieces}/{name}") for name in names
        ]
        written_df = write_and_read(
            reduce(DataFrame.union, scans).coalesce(1), str(folder)
        )
        return [f"{start}/{name}" for name in folder.names()], written_df.count()

    parallelism = spark.sparkContext.defaultParallelism
    results = map_concurrently(
        spark, concatenate_group, range(0, len(sorted_names), each), parallelism
    )
    return [name for names, _count in results for name in names], sum(
        count for _, count in results
    )


def _in_files(rows: DataFrame, count: int, key: str) -> DataFrame:
    """Repartition into ``count`` partitions, range-partitioned and sorted by ``key`` if present.

    A hash of the source file and row index salts the key, so a hot key can span several files.
    """
    if key not in rows.columns:
        return rows.repartition(count)
    salt = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("origin")
    salted_df = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), salt)
    sorted_df = salted_df.repartitionByRange(
        count, "key", "origin"
    ).sortWithinPartitions("key")
    return sorted_df.select("row.*")


def _apply_journal(spark: SparkSession, root: StoragePath) -> None:
    """Complete the journal's pending file moves, if any. Idempotent, even after a partial run."""
    journal_file = root / COMPACTION_JOURNAL
    if not journal_file.exists():
        return
    journal = json.loads(journal_file.read_text())
    work = root / STAGING_DIR / journal["run"]
    archive_moves, publish_moves = [], []
    for partition, old_files, new_files, _row_count in journal["exchanges"]:
        folder = _join_path(root, partition)
        for start in range(0, len(old_files), _MAX_CONCURRENT_MOVES):
            batch = old_files[start : start + _MAX_CONCURRENT_MOVES]
            archive_moves.append((folder, batch, _join_path(work / "old", partition)))
        for *subfolders, name in (name.split("/") for name in new_files):
            publish_moves.append(
                (
                    _join_path(work / "new", [*partition, "files", *subfolders]),
                    [name],
                    folder,
                )
            )
    for moves in (archive_moves, publish_moves):
        map_concurrently(spark, lambda move: StoragePath.move_files(*move), moves)
    journal_file.move_to(work / "done.json")


def _join_path(folder: StoragePath, segments: Iterable[str]) -> StoragePath:
    return reduce(truediv, segments, folder)
