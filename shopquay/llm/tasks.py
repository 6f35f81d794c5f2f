"""Helpers for running NumPy and Arrow code in Spark tasks and aggregating the results."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shopquay.llm.texts import TextBatch, iter_slabs
from shopquay.sources.storage import StoragePath
from shopquay.workspace import new_scratch_path

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 1 << 23
TASKS_PER_SUM = 1_024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "shopquay-modules.zip"
_BLOCK_CELLS = 1 << 15
_BLOCK_SCHEMA = "start bigint, cells binary"


def sanitize_text(column: Column | str) -> Column:
    """Cast a column to string, repairing invalid UTF-8 and replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def map_arrays(
    func: Callable[..., pa.Array],
    column: Column,
    return_type: pa.DataType,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF that returns one ``return_type`` value per row.

    Any ``extra_cols`` are passed to ``func`` as additional arguments.
    """

    def apply(*values: pa.Array) -> pa.Array:
        return func(*values)

    _prepare_session(SparkSession.active())
    return F.arrow_udf(apply, from_arrow_type(return_type))(column, *extra_cols)


def map_texts(
    func: Callable[[TextBatch], pa.Array | list],
    column: Column | str,
    return_type: pa.DataType,
) -> Column:
    """Like :func:`map_arrays`, but pass ``func`` cache-sized text batches. Nulls become empty."""

    def apply(strings: pa.Array) -> pa.Array:
        chunks = [pa.array(func(batch), return_type) for batch in iter_slabs(strings)]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return map_arrays(apply, sanitize_text(column), return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def aggregate_array(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: DTypeLike = np.int64,
) -> np.ndarray:
    """Sum an array of fixed ``shape`` over all rows; ``add_batch(acc, batch)`` updates it in place.

    Each task computes a partial sum and splits it into blocks. Blocks are tree-aggregated, first
    within groups of ``TASKS_PER_SUM`` tasks and then across groups, so even a million tasks send
    only about a thousand rows to any one key. Only the final array is collected to the driver.
    """

    def sum_rows(batches: Batches) -> Batches:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(acc, batch)
        for start in range(0, acc.size, _BLOCK_CELLS):
            cells = acc.reshape(-1)[start : start + _BLOCK_CELLS]
            if cells.any():
                yield _compress_block(start, cells)

    def sum_blocks(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, cells in zip(
                batch["start"].to_pylist(), batch["cells"], strict=True
            ):
                sums[start] = sums.get(start, 0) + _decompress_block(
                    cells.as_py(), dtype
                )
        yield from (_compress_block(start, cells) for start, cells in sums.items())

    task_group = F.floor(F.spark_partition_id() / TASKS_PER_SUM)
    blocks_df = map_batches(df, sum_rows, _BLOCK_SCHEMA).withColumn("team", task_group)
    for keys in (["start", "team"], ["start"]):
        blocks_df = map_batches(blocks_df.repartition(*keys), sum_blocks, _BLOCK_SCHEMA)
    result = np.zeros(shape, dtype)
    for start, cells in blocks_df.collect():
        result.reshape(-1)[start : start + _BLOCK_CELLS] = _decompress_block(
            cells, dtype
        )
    return result


def _compress_block(start: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"start": [start], "cells": [pa.compress(cells, "zstd", asbytes=True)]}
    )


def _decompress_block(cells: bytes, dtype: DTypeLike) -> np.ndarray:
    return np.frombuffer(pa.input_stream(pa.py_buffer(cells), "zstd").read(), dtype)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and cap Arrow batches at ``BATCH_BYTES`` unless a limit is already set.

    The cap is needed because each task holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once, unless it was imported from an archive."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        StoragePath(spark, new_scratch_path(spark, "modules")) / _ARCHIVE_NAME
    )
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri)
