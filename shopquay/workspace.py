"""Shared scratch space for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopquay.operators import joins
from shopquay.sources.files import write_and_count
from shopquay.sources.storage import StoragePath

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A cluster must name one. A session on a single machine that names none gets a temporary folder,
    which lasts until the process ends.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="shopquay-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    spark.sparkContext.setCheckpointDir(Path(temp_dir.name).as_uri())
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid4().hex}"


class CountedDataFrame(NamedTuple):
    """A DataFrame and its exact row count."""

    rows: DataFrame
    size: int

    def lookup(self) -> DataFrame:
        """Return the DataFrame for use in a join, broadcasting it only if it is small."""
        return joins.broadcast_if_small(self.rows, self.size)

    def attach(self, fact_df: DataFrame, key: str) -> DataFrame:
        """Join to ``fact_df``, using a broadcast join if ``rows`` is small, else a salted join.

        ``rows`` must have one row per ``key``.
        """
        if self.size <= joins.BROADCAST_ROWS:
            return fact_df.join(self.lookup(), key)
        return joins.salted_join(fact_df, self.rows, key)


class ScratchDir:
    """A private scratch directory, removed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, get_shared_dir(spark)).new_child(label)

    def save(
        self, rows: DataFrame, parquet_options: Mapping | None = None
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet and read it back, truncating its lineage."""
        path = self._new_path()
        rows.write.options(**(parquet_options or {})).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_counted(self, rows: DataFrame) -> CountedDataFrame:
        """Materialize ``rows`` like :meth:`save`, counting them during the write."""
        path = self._new_path()
        row_count = write_and_count(rows, lambda df: df.write.parquet(path))
        return CountedDataFrame(
            self._spark.read.schema(rows.schema).parquet(path), row_count
        )

    def _new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` with :meth:`ScratchDir.save`, keeping the files for later lazy reads."""
    return ScratchDir(rows.sparkSession, label).save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
