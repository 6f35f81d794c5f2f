"""Readers and writers for Parquet datasets and CSV reports."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.session import get_parallelism
from shopquay.sources.storage import StoragePath

# While this file exists in a dataset, an unfinished compaction has hidden some rows from readers.
COMPACTION_JOURNAL = "_compaction.json"
# Placeholder values for an empty partition, so that readers can infer the partition column's type.
_PARTITION_PLACEHOLDERS = {"date": "1970-01-01", "string": "none"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``; it may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the table ``name`` from ``data_dir``.

    ``spread`` repartitions a single-file table, which may be one row group and so run as one task.
    Use it when per-row processing costs far more than the shuffle.
    """
    path = table_path(data_dir, name)
    df = read_parquet(spark, path)
    if spread and StoragePath(spark, path).is_file():
        return df.repartition(get_parallelism(spark))
    return df


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    merge_schemas: bool = False,
) -> DataFrame:
    """Read a Parquet dataset.

    If ``schema`` is omitted, it is inferred from one file, or from all files with
    ``merge_schemas``. Columns missing from a file are read as null.
    """
    require_no_pending_compaction(spark, path)
    reader = spark.read.option("mergeSchema", merge_schemas)
    return (reader.schema(schema) if schema else reader).parquet(path)


def require_no_pending_compaction(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is a dataset, or a partition of one, with an unfinished compaction."""
    directory = path.rstrip("/")
    if (StoragePath(spark, directory) / COMPACTION_JOURNAL).exists():
        raise RuntimeError(
            f"A compaction of {directory} is under way, or must be run again"
        )
    parent, _sep, name = directory.rpartition("/")
    if parent and "=" in name:
        require_no_pending_compaction(spark, parent)


def get_partition_columns(rows: DataFrame) -> list[str]:
    """Infer the partition columns of the dataset behind ``rows`` from an input file path."""
    dirs = [part for file in rows.inputFiles()[:1] for part in file.split("/")[:-1]]
    levels = takewhile(lambda part: "=" in part, reversed(dirs))
    return [
        name for part in levels if (name := part.partition("=")[0]) in rows.columns
    ][::-1]


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a Parquet dataset to ``path`` in ``"overwrite"`` or ``"append"`` mode."""
    if mode == "append":
        require_no_pending_compaction(rows.sparkSession, path)
    rows.write.options(**isolated_write_options()).parquet(
        path, mode, list(partition_by) or None
    )
    if (
        partition_by
        and mode == "overwrite"
        and not StoragePath(rows.sparkSession, path).any_name()
    ):
        # Spark writes no files for an empty partitioned dataset, so its schema would be lost.
        types = dict(rows.dtypes)
        dirs = [
            f"{name}={_PARTITION_PLACEHOLDERS.get(types[name], 0)}"
            for name in partition_by
        ]
        empty_df = rows.sparkSession.read.schema(
            rows.drop(*partition_by).schema
        ).parquet()
        empty_df.write.parquet("/".join([path, *dirs]))


def write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``rows`` and read it back."""
    write_parquet(rows, path, partition_by=partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    require_no_pending_compaction(rows.sparkSession, path)
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, "overwrite", list(partition_by))


def isolated_write_options() -> dict[str, str]:
    """Return write options that prevent committing stale task output from a killed job.

    Hadoop's output committer commits every finished task under ``_temporary/<attempt>``, and all
    jobs default to attempt 0. Static mode is also pinned so overwrites replace the whole dataset.
    """
    return {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1)),
        "partitionOverwriteMode": "static",
    }


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call ``write_fn(rows)`` and return the number of rows written, without a second pass."""
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def write_csv_report(
    rows: DataFrame, path: str, order: Sequence[Column | str] = ()
) -> None:
    """Overwrite ``path`` with one CSV file, including a header. Meant for fixed-size aggregates."""
    report_df = rows.repartition(1)
    (report_df.sortWithinPartitions(*order) if order else report_df).write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv_report(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a report written by :func:`write_csv_report`."""
    return spark.read.csv(
        path, schema, header=True, escape='"', multiLine=True, mode="FAILFAST"
    )


@dataclass(frozen=True)
class ParquetFolder:
    """An ingestion sink backed by a Parquet directory.

    ``partitions`` maps each partition column name to the expression that computes it.
    Disable ``rebalance`` to avoid a shuffle if each task already writes to few partitions.
    """

    spark: SparkSession
    path: str
    partitions: Mapping[str, Column] = field(default_factory=dict)
    rebalance: bool = True

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether the dataset path exists."""
        return StoragePath(self.spark, self.path).exists()

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the dataset. A ``schema`` selects columns and makes a missing path read as empty."""
        if not schema:
            return read_parquet(self.spark, self.path, merge_schemas=True)
        require_no_pending_compaction(self.spark, self.path)
        paths = [self.path] if self.exists() else []
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if df.columns == schema.names else df.to(schema.toNullable())

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the dataset with ``rows`` and return the number of rows written."""
        return self._write(rows, "overwrite")

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` without changing existing files and return the number of rows written."""
        self._require_same_layout()
        return self._write(rows, "append")

    def _require_same_layout(self) -> None:
        """Reject mixed layouts, as Spark silently skips files next to partition directories."""
        name = StoragePath(self.spark, self.path).any_name()
        existing_partition_col = (
            name.partition("=")[0] if name and "=" in name else None
        )
        if name and existing_partition_col != next(iter(self.partitions), None):
            raise ValueError(
                f"{self} holds {name!r}, so it is not partitioned like this load"
            )

    def _write(self, rows: DataFrame, mode: str) -> int:
        partition_cols = list(self.partitions)
        if partition_cols:
            rows = rows.withColumns(dict(self.partitions))
            if self.rebalance:
                # Rebalancing yields one file per small partition and splits large ones among tasks.
                rows = rows.hint("rebalance", *partition_cols)
        return write_and_count(
            rows, lambda df: write_parquet(df, self.path, mode, partition_cols)
        )
