"""The interface that ingestion targets must implement."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopquay.functions.times import utc_date
from shopquay.sources.files import ParquetFolder


class Target(Protocol):
    """An ingestion target: a Parquet directory or a catalog table."""

    def exists(self) -> bool:
        """Return whether the target has been written."""

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the target, selecting only the columns in ``schema`` if given."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the target with ``df`` and return the number of rows written."""

    def append(self, df: DataFrame) -> int:
        """Append ``df`` to the target and return the number of rows written."""


def date_partitioned_target(
    spark: SparkSession, path: str, time_column: str
) -> ParquetFolder:
    """Return a target partitioned by ``event_date``, the UTC date of ``time_column``.

    Appends add files only to the affected partitions, so late-arriving rows go to their own date.
    """
    return ParquetFolder(spark, path, {"event_date": utc_date(time_column)})
