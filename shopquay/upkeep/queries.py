"""Audit and repair queries over a directory of Parquet tables. The input is never modified."""

from __future__ import annotations

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.schemas import CUSTOMER_COLUMNS
from shopquay.sources.files import ParquetFolder, read_parquet, read_table
from shopquay.sources.jdbc import JdbcConfig, get_jdbc_config
from shopquay.sources.keyed import DataFrameSource
from shopquay.upkeep.audit import (
    compare_blocks,
    find_key_gaps,
    reconstruct_load_history,
    reconcile,
)
from shopquay.workspace import new_scratch_path


def source_landed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer id that is missing, pending, deleted, stale or duplicated."""
    return reconcile(*_read_source_and_landed(spark, data_dir))


def landed_block_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which blocks of 256 customer ids differ between the source and landed tables."""
    return compare_blocks(*_read_source_and_landed(spark, data_dir))


def landed_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load runs of the landed table, with the gaps and overlaps between them."""
    return reconstruct_load_history(read_table(spark, data_dir, "ecommerce_landed"))


def landed_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the landed ids, with the number of source rows in each gap."""
    return find_key_gaps(*_read_source_and_landed(spark, data_dir))


def _read_source_and_landed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ecommerce"), read_table(
        spark, data_dir, "ecommerce_landed"
    )
