"""Ingestion jobs that use a directory of Parquet tables in place of the source database.

Queries that write data use a new scratch directory and return the results read back from it.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.ingest.backlog import plan_next_runs
from shopquay.ingest.ranges import DEFAULT_NUM_RANGES, compute_balanced_ranges
from shopquay.ingest.snapshot import (
    ValidatedSnapshot,
    ingest_snapshot,
    ingest_validated_snapshots,
)
from shopquay.quality.suites import EVENT_SUITE, TRIP_SUITE
from shopquay.sources.catalog import DEFAULT_NAMESPACE, CatalogTable
from shopquay.sources.files import ParquetFolder, read_table
from shopquay.sources.keyed import DataFrameSource
from shopquay.sources.literals import from_rows
from shopquay.workspace import new_scratch_path

_VALIDATED_SNAPSHOT_REPORT_SCHEMA = (
    "table_name string, row_count bigint, failed_checks int, violation_count bigint, "
    "published boolean, landed_rows bigint"
)


def clickstream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full snapshot of the clickstream to Parquet and read it back."""
    target = ParquetFolder(spark, new_scratch_path(spark, "clickstream"))
    ingest_snapshot(DataFrameSource(read_table(spark, data_dir, "clickstream")), target)
    return target.read()


def catalog_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    namespace: str = DEFAULT_NAMESPACE,
    table: str = "clickstream",
) -> DataFrame:
    """Load the clickstream into a catalog table, overwrite it with a second load and read it back."""
    source = DataFrameSource(read_table(spark, data_dir, "clickstream"))
    target = CatalogTable(
        spark, table, namespace, warehouse=new_scratch_path(spark, "warehouse")
    )
    for _ in range(2):
        ingest_snapshot(source, target)
    return target.read()


def validated_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the clickstream and trips, reporting validation and publish status per table."""
    base_path = new_scratch_path(spark, "validated")
    snapshots = {
        name: ValidatedSnapshot(
            DataFrameSource(read_table(spark, data_dir, name)),
            f"{base_path}/{name}",
            suite,
        )
        for name, suite in {"clickstream": EVENT_SUITE, "trips": TRIP_SUITE}.items()
    }
    results = ingest_validated_snapshots(snapshots.values())
    report = [
        (
            name,
            result.row_count,
            len(result.failed_checks),
            sum(result.violations.values()),
            result.passed,
            ParquetFolder(spark, snapshot.path).read(snapshot.source.schema).count(),
        )
        for (name, snapshot), result in zip(snapshots.items(), results, strict=True)
    ]
    return from_rows(spark, report, _VALIDATED_SNAPSHOT_REPORT_SCHEMA)


def database_extract_after_mark(
    spark: SparkSession, data_dir: str, num_extracts: int = 3
) -> DataFrame:
    """Extract the full clickstream in consecutive key ranges, labeled by ``extract_no``."""
    source = DataFrameSource(read_table(spark, data_dir, "clickstream"))
    bounds = [None, *source.key_span("id").cuts(num_extracts), None]
    extract_dfs = [
        source.read_range("id", lower_bound, upper_bound).withColumn(
            "extract_no", F.lit(extract_no)
        )
        for extract_no, (lower_bound, upper_bound) in enumerate(
            pairwise(bounds), start=1
        )
    ]
    return reduce(lambda acc, df: acc.unionByName(df), extract_dfs)


def resume_from_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next incremental run for each ingested copy of the customer table."""
    watermark_files_df = read_table(spark, data_dir, "load_marks")
    return plan_next_runs(watermark_files_df, read_table(spark, data_dir, "ecommerce"))


def balanced_extract_ranges(
    spark: SparkSession, data_dir: str, num_ranges: int = DEFAULT_NUM_RANGES
) -> DataFrame:
    """Split the clickstream IDs into ranges with nearly equal row counts."""
    return compute_balanced_ranges(
        read_table(spark, data_dir, "clickstream"), "id", num_ranges
    )
