"""Run the data quality jobs on a directory of Parquet tables, writing to scratch paths."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from shopquay.quality.landing import land_passing_batches, land_passing_rows
from shopquay.quality.learned import learn_ranges, ranges_to_definitions
from shopquay.quality.profile import profile_columns
from shopquay.quality.saved import save_checks, suite_to_definitions, run_saved_checks
from shopquay.quality.suites import TRIP_SUITE
from shopquay.quality.trend import compute_daily_trend
from shopquay.quality.validation import all_passed, list_batches, validate
from shopquay.schemas import CUSTOMER_COLUMNS
from shopquay.sources.files import ParquetFolder, read_table, write_and_read
from shopquay.workspace import new_scratch_path

logger = logging.getLogger(__name__)

CHECKED_TABLES = ("trips", "ecommerce", "clickstream")


def validation_batches(
    spark: SparkSession, data_dir: str, batch_column: str = "vendor_id"
) -> DataFrame:
    """Split the trips by ``batch_column`` and return each batch's row count."""
    return list_batches(read_table(spark, data_dir, "trips"), batch_column)


def vendor_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip suite on each vendor's batch, save the suite and report, and return the report."""
    base_path = new_scratch_path(spark, "validation")
    save_checks(suite_to_definitions(spark, TRIP_SUITE, "trips"), f"{base_path}/suites")
    trips_df = read_table(spark, data_dir, "trips")
    report_df = write_and_read(
        validate(trips_df, TRIP_SUITE, "vendor_id"), f"{base_path}/report"
    )
    logger.info(
        "Suite %s %s", TRIP_SUITE.name, "passed" if all_passed(report_df) else "failed"
    )
    return report_df


def saved_suite_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every check in the ``check_suites`` table, then write and return the report."""
    tables = {name: read_table(spark, data_dir, name) for name in CHECKED_TABLES}
    report_df = run_saved_checks(read_table(spark, data_dir, "check_suites"), tables)
    return write_and_read(report_df, new_scratch_path(spark, "suite-report"))


def vendor_gated_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trips of vendors whose entire batch passes the trip suite."""
    base_path = new_scratch_path(spark, "gated")
    trips_df = read_table(spark, data_dir, "trips")
    land_passing_batches(
        trips_df, TRIP_SUITE, "vendor_id", f"{base_path}/trips", f"{base_path}/report"
    )
    logger.info(
        "Rejected vendors and their failed checks are listed in %s/report", base_path
    )
    return ParquetFolder(spark, f"{base_path}/trips").read(trips_df.schema)


def trips_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid trips, quarantine the rest, and return all stored rows with their failed columns."""
    trips_df = read_table(spark, data_dir, "trips")
    return land_passing_rows(trips_df, TRIP_SUITE, new_scratch_path(spark, "trips"))


def landed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each customer column of the landed table."""
    customers_df = read_table(spark, data_dir, "ecommerce_landed")
    return profile_columns(customers_df.select(*CUSTOMER_COLUMNS))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's daily volume and invalid trip rate alongside the prior week's."""
    return compute_daily_trend(read_table(spark, data_dir, "trips"))


def learned_range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each vendor's value ranges, validate the latest week, and save the ranges as suites."""
    base_path = new_scratch_path(spark, "learned-ranges")
    ranges_df = write_and_read(
        learn_ranges(read_table(spark, data_dir, "trips")), f"{base_path}/report"
    )
    save_checks(ranges_to_definitions(ranges_df), f"{base_path}/suites")
    return ranges_df
