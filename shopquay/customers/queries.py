"""Customer analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopquay.customers import ages, changes, segment
from shopquay.customers.duplicates import find_duplicates
from shopquay.customers.refresh import read_histogram_history, refresh_histogram
from shopquay.sources.files import read_table
from shopquay.workspace import new_scratch_path


def customer_segment(
    spark: SparkSession,
    data_dir: str,
    occupation: str = segment.DEFAULT_SEGMENT.occupation,
    min_income: int = segment.DEFAULT_SEGMENT.min_income,
) -> DataFrame:
    """Select the segment: by default, high-income businessmen with a car and a phone number."""
    landed_df = read_table(spark, data_dir, "ecommerce_landed")
    return segment.select_segment(landed_df, segment.Segment(occupation, min_income))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all landed customers per age group, youngest group first."""
    histogram = ages.count_age_groups(read_table(spark, data_dir, "ecommerce_landed"))
    return ages.sort_by_age_group(histogram).select(
        ages.age_group_order().alias("sort_order"), "*"
    )


def incremental_histogram_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the age histogram incrementally and return its state after each week's loads."""
    path = new_scratch_path(spark, "histogram")
    refresh_histogram(read_table(spark, data_dir, "ecommerce_landed"), path)
    return read_histogram_history(spark, path)


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate income percentiles of the landed customers per age group."""
    return ages.income_quantiles(read_table(spark, data_dir, "ecommerce_landed"))


def stratified_customer_preview(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of 20 customers per age group."""
    return ages.sample_by_age_group(read_table(spark, data_dir, "ecommerce"), seed=seed)


def segment_condition_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed customers that satisfy each of the segment's five conditions."""
    return segment.condition_breakdown(read_table(spark, data_dir, "ecommerce_landed"))


def segment_by_age_and_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and campaign prospects by age group and occupation, with subtotals."""
    return segment.aggregate_prospects_by_age_and_occupation(
        read_table(spark, data_dir, "ecommerce")
    )


def segment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment size for every occupation at ten income thresholds."""
    return segment.sweep_income_thresholds(read_table(spark, data_dir, "ecommerce"))


def segment_membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that moved a customer into or out of the segment."""
    customers = read_table(spark, data_dir, "ecommerce")
    return changes.find_membership_changes(
        customers, read_table(spark, data_dir, "ecommerce_changes")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history (SCD Type 2), with each state's start and end change ids."""
    customers = read_table(spark, data_dir, "ecommerce")
    return changes.build_state_history(
        customers, read_table(spark, data_dir, "ecommerce_changes")
    )


def change_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the stored customer table and return the current customers."""
    table = changes.get_customer_table(spark, new_scratch_path(spark, "customers"))
    table.replace(
        changes.build_initial_states(read_table(spark, data_dir, "ecommerce"))
    )
    changes.merge_changes(table, read_table(spark, data_dir, "ecommerce_changes"))
    return changes.read_current_customers(table)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who previously signed up under a smaller id."""
    return find_duplicates(read_table(spark, data_dir, "ecommerce"))
