"""Daily volume and invalid trip rate per vendor, compared with the prior week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopquay.functions.times import utc_date
from shopquay.quality.checks import Suite
from shopquay.quality.suites import TRIP_SUITE

PRIOR_DAYS = 7


def compute_daily_trend(trips_df: DataFrame, suite: Suite = TRIP_SUITE) -> DataFrame:
    """Return one row per vendor and UTC date from its first to its last pickup, zero-filling gaps.

    A row is bad if it violates ``suite``. ``prior_rows`` and ``prior_bad_share`` cover the previous
    seven days. Shares are null when the row count is zero. Trips with no pickup time are excluded.
    The windows run over daily aggregates, so they are unaffected by vendor skew.
    """
    daily_df = (
        trips_df.where(F.col("pickup_datetime").isNotNull())
        .groupBy("vendor_id", utc_date("pickup_datetime").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(suite.violated()).alias("bad_rows"),
        )
    )
    vendor_window = Window.partitionBy("vendor_id")
    gap_days = F.datediff(F.lead("day").over(vendor_window.orderBy("day")), "day") - 1
    has_trips = F.col("days_later") == 0
    gap_filled_df = (
        daily_df.withColumn("silent_days", F.coalesce(gap_days, F.lit(0)))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), "silent_days")))
        .select(
            "vendor_id",
            F.date_add("day", "days_later").alias("pickup_date"),
            F.when(has_trips, F.col("row_count")).otherwise(0).alias("row_count"),
            F.when(has_trips, F.col("bad_rows")).otherwise(0).alias("bad_rows"),
        )
    )
    trailing_window = vendor_window.orderBy("pickup_date").rowsBetween(-PRIOR_DAYS, -1)
    prior_rows = F.coalesce(F.sum("row_count").over(trailing_window), F.lit(0))
    return gap_filled_df.select(
        "vendor_id",
        "pickup_date",
        "row_count",
        "bad_rows",
        F.try_divide("bad_rows", "row_count").alias("bad_share"),
        prior_rows.alias("prior_rows"),
        F.try_divide(F.sum("bad_rows").over(trailing_window), prior_rows).alias(
            "prior_bad_share"
        ),
    )
