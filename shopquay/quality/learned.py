"""Range checks with bounds learned from each vendor's historical trips."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.functions.times import WEEK, to_micros
from shopquay.operators.counting import max_key
from shopquay.operators.scans import with_previous_total
from shopquay.quality.checks import BETWEEN
from shopquay.workspace import ScratchDir

MEASURED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "congestion_surcharge",
)
LOW_PERCENT, HIGH_PERCENT = 1, 99
DRIFT_PERCENT = 10

_SERIES_KEYS = ("vendor_id", "column_name")


def learn_ranges(
    trips_df: DataFrame,
    columns: Sequence[str] = MEASURED_COLUMNS,
    recent_period: timedelta = WEEK,
) -> DataFrame:
    """Learn bounds per vendor and column from history, and validate the trips in ``recent_period``.

    The bounds are the exact 1st and 99th percentiles of the history, ignoring nulls and NaN.
    A series is flagged as ``drifted`` if over 10% of its recent values are out of range. Values are
    pre-aggregated and long series are ranked in slices, so no vendor is sorted in a single task.
    """
    scratch = ScratchDir(trips_df.sparkSession, "learned-ranges")
    series_key = F.struct(*_SERIES_KEYS)
    counts_df = scratch.save(_value_counts(trips_df, columns, recent_period))
    totals_df = counts_df.groupBy(series_key.alias("series")).agg(
        F.sum("history").alias("history_count")
    )
    totals_lookup_df = scratch.save_counted(
        totals_df.where(F.col("history_count") > 0)
    ).lookup()
    ranked_df = with_previous_total(
        counts_df, _SERIES_KEYS, ["value"], F.col("history"), "history_below"
    )

    meets_lower_bound = F.col("history_below") + F.col(
        "history"
    ) >= _percentile_position(LOW_PERCENT)
    meets_upper_bound = F.col("history_below") < _percentile_position(HIGH_PERCENT)
    in_range = meets_lower_bound & meets_upper_bound
    has_drifted = F.col("violation_count") * 100 > F.col("recent_count") * DRIFT_PERCENT
    return (
        ranked_df.join(totals_lookup_df, series_key == F.col("series"))
        .groupBy(*_SERIES_KEYS, "history_count")
        .agg(
            F.min(F.when(in_range, F.col("value"))).alias("min_value"),
            F.max(F.when(in_range, F.col("value"))).alias("max_value"),
            F.sum("recent").alias("recent_count"),
            F.sum(F.when(in_range, 0).otherwise(F.col("recent"))).alias(
                "violation_count"
            ),
        )
        .withColumn("drifted", has_drifted)
    )


def ranges_to_definitions(ranges_df: DataFrame, table_name: str = "trips") -> DataFrame:
    """Convert learned ranges to check definitions, one ``learned_vendor_<id>`` suite per vendor.

    Each check applies only to its vendor's rows. Its id is a hash of the table, vendor and column.
    """
    vendor_id = F.col("vendor_id").cast("string")
    suite_name = F.concat(
        F.lit("learned_vendor_"), F.coalesce(vendor_id, F.lit("unknown"))
    )
    return ranges_df.select(
        F.xxhash64(F.lit(table_name), suite_name, "column_name").alias("check_id"),
        suite_name.alias("suite_name"),
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.lit(BETWEEN).alias("kind"),
        "min_value",
        "max_value",
        F.lit("vendor_id").alias("batch_column"),
        vendor_id.alias("batch_value"),
    )


def _value_counts(
    trips_df: DataFrame, columns: Sequence[str], recent_period: timedelta
) -> DataFrame:
    """Count the historical and recent occurrences of each value per vendor and column."""
    pickup_micros = F.unix_micros("pickup_datetime")
    is_recent = pickup_micros > (max_key(trips_df, pickup_micros) or 0) - to_micros(
        recent_period
    )
    measures = [F.col(name).cast("double") for name in columns]
    return (
        trips_df.where(pickup_micros.isNotNull())
        .select("vendor_id", is_recent.alias("is_recent"), *measures)
        .unpivot(["vendor_id", "is_recent"], list(columns), "column_name", "value")
        .dropna(subset=["value"])
        .groupBy(*_SERIES_KEYS, "value")
        .agg(
            F.count_if(~F.col("is_recent")).alias("history"),
            F.count_if("is_recent").alias("recent"),
        )
    )


def _percentile_position(percent: int) -> Column:
    """Return the nearest-rank position of a percentile: ``ceil(history_count * percent / 100)``."""
    return F.call_function("div", F.col("history_count") * percent + 99, F.lit(100))
