"""Daily and weekly traffic reports. Each uses map-side aggregation to reduce shuffle volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopquay.events.types import ADD_TO_CART, CLICK, PURCHASE, VIEW, is_event_type
from shopquay.functions.times import utc_date, utc_week
from shopquay.operators.groups import top_per_group

TOP_PRODUCTS = 10

_ACTION_COUNTS = {
    "view_count": VIEW,
    "click_count": CLICK,
    "cart_count": ADD_TO_CART,
    "purchase_count": PURCHASE,
}


def aggregate_daily_traffic(events: DataFrame) -> DataFrame:
    """Count events, exact distinct users and each event type per UTC date and device.

    A null device marks the subtotal across all devices.
    """
    normalized_df = events.select(
        utc_date("event_time").alias("event_date"),
        F.lower("device").alias("device"),
        F.lower("event_type").alias("action"),
        "user_id",
    )
    grouping_sets = [["event_date", "device"], ["event_date"]]
    return normalized_df.groupingSets(grouping_sets, "event_date", "device").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("user_count"),
        *[
            F.count_if(F.col("action") == action).alias(name)
            for name, action in _ACTION_COUNTS.items()
        ],
    )


def get_top_products(events: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return the most purchased products per UTC date; break ties by most views, then lowest id."""
    counts = (
        events.where(is_event_type(PURCHASE) | is_event_type(VIEW))
        .groupBy(utc_date("event_time").alias("event_date"), "product_id")
        .agg(
            F.count_if(is_event_type(PURCHASE)).alias("purchase_count"),
            F.count_if(is_event_type(VIEW)).alias("view_count"),
        )
        .where(F.col("purchase_count") > 0)
    )
    order_by = [F.desc("purchase_count"), F.desc("view_count"), "product_id"]
    return top_per_group(counts, ["event_date"], order_by, top_n).select(
        "event_date", "rank_no", "product_id", "purchase_count", "view_count"
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute retention ``week_no`` weeks later for the cohort first seen in each UTC week."""
    # The collected set is bounded: at most one entry per calendar week for each user.
    user_weeks = events.groupBy("user_id").agg(
        F.collect_set(utc_week("event_time")).alias("weeks")
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
