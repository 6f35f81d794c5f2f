"""Approximate active user counts over any date range, using daily HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.functions.times import utc_date
from shopquay.operators.sketches import aggregate_sketches

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_WEEK_DAYS = 7


def build_daily_summaries(events: DataFrame) -> DataFrame:
    """Return one row per UTC ``event_date`` with its ``event_count`` and ``users`` HLL sketch."""
    # The sketch ignores empty strings, so hash the user id to count the empty id too.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_CONFIG_K)
    dated_df = events.withColumn("event_date", utc_date("event_time"))
    summaries = aggregate_sketches(
        dated_df, ["event_date"], user_sketch, F.hll_union_agg
    )
    return summaries.withColumnsRenamed({"sketch": "users", "row_count": "event_count"})


def active_users(summaries: DataFrame) -> DataFrame:
    """Estimate ``daily_users`` and trailing seven-day ``weekly_users`` for each date."""
    is_same_day = F.col("days_later") == 0
    return (
        summaries.withColumn("days_later", F.explode(F.lit(list(range(_WEEK_DAYS)))))
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("event_count"))).alias("event_count"),
            _estimate_distinct_users(F.when(is_same_day, F.col("users"))).alias(
                "daily_users"
            ),
            _estimate_distinct_users(F.col("users")).alias("weekly_users"),
        )
        .where(F.col("event_count").isNotNull())
    )


def estimate_users_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct active users from ``start_date`` to ``end_date``, inclusive."""
    in_range_df = summaries.where(F.col("event_date").between(start_date, end_date))
    return in_range_df.agg(_estimate_distinct_users(F.col("users"))).first()[0]


def _estimate_distinct_users(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))
