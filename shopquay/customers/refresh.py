"""Incremental refresh of the customer age histogram from newly loaded rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.customers.ages import age_group
from shopquay.functions.times import timestamp_literal, to_micros, utc_week
from shopquay.sources.files import ParquetFolder, overwrite_partitions
from shopquay.sources.storage import StoragePath
from shopquay.workspace import ScratchDir

_HISTORY_SCHEMA = (
    "week_start date, age_group string, added_count bigint, customer_count bigint"
)


def refresh_histogram(customers: DataFrame, path: str) -> list[date]:
    """Write one cumulative histogram per UTC week of ``loaded_at`` and return the refreshed weeks.

    Each week adds its rows to the previous stored week's counts and overwrites its own partition,
    so the refresh is idempotent. The latest stored week is recomputed because it may have been
    incomplete; rows loaded before that week are not read.
    """
    spark = customers.sparkSession
    stored_weeks = [
        date.fromisoformat(name.split("=")[1])
        for name in StoragePath(spark, path).names()
    ]
    if stored_weeks:
        customers = customers.where(
            F.col("loaded_at")
            >= timestamp_literal(to_micros(stored_weeks[-1] - date(1970, 1, 1)))
        )
    grouped = customers.groupBy(utc_week("loaded_at").alias("week_start"), age_group())

    with ScratchDir(spark, "histogram-refresh") as scratch:
        added_df = scratch.save(grouped.agg(F.count("*").alias("added_count")))
        weeks = added_df.agg(F.sort_array(F.collect_set("week_start"))).first()[0]
        for week in weeks:
            prev_week = max(
                (w for w in (*stored_weeks, *weeks) if w < week), default=None
            )
            prev_df = read_histogram_history(spark, path).where(
                F.col("week_start") == prev_week
            )
            overwrite_partitions(
                _accumulate_weekly_counts(prev_df, added_df, week), path, ["week_start"]
            )
    return weeks


def read_histogram_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all weekly histograms, with their ``added_count`` and cumulative ``customer_count``."""
    return ParquetFolder(spark, path).read(StructType.fromDDL(_HISTORY_SCHEMA))


def _accumulate_weekly_counts(
    prev_df: DataFrame, added_df: DataFrame, week: date
) -> DataFrame:
    current_df = added_df.where(F.col("week_start") == week)
    return (
        current_df.withColumn("customer_count", F.col("added_count"))
        .unionByName(prev_df.withColumn("added_count", F.lit(0)))
        .groupBy("age_group")
        .agg(*[F.sum(name).alias(name) for name in ("added_count", "customer_count")])
        .withColumn("week_start", F.lit(week))
    )
