"""Mergeable sketch aggregations over a whole table or a few large groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FAN_IN = 512


def aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketch_agg: Column,
    merge_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the ``sketch`` and exact ``row_count`` for each non-empty group.

    A plain aggregation shuffles all of a group's partial sketches to one task. This tree aggregation
    merges those of adjacent partitions first, keeping the final merge small with many partitions.
    """
    return (
        df.withColumn("_branch", F.floor(F.spark_partition_id() / _FAN_IN))
        .groupBy(*keys, "_branch")
        .agg(sketch_agg.alias("sketch"), F.count("*").alias("row_count"))
        .groupBy(*keys, F.lit(True).alias("_root"))
        .agg(
            merge_fn(F.col("sketch")).alias("sketch"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("_root")
    )


def integer_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, ranks: Sequence[float], size: int
) -> DataFrame:
    """Return the ``quantiles`` of ``column`` at ``ranks`` and the non-null ``row_count`` per group.

    The KLL sketch is exact up to ``size`` values; beyond that its rank error is about ``3 / size``.
    It returns actual input values with full 64-bit precision, unlike quantiles over doubles.
    """
    sketches_df = aggregate_sketches(
        df.dropna(subset=column),
        keys,
        F.kll_sketch_agg_bigint(column, size),
        lambda sketch: F.kll_merge_agg_bigint(sketch, size),
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(ranks)))
    return sketches_df.select(*keys, quantiles.alias("quantiles"), "row_count")
