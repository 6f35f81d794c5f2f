"""Running aggregates (prefix scans) for groups that are too large for one task.

A window function sorts each group in a single task. Here a hot group is range-partitioned into
slices instead. Each slice is aggregated, a window over those few aggregates gives each slice its
initial value, and the slices are then scanned in parallel.

The input is read several times, so it should be a narrow scan or a materialised table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopquay.operators.skew import SkewProfile, measure_skew


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` in the group's preceding rows, or null."""
    non_null_entry = F.when(F.col("_value").isNotNull(), F.struct(*order_by, "_value"))
    scanned = _scan(
        df.withColumn("_value", value),
        keys,
        order_by,
        summary=F.max(non_null_entry)["_value"],
        running=lambda column: F.last(column, ignorenulls=True),
    )
    return scanned.select(*df.columns, F.col("_running").alias(output_col))


def with_previous_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value`` over the group's preceding rows, or 0."""
    scanned = _scan(
        df.withColumn("_value", value),
        keys,
        order_by,
        summary=F.sum("_value"),
        running=F.sum,
    )
    return scanned.select(
        *df.columns, F.coalesce("_running", F.lit(0)).alias(output_col)
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summary: Column,
    running: Callable[[str], Column],
) -> DataFrame:
    """Apply ``running`` to ``_value`` over preceding rows; ``summary`` aggregates a whole slice."""
    skew = measure_skew(df, keys, order_by)
    sliced = _with_slice(df, skew)
    slice_prefixes = (
        sliced.where(skew.is_hot)
        .groupBy(*keys, "_slice")
        .agg(summary.alias("_value"))
        .withColumn(
            "_value", running("_value").over(_preceding_rows_window(keys, ["_slice"]))
        )
    )
    slice_window = _preceding_rows_window([*keys, "_slice"], ["_is_input", *order_by])
    return (
        sliced.withColumn("_is_input", F.lit(True))
        .unionByName(
            slice_prefixes.withColumn("_is_input", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumn("_running", running("_value").over(slice_window))
        .where("_is_input")
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slice(df: DataFrame, skew: SkewProfile) -> DataFrame:
    """Add ``_slice``: the number of range boundaries at or before the row for hot keys, else 0.

    The binary search is unrolled into one projection per step, which keeps it in generated code.
    """
    sliced = df.withColumns(
        {"_slice": F.lit(0), "_position": skew.position, "_cuts": skew.cuts}
    )
    for step in reversed([2**power for power in range(skew.cut_count.bit_length())]):
        increment_sql = f"IF(get(_cuts, _slice + {step - 1}) <= _position, {step}, 0)"
        sliced = sliced.withColumn("_slice", F.expr(f"_slice + {increment_sql}"))
    return sliced.select(
        *df.columns, (F.col("_slice") * skew.is_hot.cast("int")).alias("_slice")
    )
