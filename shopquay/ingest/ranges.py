"""Split a skewed key space into ranges with nearly equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopquay.operators.scans import with_previous_total
from shopquay.schemas import require_integer_key

DEFAULT_NUM_RANGES = 32


def compute_balanced_ranges(
    df: DataFrame, key: str = "id", num_ranges: int = DEFAULT_NUM_RANGES
) -> DataFrame:
    """Split the unique integer ``key`` into contiguous ranges for partitioned extraction.

    Returns a 1-based ``range_no``, the inclusive ``first_id`` and ``last_id``, and the exact
    ``row_count``. A table with fewer than ``num_ranges`` rows gets one range per row. Boundaries
    use exact ranks, and only the keys are shuffled, in partitions of roughly equal size.
    """
    require_integer_key(df.schema, key)
    if num_ranges < 1:
        raise ValueError(f"At least one range is needed, not {num_ranges}")
    keys_df = df.select(F.col(key).cast("long").alias("key")).dropna()
    ranked_df = with_previous_total(keys_df, [], ["key"], F.lit(1), "rank")
    range_id = F.call_function(
        "div", F.col("rank") * num_ranges, F.lit(max(keys_df.count(), 1))
    )
    ranges_df = (
        ranked_df.withColumn("piece", range_id)
        .groupBy("piece")
        .agg(
            F.min("key").alias("first_id"),
            F.max("key").alias("last_id"),
            F.count("*").alias("n"),
        )
    )
    range_window = Window.orderBy("piece")
    return ranges_df.select(
        F.row_number().over(range_window).alias("range_no"),
        "first_id",
        F.coalesce(F.lead("first_id").over(range_window) - 1, "last_id").alias(
            "last_id"
        ),
        F.col("n").alias("row_count"),
    )
