"""Compute the ingestion backlog of each copy of a table from its stored watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.ingest.marks import parse_watermark_column
from shopquay.operators.joins import broadcast_if_small
from shopquay.operators.scans import with_previous_total
from shopquay.schemas import require_integer_key
from shopquay.workspace import materialize

_BLOCK_BITS = 12


def plan_next_runs(
    watermark_files_df: DataFrame, source_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Plan the next incremental run for each ``dataset``, given its ``mark_text``.

    Returns the ``mode`` (``full``, ``delta``, ``skipped``, or ``error`` for an invalid watermark),
    the ``mark``, the ``row_count`` to load and the ``next_mark``. Watermarks and keys are sorted
    together and counted with one running total, so the cost does not multiply with the number of
    datasets.
    """
    require_integer_key(source_df.schema, key)
    watermark, is_invalid = parse_watermark_column("mark_text")
    watermarks_df = watermark_files_df.select(
        "dataset", watermark.alias("mark"), is_invalid.alias("unreadable")
    )
    counts_df = materialize(
        _count_rows_by_key(source_df, key, watermarks_df), "key-counts"
    )
    total_count, non_null_count, max_key = counts_df.agg(
        F.sum("rows"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("rows"))),
        F.max("key"),
    ).first()

    combined_df = (
        counts_df.dropna()
        .withColumn("is_mark", F.lit(0))
        .unionByName(
            watermarks_df.withColumns(
                {"key": F.coalesce("mark", F.lit(0)), "is_mark": F.lit(1)}
            ),
            allowMissingColumns=True,
        )
    )
    cumulative_df = with_previous_total(
        combined_df, [], ["key", "is_mark"], F.col("rows"), "loaded"
    )

    no_watermark = F.col("mark").isNull()
    is_valid = ~F.col("unreadable")
    pending_count = F.when(no_watermark, total_count or 0).otherwise(
        (non_null_count or 0) - F.col("loaded")
    )
    mode = (
        F.when(~is_valid, "error")
        .when(pending_count == 0, "skipped")
        .when(no_watermark, "full")
        .otherwise("delta")
    )
    next_watermark = F.when(pending_count == 0, F.col("mark")).otherwise(max_key)
    return cumulative_df.where(F.col("is_mark") == 1).select(
        "dataset",
        mode.alias("mode"),
        "mark",
        F.when(is_valid, pending_count).alias("row_count"),
        F.when(is_valid, next_watermark).alias("next_mark"),
    )


def _count_rows_by_key(
    source_df: DataFrame, key: str, watermarks_df: DataFrame
) -> DataFrame:
    """Count rows per key, collapsing each key block without a watermark into its maximum key."""
    watermark_blocks_df = watermarks_df.select(
        F.shiftright("mark", _BLOCK_BITS).alias("cut_block")
    ).distinct()
    block = F.shiftright("key", _BLOCK_BITS)
    return (
        source_df.select(F.col(key).cast("long").alias("key"))
        .join(
            broadcast_if_small(watermark_blocks_df, watermarks_df.count()),
            block == F.col("cut_block"),
            "left",
        )
        .groupBy(block, F.when(F.col("cut_block").isNotNull(), F.col("key")))
        .agg(F.max("key").alias("key"), F.count("*").alias("rows"))
        .select("key", "rows")
    )
