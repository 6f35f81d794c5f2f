"""Helpers for counts, maxima, label ordering and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.functions.buckets import label_ordinal

PREVIEW_ROWS = 20


def count_by(df: DataFrame, key: Column | str, alias: str) -> DataFrame:
    """Count the rows per value of ``key``, including null, in a column named ``alias``."""
    return df.groupBy(key).agg(F.count("*").alias(alias))


def row_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """Return the row count as a single-row DataFrame, even if ``df`` is empty."""
    return df.agg(F.count("*").alias(alias))


def max_key(df: DataFrame, key: Column | str) -> int | None:
    """Return the maximum of an integer ``key``, or ``None`` if it has no non-null values."""
    return df.agg(F.max(key)).first()[0]


def order_by_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Sort a one-row-per-label report by ``column`` in ``labels`` order, with unknown labels last."""
    return df.coalesce(1).sortWithinPartitions(label_ordinal(F.col(column), labels))


def preview(
    df: DataFrame, limit: int = PREVIEW_ROWS, order_by: str | None = None
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, or arbitrary rows if it is omitted."""
    return (df.orderBy(order_by) if order_by else df).limit(limit)
