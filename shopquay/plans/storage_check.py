"""A read/write smoke test for cluster storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.sources.files import write_and_read
from shopquay.sources.literals import from_rows, repeat_rows

DEFAULT_COPIES = 100_000


def probe_rows(spark: SparkSession) -> DataFrame:
    """Return a few rows of edge-case values that faulty storage is most likely to corrupt."""
    rows = [
        (1, "plain"),
        (-(2**63), " padded "),
        (2**63 - 1, "Ünïcödé ✓"),
        (0, ""),
        (None, None),
    ]
    return from_rows(spark, rows, "id bigint, text string")


def check_storage(
    probe_df: DataFrame, path: str, copies: int = DEFAULT_COPIES
) -> DataFrame:
    """Overwrite ``path`` with copies of each row in ``probe_df`` and count the rows read back.

    Returns each distinct row with its ``row_count``. Exercises writes and reads on all executors.
    """
    stored_df = write_and_read(repeat_rows(probe_df, copies), path)
    return stored_df.groupBy(*probe_df.columns).agg(F.count("*").alias("row_count"))
