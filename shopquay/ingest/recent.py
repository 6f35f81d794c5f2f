"""Track the keys seen below the watermark to detect late-arriving rows.

A transaction can commit long after one that was assigned a higher key. Its rows then fill a gap in
the key sequence, arbitrarily far below the watermark.
"""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.ingest.marks import MarkFile
from shopquay.sources import merged

MAX_TRANSACTION_DURATION = timedelta(days=1)
_KEY_SCHEMA = StructType().add("key", "long")


class RecentKeys:
    """The set of keys seen above the ``floor``, stored alongside a watermark file.

    The floor is a watermark older than ``longest_transaction``, so any transaction with a lower key
    finished before the last run's scan. If that duration is ``None``, gaps are tracked indefinitely.
    """

    def __init__(
        self,
        spark: SparkSession,
        marks: MarkFile,
        longest_transaction: timedelta | None = MAX_TRANSACTION_DURATION,
    ) -> None:
        self._patience = longest_transaction
        self._table = merged.MergedTable(
            spark,
            f"{marks}.keys",
            lambda keys_df: keys_df.distinct(),
            merged.id_range_bucket("key"),
        )

    def floor(self) -> int | None:
        """Return the key at or below which no more rows can arrive, or ``None`` if not yet known."""
        return self._table.notes().get("floor")

    def unseen(self, keys_df: DataFrame) -> DataFrame:
        """Given keys above the floor, return those not yet seen, in a column named ``key``."""
        floor = self.floor()
        bucket_ranges = (
            None if floor is None else [(floor >> merged.ID_RANGE_BITS, 2**63)]
        )
        return _normalize_keys(keys_df).join(
            self._table.read(_KEY_SCHEMA, bucket_ranges).hint("merge"),
            "key",
            "left_anti",
        )

    def start_over(self, keys_df: DataFrame, watermark: int) -> None:
        """Reset the state to the keys and watermark of a full load."""
        self._table.replace(
            _normalize_keys(keys_df), floor=None, marks=[(time.time(), watermark)]
        )

    def add(self, keys_df: DataFrame, watermark: int, scan_started_at: float) -> None:
        """Record the keys and watermark of a run whose source scan began at ``scan_started_at``."""
        if self._patience is None:
            self._table.upsert(_normalize_keys(keys_df), floor=None, marks=[])
            return
        metadata = {"floor": None, "marks": [], **self._table.notes()}
        cutoff_time = scan_started_at - self._patience.total_seconds()
        expired_watermarks = [
            value
            for recorded_at, value in metadata["marks"]
            if recorded_at <= cutoff_time
        ]
        recent_watermarks = [
            *(entry for entry in metadata["marks"] if entry[0] > cutoff_time),
            (time.time(), watermark),
        ]
        self._table.upsert(
            _normalize_keys(keys_df),
            floor=max(expired_watermarks, default=metadata["floor"]),
            marks=recent_watermarks,
        )


def _normalize_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.toDF("key").select(F.col("key").cast("long")).dropna()
