"""Streaming updates to the customer segment, the customer table and the age histogram."""

from __future__ import annotations

import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopquay.customers.ages import HISTOGRAM_SCHEMA, age_group, count_age_groups
from shopquay.customers.changes import (
    changes_to_states,
    get_customer_table,
    build_initial_states,
    merge_changes,
)
from shopquay.customers.segment import DEFAULT_SEGMENT, Segment, select_segment
from shopquay.functions.structs import explode_records
from shopquay.sources.files import read_parquet
from shopquay.sources.storage import StoragePath
from shopquay.streaming.runs import StreamRunner

_HISTOGRAM_SCHEMA = pa.schema({"age_group": pa.string(), "customer_count": pa.int64()})


def write_segment_stream(
    customers: DataFrame,
    path: str,
    runner: StreamRunner,
    segment: Segment = DEFAULT_SEGMENT,
) -> StreamingQuery:
    """Append incoming customers in ``segment`` to a Parquet directory, exactly once."""
    members = select_segment(customers, segment)
    return runner.start(members.writeStream.format("parquet").option("path", path))


class StreamingCustomers:
    """The customer table, including tombstones, updated from the change stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = get_customer_table(spark, path)

    def start_from(self, customers: DataFrame) -> None:
        """Initialize the table from ``customers`` if it does not exist yet."""
        if not self.table.exists():
            self.table.replace(build_initial_states(customers))

    def follow(self, changes: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Upsert incoming changes, keeping the highest change id so that replays are idempotent."""
        return runner.for_each_batch(
            changes, lambda batch, _: merge_changes(self.table, batch)
        )

    def read(self) -> DataFrame:
        """Return one row per customer ever seen, with ``last_change_id`` and ``is_deleted``."""
        return self.table.read()


class StreamingAgeHistogram:
    """Age histogram of non-deleted customers, republished after every batch of changes.

    Counts are updated incrementally for the customers in each batch. They are committed atomically
    with the customer states, so a replayed batch leaves them unchanged.
    """

    _STATE = ("id", "last_change_id", "is_deleted", "age")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = get_customer_table(spark, f"{path}/customers")
        self.histogram_path = f"{path}/histogram"
        self._spark = spark

    def start_from(self, customers: DataFrame) -> None:
        """Initialize the histogram from ``customers`` if no state exists yet, then publish it."""
        if not self.table.exists():
            states = build_initial_states(customers).select(*self._STATE)
            counts = [tuple(row) for row in count_age_groups(customers).collect()]
            self.table.replace(states, counts=counts)
        self._publish()

    def follow(self, changes: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Update the histogram from the change stream."""
        states = changes_to_states(changes).select(*self._STATE)
        return runner.for_each_batch(states, self._apply)

    def read(self) -> DataFrame:
        """Read the published histogram."""
        return read_parquet(self._spark, self.histogram_path, HISTOGRAM_SCHEMA)

    def _counts(self) -> Counter:
        return Counter(dict(self.table.notes().get("counts", [])))

    def _apply(self, updates: DataFrame, _batch_id: int) -> None:
        stored = self.table.read(updates.schema, self.table.spans_of(updates))
        counts = self._counts()
        counts.update(dict(_compute_age_group_deltas(stored, updates).collect()))
        self.table.upsert(updates, counts=[item for item in counts.items() if item[1]])
        self._publish()

    def _publish(self) -> None:
        """Atomically replace the single histogram file, so readers never find it missing."""
        records = [
            dict(zip(_HISTOGRAM_SCHEMA.names, row, strict=True))
            for row in self._counts().items()
        ]
        buffer = io.BytesIO()
        pq.write_table(pa.Table.from_pylist(records, _HISTOGRAM_SCHEMA), buffer)
        file_path = StoragePath(self._spark, self.histogram_path) / "histogram.parquet"
        file_path.write_bytes(buffer.getvalue())


def _compute_age_group_deltas(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the net change in customers per age group from applying ``updates`` to ``stored``."""

    def get_latest_state(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct("last_change_id", "is_deleted", "age")))

    deltas = explode_records(
        [{"state": F.col("old"), "step": -1}, {"state": F.col("new"), "step": 1}]
    )
    return (
        stored.withColumn("is_stored", F.lit(True))
        .unionByName(updates, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            get_latest_state(F.col("is_stored")).alias("old"),
            get_latest_state(F.lit(True)).alias("new"),
        )
        .select(deltas)
        .select("state.*", "step")
        .where(~F.col("is_deleted"))
        .groupBy(age_group())
        .agg(F.sum("step"))
    )
