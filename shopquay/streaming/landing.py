"""Exactly-once landing of event topic records in partitioned Parquet.

Records are written to ``<path>/status=<status>/received_date=<UTC date>``. A redelivery has the same
``received_at`` as the original, so a batch is deduplicated only against landed records in its own
time range. This avoids unbounded state and makes replayed or partially written batches safe.

A large batch is shuffled once, range-partitioned by offset. This co-locates a record's duplicates,
and since offsets increase over time, each task writes to only a few output partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from shopquay.events.messages import (
    ARRIVAL_ORDER,
    RECORD_KEY,
    parse_messages,
    extract_valid_records,
)
from shopquay.functions.times import (
    HOUR,
    timestamp_literal,
    to_micros,
    period_start,
    utc_date,
)
from shopquay.operators import joins
from shopquay.quality.landing import LANDED, QUARANTINED
from shopquay.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from shopquay.session import get_parallelism
from shopquay.sources.files import ParquetFolder
from shopquay.sources.storage import StoragePath
from shopquay.streaming.runs import StreamRunner

ON_TIME, LATE = "on_time", "late"
DEFAULT_MAX_DELAY = timedelta(minutes=5)

# Each range partition is sorted twice in one task, by record key and by output partition, and each
# sort allocates a memory page of up to 64 MB. To limit memory use, a batch that may fit in one page
# is rebalanced between the sorts instead, and a range gets a fraction of a shuffle partition's rows.
_SMALL_BATCH_ROWS = 250_000
_RANGES_PER_PARTITION = 4
_LEAST_RANGE_ROWS = 30_000
_HOT_DELIVERIES = 1_000

_ARRIVAL_SCHEMA = StructType([MESSAGE_SCHEMA[name] for name in ARRIVAL_ORDER])
_RECORD_SCHEMA = StructType(
    [
        *_ARRIVAL_SCHEMA,
        *EVENT_SCHEMA,
        MESSAGE_SCHEMA["payload"],
        StructField("status", StringType()),
    ]
)


def land_stream(messages: DataFrame, path: str, run: StreamRunner) -> StreamingQuery:
    """Land valid records as typed events, and quarantine invalid ones with their raw payload."""

    def route_by_validity(records: DataFrame) -> DataFrame:
        is_invalid = F.col("event").isNull()
        return parse_messages(records).select(
            *ARRIVAL_ORDER,
            "event.*",
            F.when(is_invalid, F.col("payload")).alias("payload"),
            F.when(is_invalid, QUARANTINED).otherwise(LANDED).alias("status"),
        )

    return run.for_each_batch(
        messages, lambda batch, _: _append_new_records(batch, path, route_by_validity)
    )


def split_by_delay(
    messages: DataFrame,
    path: str,
    run: StreamRunner,
    max_delay: timedelta = DEFAULT_MAX_DELAY,
) -> StreamingQuery:
    """Land valid records as ``on_time``, or as ``late`` if they took over ``max_delay`` to arrive.

    Unlike a watermark, this uses each record's own timestamps, so replays are deterministic.
    """

    def route_by_delay(records: DataFrame) -> DataFrame:
        delay = F.unix_micros("received_at") - F.unix_micros("event_time")
        status = F.when(delay > to_micros(max_delay), LATE).otherwise(ON_TIME)
        return extract_valid_records(records).withColumn("status", status)

    return run.for_each_batch(
        messages, lambda batch, _: _append_new_records(batch, path, route_by_delay)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from all partitions under ``path``, including their ``status``."""
    return ParquetFolder(spark, path).read(_RECORD_SCHEMA)


def hourly_lateness(records: DataFrame) -> DataFrame:
    """Return on-time and late record counts and the maximum delay per UTC hour of event time."""
    delay = F.timestamp_micros(
        F.unix_micros("received_at") - F.unix_micros("event_time")
    )
    return records.groupBy(period_start("event_time", HOUR).alias("event_hour")).agg(
        F.count_if(F.col("status") == ON_TIME).alias("on_time_records"),
        F.count_if(F.col("status") == LATE).alias("late_records"),
        F.unix_seconds(F.max(delay)).alias("max_delay_seconds"),
    )


def _append_new_records(
    batch: DataFrame, path: str, route_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply ``route_fn`` to the records in ``batch`` that have not landed yet, and append them."""
    summary = _summarize_batch(batch)
    is_small_batch = summary.size <= _SMALL_BATCH_ROWS
    partition_cols = {
        "status": F.col("status"),
        "received_date": utc_date("received_at"),
    }
    sink = ParquetFolder(
        batch.sparkSession, path, partition_cols, rebalance=is_small_batch
    )
    deliveries = batch.select(*ARRIVAL_ORDER, "payload", F.lit(False).alias("landed"))
    if sink.exists():
        # Union the landed keys into the same shuffle; a join would shuffle the ranges again.
        landed_keys = _find_landed_keys(batch, path, summary).withColumn(
            "landed", F.lit(True)
        )
        deliveries = deliveries.unionByName(landed_keys, allowMissingColumns=True)
    records = _deduplicate_deliveries(
        deliveries
        if is_small_batch
        else _repartition_by_offset_range(deliveries, summary)
    )
    sink.append(route_fn(records.where(~F.col("landed")).drop("landed")))


def _summarize_batch(batch: DataFrame) -> Row:
    """Return the batch's row count, arrival time range, arrival dates and hot key hashes."""
    received_micros = F.unix_micros("received_at")
    top_keys = F.call_function(
        "approx_top_k", F.xxhash64(*RECORD_KEY), F.lit(joins.MAX_HOT_KEYS)
    )
    return batch.agg(
        F.count("*").alias("size"),
        F.min(received_micros).alias("first"),
        F.max(received_micros).alias("last"),
        F.collect_set(utc_date("received_at")).alias("days"),
        F.filter(top_keys, lambda key: key["count"] > _HOT_DELIVERIES)["item"].alias(
            "hot"
        ),
    ).first()


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return one row per record key, with ``landed`` set if any of its deliveries has landed."""
    return deliveries.groupBy(*RECORD_KEY).agg(
        F.first("received_at").alias("received_at"),
        F.first("payload").alias("payload"),
        F.bool_or("landed").alias("landed"),
    )


def _repartition_by_offset_range(deliveries: DataFrame, summary: Row) -> DataFrame:
    """Range-partition deliveries, first deduplicating hot keys map-side to avoid skew."""
    is_hot_key = (
        F.xxhash64(*RECORD_KEY).isin(summary.hot) if summary.hot else F.lit(False)
    )
    pre_aggregated = deliveries.where(~is_hot_key).unionByName(
        _deduplicate_deliveries(deliveries.where(is_hot_key))
    )
    max_partitions = _RANGES_PER_PARTITION * get_parallelism(deliveries.sparkSession)
    return pre_aggregated.repartitionByRange(
        min(summary.size // _LEAST_RANGE_ROWS, max_partitions), *RECORD_KEY
    )


def _find_landed_keys(batch: DataFrame, path: str, summary: Row) -> DataFrame:
    """Return the landed keys redelivered in ``batch``, listing only its date partitions.

    A key containing a null never matches a landed record.
    """
    spark, days = batch.sparkSession, summary.days
    root = StoragePath(spark, path)
    partition_paths = [
        root / status / f"received_date={day}"
        for status in root.names()
        for day in days
    ]
    landed = spark.read.schema(_ARRIVAL_SCHEMA).parquet(
        *[str(p) for p in partition_paths if p.exists()]
    )
    in_time_range = F.col("received_at").between(
        timestamp_literal(summary.first), timestamp_literal(summary.last)
    )
    candidates = joins.prefilter_by_keys(
        landed.where(in_time_range), batch, RECORD_KEY, summary.size
    )
    if summary.size > joins.BROADCAST_ROWS:
        # Drop keys absent from the batch; they would skew its rows into a few range partitions.
        candidates = candidates.join(
            batch.select(*RECORD_KEY).distinct(), list(RECORD_KEY), "left_semi"
        )
    return candidates.select(*RECORD_KEY).dropna()
