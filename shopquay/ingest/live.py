"""Run incremental ingestion at a fixed interval against a table that is receiving inserts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopquay.workspace import new_scratch_path

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL = "5 minutes"


def repeat_ingest(
    spark: SparkSession,
    run_ingest: Callable[[], object],
    interval: str = DEFAULT_INTERVAL,
    max_failures: int = 3,
) -> StreamingQuery:
    """Call ``run_ingest`` now and then once per ``interval``, until the returned query is stopped.

    Runs are scheduled by Spark's processing-time trigger and never overlap. Triggers missed during
    a slow run or an outage are not replayed: the next run loads the backlog above the watermark.
    A failed run is logged and retried on the next trigger; ``max_failures`` consecutive failures
    terminate the query.
    """
    consecutive_failures = 0

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal consecutive_failures
        try:
            run_ingest()
        except Exception:
            consecutive_failures += 1
            if consecutive_failures >= max_failures:
                raise
            logger.exception(
                "The ingest failed; the next run starts from the same mark"
            )
        else:
            consecutive_failures = 0

    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return (
        rate_reader.load()
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", new_scratch_path(spark, "ticks"))
        .trigger(processingTime=interval)
        .start()
    )
