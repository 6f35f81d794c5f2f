"""Streaming sources for Parquet files and Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.session import get_parallelism
from shopquay.sources.files import require_no_pending_compaction
from shopquay.sources.storage import StoragePath

DEFAULT_BATCH_BYTES = 256 * 2**30


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet data from a directory or a single file.

    A backlog is processed in micro-batches of about ``batch_bytes`` to limit work lost on restart.
    """
    require_no_pending_compaction(spark, path)
    if StoragePath(spark, path).is_file():
        # The file source rejects a file path but accepts a glob that matches only that file.
        parent, sep, name = path.rpartition("/")
        path = f"{parent}{sep}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_topic(
    spark: SparkSession, brokers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic's messages from the earliest offset. Needs Spark's Kafka connector."""
    kafka_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Allow multiple tasks to read a hot topic partition.
        "minPartitions": str(get_parallelism(spark)),
        **options,
    }
    return to_message_schema(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def to_message_schema(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka source columns to :data:`shopquay.schemas.MESSAGE_SCHEMA`."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )
