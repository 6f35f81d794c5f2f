"""Commands that move rows between a database and storage."""

from __future__ import annotations

import math
from argparse import Namespace
from datetime import timedelta
from typing import Any

from pyspark.sql import SparkSession

from shopquay.cli import options as shared
from shopquay.cli.options import add_command, add_option, require_option
from shopquay.functions.times import HOUR
from shopquay.ingest.incremental import ingest_incremental
from shopquay.ingest.live import DEFAULT_INTERVAL, repeat_ingest
from shopquay.ingest.marks import MarkFile
from shopquay.ingest.recent import MAX_TRANSACTION_DURATION, RecentKeys
from shopquay.ingest.snapshot import ingest_snapshot, ingest_validated_snapshot
from shopquay.sources.files import read_parquet
from shopquay.sources.jdbc_load import DEFAULT_BATCH_SIZE, write_jdbc

_MAX_TRANSACTION_HELP = "hours that a transaction may stay open and still have its rows landed; inf for no limit"


def register(subparsers: Any) -> None:
    """Register the ingestion and database load subcommands."""
    parser = add_command(subparsers, "snapshot", snapshot)
    shared.add_source_args(parser, "CLICKSTREAM_TABLE", "clickstream")
    shared.add_target_args(parser)
    shared.add_suite_args(parser)

    for job, late_hours in (
        (incremental, None),
        (live, MAX_TRANSACTION_DURATION / HOUR),
    ):
        parser = add_command(subparsers, job.__name__, job)
        shared.add_source_args(parser, "ECOMMERCE_TABLE", "ecommerce")
        shared.add_target_args(parser)
        shared.add_watermark_args(parser)
        add_option(
            parser, "--late-hours", _MAX_TRANSACTION_HELP, None, late_hours, float
        )
        if job is live:
            add_option(parser, "--every", "time between runs", None, DEFAULT_INTERVAL)

    parser = add_command(subparsers, "load", load)
    shared.add_database_args(parser)
    add_option(parser, "--input", "Parquet dataset to load")
    add_option(parser, "--table", "database table", "ECOMMERCE_TABLE", "ecommerce")
    add_option(parser, "--key", "integer primary key; makes the load safe to repeat")
    add_option(parser, "--batch-size", "rows per insert", None, DEFAULT_BATCH_SIZE, int)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the landed copy of a table; with --suite, only if the extract passes validation."""
    # Snapshot and incremental ingests both default to $HDFS_OUTPUT_PATH, so targets can collide.
    output_path = None if options.catalog_table else options.output
    if output_path and MarkFile.beside(spark, output_path).read() is not None:
        raise shared.UsageError(f"{output_path} belongs to an incremental ingest")
    source = shared.source_from_options(spark, options)
    if not options.suite:
        ingest_snapshot(source, shared.target_from_options(spark, options))
    elif options.catalog_table or options.daily_by:
        raise shared.UsageError("--suite applies to plain folders only")
    else:
        suite = shared.suite_from_options(spark, options)
        ingest_validated_snapshot(source, require_option(options, "output"), suite)


def incremental(spark: SparkSession, options: Namespace) -> None:
    """Ingest the full table on the first run, then only the rows above its watermark."""
    source = shared.source_from_options(spark, options)
    target = shared.target_from_options(spark, options)
    watermark_file = shared.watermark_file_from_options(spark, options)
    late_hours = options.late_hours
    recent_keys = None
    if late_hours:
        recent_keys = RecentKeys(
            spark,
            watermark_file,
            None if math.isinf(late_hours) else timedelta(hours=late_hours),
        )
    ingest_incremental(source, target, watermark_file, options.key, recent_keys)


def live(spark: SparkSession, options: Namespace) -> None:
    """Run the incremental ingest at a fixed interval until stopped."""
    # Fail fast on invalid options instead of failing on every trigger.
    shared.target_from_options(spark, options)
    shared.watermark_file_from_options(spark, options)
    repeat_ingest(
        spark, lambda: incremental(spark, options), options.every
    ).awaitTermination()


def load(spark: SparkSession, options: Namespace) -> None:
    """Append a Parquet dataset to a database table, creating the table if it does not exist."""
    df = read_parquet(spark, require_option(options, "input"))
    write_jdbc(
        df,
        shared.database_from_options(options),
        options.table,
        options.key,
        options.batch_size,
    )
