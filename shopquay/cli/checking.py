"""Commands that validate and repair landed data."""

from __future__ import annotations

import logging
from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from shopquay.cli import options as shared
from shopquay.cli.options import add_command, add_option, require_option
from shopquay.ingest.incremental import DEFAULT_KEY
from shopquay.plans import storage_check
from shopquay.quality import validation
from shopquay.sources.files import ParquetFolder, read_parquet, write_and_read
from shopquay.sources.merged import list_unreferenced_dirs
from shopquay.upkeep import audit, repair
from shopquay.upkeep.compaction import DEFAULT_TARGET_BYTES, compact_folder
from shopquay.upkeep.restore import restore_customers

logger = logging.getLogger(__name__)

_LANDED_PATH_HELP = "the landed Parquet folder"


def register(subparsers: Any) -> None:
    """Register the validation and maintenance subcommands."""
    parser = add_command(subparsers, "validate", validate)
    add_option(parser, "--input", "Parquet dataset to check")
    shared.add_suite_args(parser)
    add_option(
        parser, "--split-by", "column whose values form batches that are judged apart"
    )
    add_option(parser, "--report", "Parquet folder to replace with the report")

    parser = add_command(subparsers, "reconcile", reconcile)
    shared.add_source_args(parser, "ECOMMERCE_TABLE", "ecommerce")
    add_option(parser, "--input", _LANDED_PATH_HELP)
    add_option(parser, "--report", "Parquet folder to replace with the differences")

    parser = add_command(subparsers, "backfill", backfill)
    shared.add_source_args(parser, "ECOMMERCE_TABLE", "ecommerce")
    shared.add_target_args(parser)

    parser = add_command(subparsers, "deduplicate", deduplicate)
    add_option(parser, "--input", _LANDED_PATH_HELP)
    add_option(parser, "--key", "column that should be unique", None, DEFAULT_KEY)
    add_option(parser, "--output", "the repaired folder, which may be --input")
    add_option(
        parser, "--quarantine", "Parquet folder that collects the rows without a key"
    )

    parser = add_command(subparsers, "compact", compact)
    add_option(parser, "--input", _LANDED_PATH_HELP)
    add_option(
        parser,
        "--target-mb",
        "file size to aim at",
        None,
        DEFAULT_TARGET_BYTES >> 20,
        int,
    )
    add_option(
        parser, "--key", "column by which the new files are ordered", None, DEFAULT_KEY
    )

    parser = add_command(subparsers, "restore", restore)
    shared.add_database_args(parser)
    add_option(parser, "--input", _LANDED_PATH_HELP)
    add_option(
        parser, "--table", "database table to rebuild", "ECOMMERCE_TABLE", "ecommerce"
    )
    add_option(
        parser, "--quarantine", "Parquet folder to replace with the rows left out"
    )

    parser = add_command(subparsers, "list-unused", list_unused)
    add_option(parser, "--input", "folder of a live table")

    parser = add_command(subparsers, "check-storage", check_storage)
    add_option(
        parser, "--input", "Parquet dataset of a few probe rows, or else built-in ones"
    )
    add_option(parser, "--output", "Parquet folder to replace with the copies")
    add_option(
        parser,
        "--copies",
        "copies of each row",
        None,
        storage_check.DEFAULT_COPIES,
        int,
    )


def validate(spark: SparkSession, options: Namespace) -> int:
    """Run a quality suite and store its report; the exit status is 1 if a check fails."""
    df = _get_input_folder(spark, options).read()
    suite = shared.suite_from_options(spark, options)
    report = validation.validate(df, suite, options.split_by)
    passed = validation.all_passed(
        write_and_read(report, require_option(options, "report"))
    )
    logger.info(
        "Suite %s %s; see %s",
        suite.name,
        "passed" if passed else "failed",
        options.report,
    )
    return 0 if passed else 1


def reconcile(spark: SparkSession, options: Namespace) -> int:
    """Report the keys that differ between a landed dataset and its source; exit status 1 if any."""
    source_df = shared.source_from_options(spark, options).read()
    landed_df = _get_input_folder(spark, options).read()
    differences = audit.reconcile(source_df, landed_df, options.key)
    count = ParquetFolder(spark, require_option(options, "report")).replace(differences)
    logger.info("%d keys differ; see %s", count, options.report)
    return 1 if count else 0


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the source rows below the watermark that an earlier ingest skipped."""
    source = shared.source_from_options(spark, options)
    target = shared.target_from_options(spark, options)
    count = repair.backfill(source, target, options.key)
    logger.info("Backfilled %d rows into %s", count, target)


def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate a landed dataset, keeping the latest record for each key."""
    output_path = require_option(options, "output")
    quarantine_path = require_option(options, "quarantine")
    repair.deduplicate(
        _get_input_folder(spark, options).read(),
        output_path,
        quarantine_path,
        options.key,
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a directory's small files into a few large ones."""
    compact_folder(
        spark, require_option(options, "input"), options.target_mb << 20, options.key
    )


def restore(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the customer table in a database from a landed folder."""
    landed_df = _get_input_folder(spark, options).read()
    quarantine_path = require_option(options, "quarantine")
    result = restore_customers(
        landed_df, shared.database_from_options(options), options.table, quarantine_path
    )
    result.groupBy("status").count().show()


def list_unused(spark: SparkSession, options: Namespace) -> None:
    """Print a live table's unreferenced data directories. Stop its writer first."""
    for path in list_unreferenced_dirs(spark, require_option(options, "input")):
        print(path)


def check_storage(spark: SparkSession, options: Namespace) -> None:
    """Write many copies of a few rows, read them back and show the counts."""
    probe_df = (
        read_parquet(spark, options.input)
        if options.input
        else storage_check.probe_rows(spark)
    )
    counts = storage_check.check_storage(
        probe_df, require_option(options, "output"), options.copies
    )
    counts.show(truncate=False)


def _get_input_folder(spark: SparkSession, options: Namespace) -> ParquetFolder:
    return ParquetFolder(spark, require_option(options, "input"))
