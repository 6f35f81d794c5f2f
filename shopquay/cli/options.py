"""Shared CLI options. Flags override environment variables; empty values are treated as unset."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from shopquay.customers.segment import DEFAULT_SEGMENT, Segment
from shopquay.ingest.incremental import DEFAULT_KEY
from shopquay.ingest.marks import MarkFile
from shopquay.ingest.targets import Target, date_partitioned_target
from shopquay.quality.checks import Suite
from shopquay.quality.saved import load_suite
from shopquay.quality.suites import STANDARD_SUITES
from shopquay.schemas import SAVED_CHECK_SCHEMA
from shopquay.sources.catalog import DEFAULT_CATALOG, DEFAULT_NAMESPACE, CatalogTable
from shopquay.sources.files import ParquetFolder, read_parquet
from shopquay.sources.jdbc import DEFAULT_CONNECTIONS, JdbcConfig, JdbcSource
from shopquay.sources.keyed import DataFrameSource, Source

Job = Callable[[SparkSession, Namespace], int | None]


class UsageError(Exception):
    """Raised when command-line options are missing, invalid or incompatible."""


def add_command(subparsers: Any, name: str, job: Job) -> ArgumentParser:
    """Add the subcommand ``name``, using the docstring of ``job`` as its help text."""
    parser = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
    parser.set_defaults(run=job)
    return parser


def add_option(
    parser: ArgumentParser,
    flag: str,
    help_text: str,
    env_var: str | None = None,
    default: Any = None,
    converter: Callable[[str], Any] = str,
) -> None:
    """Add an option that falls back to the environment variable ``env_var``, then ``default``."""
    env_value = os.environ.get(env_var, "") if env_var else ""

    def parse(text: str) -> Any:
        return converter(text or env_value) if text or env_value else default

    notes = [f"${env_var}"] if env_var else []
    notes += [] if default is None else [f"default {default}"]
    suffix = f" ({', '.join(notes)})" if notes else ""
    parser.add_argument(flag, type=parse, default="", help=help_text + suffix)


def require_option(options: Namespace, name: str) -> Any:
    """Return the value of a required option, raising ``UsageError`` if it is unset."""
    value = getattr(options, name)
    if value is None:
        raise UsageError(f"--{name.replace('_', '-')} is required")
    return value


def key_and_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def add_database_args(parser: ArgumentParser) -> None:
    """Add the options used by :func:`database_from_options`."""
    parser.epilog = "The database password is read from $POSTGRES_PASSWORD only."
    add_option(parser, "--host", "PostgreSQL host", "POSTGRES_HOST")
    add_option(parser, "--port", "PostgreSQL port", "POSTGRES_PORT", 5432, int)
    add_option(parser, "--database", "PostgreSQL database", "POSTGRES_DB", "postgres")
    add_option(parser, "--jdbc-url", "URL of any database, in place of --host")
    add_option(parser, "--jdbc-class", "the Java class that handles --jdbc-url")
    add_option(parser, "--user", "database user", "POSTGRES_USER")
    add_option(
        parser, "--connections", "parallel connections", None, DEFAULT_CONNECTIONS, int
    )


def database_from_options(options: Namespace) -> JdbcConfig:
    """Build the JDBC connection config from the options. There are no default credentials."""
    connection_kwargs = {
        "user": options.user,
        "password": os.environ.get("POSTGRES_PASSWORD") or None,
        "connections": options.connections,
    }
    if options.jdbc_url:
        return JdbcConfig(
            options.jdbc_url, jdbc_class=options.jdbc_class, **connection_kwargs
        )
    return JdbcConfig.postgres(
        require_option(options, "host"),
        options.port,
        options.database,
        **connection_kwargs,
    )


def add_source_args(
    parser: ArgumentParser, table_env_var: str, default_table: str
) -> None:
    """Add the options used by :func:`source_from_options`."""
    add_database_args(parser)
    add_option(parser, "--table", "source table", table_env_var, default_table)
    add_option(
        parser, "--key", "column to split on", "INCREMENTAL_KEY_COLUMN", DEFAULT_KEY
    )
    add_option(
        parser, "--source-path", "Parquet dataset to read in place of a database"
    )


def source_from_options(spark: SparkSession, options: Namespace) -> Source:
    """Build the ingestion source: a Parquet dataset or a JDBC table."""
    if options.source_path:
        return DataFrameSource(read_parquet(spark, options.source_path))
    return JdbcSource(
        spark, database_from_options(options), options.table, split_key=options.key
    )


def add_target_args(parser: ArgumentParser) -> None:
    """Add the options used by :func:`target_from_options`."""
    add_option(parser, "--output", "Parquet folder to land in", "HDFS_OUTPUT_PATH")
    add_option(
        parser, "--daily-by", "time column by whose UTC date the folder is partitioned"
    )
    add_option(
        parser, "--catalog-table", "catalog table to land in instead", "ICEBERG_TABLE"
    )
    add_option(
        parser, "--catalog", "its catalog", "SPARK_ICEBERG_CATALOG", DEFAULT_CATALOG
    )
    add_option(
        parser, "--namespace", "namespace", "SPARK_ICEBERG_NAMESPACE", DEFAULT_NAMESPACE
    )
    add_option(
        parser,
        "--warehouse",
        "folder of the catalog's tables",
        "SPARK_ICEBERG_WAREHOUSE",
    )
    format_help = "parquet, orc or iceberg; by default what suits the catalog"
    add_option(parser, "--table-format", format_help)


def target_from_options(spark: SparkSession, options: Namespace) -> Target:
    """Build the ingestion target: a Parquet directory or a catalog table."""
    if not options.catalog_table:
        path = require_option(options, "output")
        if options.daily_by:
            return date_partitioned_target(spark, path, options.daily_by)
        return ParquetFolder(spark, path)
    if options.daily_by:
        raise UsageError("--daily-by applies to folders only")
    default_format = "parquet" if options.catalog == DEFAULT_CATALOG else "iceberg"
    return CatalogTable(
        spark,
        options.catalog_table,
        options.namespace,
        options.catalog,
        options.warehouse,
        options.table_format or default_format,
    )


def add_watermark_args(parser: ArgumentParser) -> None:
    """Add the option used by :func:`watermark_file_from_options`."""
    add_option(
        parser,
        "--mark",
        "mark file, by default beside --output",
        "HDFS_LAST_UPDATE_PATH",
    )


def watermark_file_from_options(spark: SparkSession, options: Namespace) -> MarkFile:
    """Return the target's watermark file.

    Catalog tables require ``--mark``, as they have no output directory to derive its path from.
    """
    if options.mark or options.catalog_table:
        return MarkFile(spark, require_option(options, "mark"))
    return MarkFile.beside(spark, require_option(options, "output"))


def add_segment_args(parser: ArgumentParser) -> None:
    """Add the options used by :func:`segment_from_options`."""
    add_option(
        parser, "--occupation", "segment's occupation", None, DEFAULT_SEGMENT.occupation
    )
    add_option(
        parser,
        "--min-income",
        "its lowest income",
        None,
        DEFAULT_SEGMENT.min_income,
        int,
    )


def segment_from_options(options: Namespace) -> Segment:
    """Build the campaign segment definition from the options."""
    return Segment(options.occupation, options.min_income)


def add_suite_args(parser: ArgumentParser) -> None:
    """Add the options used by :func:`suite_from_options`."""
    add_option(
        parser,
        "--suite",
        f"quality suite: {', '.join(STANDARD_SUITES)}, or a saved one",
    )
    add_option(parser, "--saved-suites", "Parquet dataset of saved checks")


def suite_from_options(spark: SparkSession, options: Namespace) -> Suite:
    """Load the named suite from ``--saved-suites`` if set, otherwise from the standard suites."""
    name = require_option(options, "suite")
    if options.saved_suites:
        return load_suite(
            read_parquet(spark, options.saved_suites, SAVED_CHECK_SCHEMA), name
        )
    if name not in STANDARD_SUITES:
        raise UsageError(f"{name!r} is no standard suite; give --saved-suites")
    return STANDARD_SUITES[name]
