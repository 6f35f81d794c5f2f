"""Commands that compute and publish results."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopquay.cli import options as shared
from shopquay.cli.options import add_command, add_option, require_option
from shopquay.plans.analysis import Publication, ingest_and_publish, publish_analysis
from shopquay.plans.dashboard import read_dashboard
from shopquay.plans.pages import snapshot_and_report
from shopquay.schemas import SOURCE_TIME_COLUMN
from shopquay.sources.files import ParquetFolder, read_parquet, write_parquet
from shopquay.text.words import count_words

_QUERY_PACKAGES = (
    "customers",
    "events",
    "ingest",
    "models",
    "plans",
    "quality",
    "streaming",
    "text",
    "upkeep",
)


def register(subparsers: Any) -> None:
    """Register the analysis subcommands."""
    parser = add_command(subparsers, "analyze", analyze)
    add_option(parser, "--input", "folder of landed customers", "ECOMMERCE_INPUT_PATH")
    _add_output_base_arg(parser)
    shared.add_segment_args(parser)

    parser = add_command(subparsers, "ingest-and-analyze", ingest_and_analyze)
    shared.add_source_args(parser, "ECOMMERCE_TABLE", "ecommerce")
    shared.add_target_args(parser)
    shared.add_watermark_args(parser)
    _add_output_base_arg(parser)
    shared.add_segment_args(parser)

    _add_output_base_arg(add_command(subparsers, "dashboard", dashboard))

    parser = add_command(subparsers, "page-report", page_report)
    shared.add_source_args(parser, "CLICKSTREAM_TABLE", "clickstream")
    shared.add_target_args(parser)
    add_option(
        parser,
        "--time-column",
        "the source's time of an event",
        None,
        SOURCE_TIME_COLUMN,
    )
    add_option(parser, "--report", "Parquet folder to replace with the report")

    parser = add_command(subparsers, "word-count", word_count)
    add_option(parser, "--input", "text files, or with --column a Parquet dataset")
    add_option(parser, "--column", "the dataset's text column")
    add_option(parser, "--output", "Parquet folder to replace with the counts")

    parser = add_command(subparsers, "query", query)
    parser.add_argument("name", nargs="?", help="the query; leave out to list them all")
    add_option(parser, "--data-dir", "folder that holds the tables as <name>.parquet")
    add_option(
        parser,
        "--output",
        "Parquet folder to replace with the result, instead of showing",
    )


def analyze(spark: SparkSession, options: Namespace) -> None:
    """Publish the customer segment and the age histogram of a landed folder."""
    customers = ParquetFolder(spark, require_option(options, "input")).read()
    publish_analysis(
        customers,
        _build_publication(spark, options),
        shared.segment_from_options(options),
    )


def ingest_and_analyze(spark: SparkSession, options: Namespace) -> None:
    """Ingest new customers, then republish the analysis."""
    ingest_and_publish(
        shared.source_from_options(spark, options),
        shared.target_from_options(spark, options),
        shared.watermark_file_from_options(spark, options),
        _build_publication(spark, options),
        options.key,
        shared.segment_from_options(options),
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Show the published segment's size, its first rows and the age histogram."""
    for panel in read_dashboard(_build_publication(spark, options)):
        panel.show(truncate=False)


def page_report(spark: SparkSession, options: Namespace) -> None:
    """Snapshot the event source, then publish a report of page entries, dwell time and exits."""
    source = shared.source_from_options(spark, options)
    target = shared.target_from_options(spark, options)
    snapshot_and_report(
        source, target, require_option(options, "report"), options.time_column
    )


def word_count(spark: SparkSession, options: Namespace) -> None:
    """Count the words in text files or in a table's text column."""
    path = require_option(options, "input")
    texts = read_parquet(spark, path) if options.column else spark.read.text(path)
    write_parquet(
        count_words(texts, options.column or "value"), require_option(options, "output")
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    queries = discover_queries()
    if options.name is None:
        for name, function in sorted(queries.items()):
            print(f"{name:31} {function.__doc__}")
        return
    if options.name not in queries:
        raise shared.UsageError(f"there is no query {options.name!r}")
    result = queries[options.name](spark, require_option(options, "data_dir"))
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show(truncate=False)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"shopquay.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _add_output_base_arg(parser: ArgumentParser) -> None:
    add_option(
        parser,
        "--output-base",
        "folder of the published outputs",
        "ECOMMERCE_OUTPUT_BASE",
    )


def _build_publication(spark: SparkSession, options: Namespace) -> Publication:
    return Publication(spark, require_option(options, "output_base"))
