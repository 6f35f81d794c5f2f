"""Save, load and run suites stored as tables with :data:`shopquay.schemas.SAVED_CHECK_SCHEMA`."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.quality.checks import Check, Suite
from shopquay.schemas import SAVED_CHECK_SCHEMA
from shopquay.sources.files import ParquetFolder, overwrite_partitions
from shopquay.sources.literals import from_rows
from shopquay.workspace import new_scratch_path

logger = logging.getLogger(__name__)

# Definitions become query plan expressions, so the driver fetches only this many at a time.
CHECKS_AT_ONCE = 10_000
_CHECKS_PER_SCAN = 200
_RESULT_SCHEMA = (
    "check_id bigint, suite_name string, row_count bigint, violation_count bigint"
)


def save_checks(definitions_df: DataFrame, path: str) -> None:
    """Write check definitions, overwriting only the saved suites with matching names."""
    overwrite_partitions(
        definitions_df.to(SAVED_CHECK_SCHEMA).repartition("suite_name"),
        path,
        ["suite_name"],
    )


def suite_to_definitions(
    spark: SparkSession, suite: Suite, table_name: str
) -> DataFrame:
    """Convert ``suite`` to rows for :func:`save_checks`; ``check_id`` is the 1-based position."""
    rows = [
        (
            check_id,
            suite.name,
            table_name,
            check.column,
            check.kind,
            check.min_value,
            check.max_value,
        )
        + (check.batch_column, check.batch_value)
        for check_id, check in enumerate(suite.checks, start=1)
    ]
    return from_rows(spark, rows, SAVED_CHECK_SCHEMA)


def load_suite(definitions_df: DataFrame, name: str) -> Suite:
    """Load a saved suite by name."""
    rows = (
        definitions_df.where(F.col("suite_name") == name)
        .to(SAVED_CHECK_SCHEMA)
        .collect()
    )
    if not rows:
        raise LookupError(f"There is no saved suite {name!r}")
    return Suite(
        name, tuple(map(_row_to_check, sorted(rows, key=lambda row: row.check_id)))
    )


def run_saved_checks(
    definitions_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run every saved check on the rows it applies to. Checks on the same table share scans.

    Returns one row per check with its counts, its ``status`` (``passed``, ``failed``, or ``error``
    with null counts if it cannot run), and ``suite_passed``. A check that fails or cannot run does
    not block the others.
    """
    spark = definitions_df.sparkSession
    results_sink = ParquetFolder(spark, new_scratch_path(spark, "check-outcomes"))
    definitions_iter = definitions_df.to(SAVED_CHECK_SCHEMA).toLocalIterator()
    while chunk := list(islice(definitions_iter, CHECKS_AT_ONCE)):
        results_sink.append(
            from_rows(
                spark, _iter_check_results(chunk, tables), _RESULT_SCHEMA
            ).coalesce(1)
        )

    violations = F.col("violation_count")
    status = (
        F.when(violations == 0, "passed")
        .when(violations > 0, "failed")
        .otherwise("error")
    )
    suite_passed = F.bool_and(F.col("status") == "passed").over(
        Window.partitionBy("suite_name")
    )
    report_df = results_sink.read(StructType.fromDDL(_RESULT_SCHEMA))
    return report_df.withColumn("status", status).withColumn(
        "suite_passed", suite_passed
    )


def _iter_check_results(
    definitions: list[Row], tables: Mapping[str, DataFrame]
) -> Iterator[tuple]:
    counts_by_table = {
        name: _count_violations(
            df, {_row_to_check(row) for row in definitions if row.table_name == name}
        )
        for name, df in tables.items()
    }
    for row in definitions:
        counts = counts_by_table.get(row.table_name, {}).get(_row_to_check(row))
        if counts is None:
            logger.info(
                "The check %s cannot run on %s", _row_to_check(row), row.table_name
            )
        yield row.check_id, row.suite_name, *(counts or (None, None))


def _row_to_check(row: Row) -> Check:
    return Check(
        row.kind,
        row.column_name,
        row.min_value,
        row.max_value,
        row.batch_column,
        row.batch_value,
    )


def _count_violations(
    df: DataFrame, checks: Iterable[Check]
) -> dict[Check, tuple[int, int]]:
    """Return the row count and violation count for each check that can run on ``df``."""
    runnable = [check for check in checks if check.obstacle(df.schema) is None]
    counts = {}
    for start in range(0, len(runnable), _CHECKS_PER_SCAN):
        chunk = runnable[start : start + _CHECKS_PER_SCAN]
        count_exprs = [
            F.array(F.count_if(c.applies()), F.count_if(c.violated())) for c in chunk
        ]
        counts |= zip(chunk, map(tuple, df.agg(*count_exprs).first()), strict=True)
    return counts
