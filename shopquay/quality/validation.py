"""Validate a table or its batches against a suite. All checks share a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.functions.structs import explode_records
from shopquay.operators.counting import count_by
from shopquay.quality.checks import Check, Suite


@dataclass(frozen=True)
class ValidationResult:
    """A table's row count and the violation count for each check."""

    row_count: int
    violations: Mapping[Check, int]

    @property
    def failed_checks(self) -> list[Check]:
        """The checks with at least one violation."""
        return [check for check, count in self.violations.items() if count]

    @property
    def passed(self) -> bool:
        """Whether all checks passed; an empty table passes."""
        return not self.failed_checks


class QualityError(Exception):
    """Raised when data is rejected for failing a quality suite."""

    def __init__(self, suite: Suite, result: ValidationResult) -> None:
        failures = (
            f"{check} in {n} rows" for check, n in result.violations.items() if n
        )
        super().__init__(f"The suite {suite.name!r} failed: {', '.join(failures)}")
        self.verdict = result


def list_batches(df: DataFrame, batch_column: str) -> DataFrame:
    """Return the ``row_count`` for each distinct value of ``batch_column``, including null."""
    return count_by(df, batch_column, "row_count")


def validate(df: DataFrame, suite: Suite, batch_column: str | None = None) -> DataFrame:
    """Report every check in ``suite``, for the whole table or per value of ``batch_column``.

    Each report row has ``check_name``, ``column_name``, ``row_count``, ``violation_count``,
    ``passed``, and ``batch_passed``, which is true if all checks passed for that batch.
    """
    suite.require_runnable(df.schema)
    group_keys = [batch_column] if batch_column else []
    violation_counts = F.array(
        *[F.count_if(check.violated()) for check in suite.checks]
    )
    row_counts = F.array(*[F.count_if(check.applies()) for check in suite.checks])
    check_results = explode_records(
        {
            "check_name": check.kind,
            "column_name": check.column,
            "row_count": F.col("_rows")[index],
            "violation_count": F.col("_violations")[index],
            "passed": F.col("_violations")[index] == 0,
            "batch_passed": F.array_max("_violations") == 0,
        }
        for index, check in enumerate(suite.checks)
    )
    totals_df = df.groupBy(*group_keys).agg(
        row_counts.alias("_rows"), violation_counts.alias("_violations")
    )
    return totals_df.select(*group_keys, check_results)


def all_passed(report_df: DataFrame) -> bool:
    """Return whether every check in the report passed for every batch."""
    return report_df.where(~F.col("passed")).isEmpty()


def evaluate(df: DataFrame, checks: Iterable[Check]) -> ValidationResult:
    """Eagerly evaluate ``checks`` on the whole table."""
    unique_checks = list(dict.fromkeys(checks))
    count_exprs = [F.count_if(check.violated()) for check in unique_checks]
    row_count, *violation_counts = df.agg(F.count("*"), *count_exprs).first()
    return ValidationResult(
        row_count, dict(zip(unique_checks, violation_counts, strict=True))
    )


def enforce_suite(df: DataFrame, suite: Suite) -> ValidationResult:
    """Return the validation result if ``suite`` passes; otherwise raise :class:`QualityError`.

    Filters for violations before computing per-check counts. Parquet statistics can rule out nulls
    without reading any rows, so the common case of a clean extract is cheap to validate.
    """
    suite.require_runnable(df.schema)
    if df.where(suite.violated()).count():
        raise QualityError(suite, evaluate(df, suite.checks))
    return ValidationResult(df.count(), dict.fromkeys(suite.checks, 0))
