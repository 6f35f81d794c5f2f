"""Row-level data quality checks and named check suites."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from shopquay.functions.structs import quoted_column

NOT_NULL = "not_null"
BETWEEN = "between"


@dataclass(frozen=True)
class Check:
    """An expectation on every value of a column. A single violation fails the check.

    If ``batch_column`` is set, the check applies only to rows where that column, cast to string,
    equals ``batch_value``. A ``batch_value`` of ``None`` matches nulls.
    """

    kind: str
    column: str | None
    min_value: float | None = None
    max_value: float | None = None
    batch_column: str | None = None
    batch_value: str | None = None

    def __post_init__(self) -> None:
        # Treat a NaN bound as unbounded. Keeping it would also break equality, since NaN != NaN.
        for field_name in ("min_value", "max_value"):
            if math.isnan(getattr(self, field_name) or 0):
                object.__setattr__(self, field_name, None)

    def __str__(self) -> str:
        bounds = f", {self.min_value}, {self.max_value}" if self.kind == BETWEEN else ""
        return f"{self.kind}({self.column}{bounds})"

    def obstacle(self, schema: StructType) -> str | None:
        """Return the reason the check cannot run against ``schema``, or ``None`` if it can."""
        if self.kind not in (NOT_NULL, BETWEEN):
            return f"unknown kind of check {self.kind!r}"
        if self.column not in schema.names:
            return f"no column {self.column!r}"
        if self.batch_column not in (None, *schema.names):
            return f"no column {self.batch_column!r}"
        if self.kind == BETWEEN and not isinstance(
            schema[self.column].dataType, NumericType
        ):
            return f"column {self.column!r} is not numeric"
        return None

    def applies(self) -> Column:
        """Return a non-null predicate matching the rows the check applies to."""
        if self.batch_column is None:
            return F.lit(True)
        return (
            quoted_column(self.batch_column).cast("string").eqNullSafe(self.batch_value)
        )

    def violated(self) -> Column:
        """Return a non-null predicate matching the rows that violate the check."""
        value = quoted_column(self.column)
        if self.kind == NOT_NULL:
            return self.applies() & value.isNull()
        out_of_range = F.isnan(value)
        if self.min_value is not None:
            out_of_range |= value < self.min_value
        if self.max_value is not None:
            out_of_range |= value > self.max_value
        return self.applies() & value.isNotNull() & out_of_range


def not_null(column: str) -> Check:
    """Expect ``column`` to contain no nulls. Empty strings pass."""
    return Check(NOT_NULL, column)


def between(column: str, min_value: float | None, max_value: float | None) -> Check:
    """Expect ``column`` within inclusive bounds; ``None`` is unbounded. Null passes, NaN fails."""
    return Check(BETWEEN, column, min_value, max_value)


@dataclass(frozen=True)
class Suite:
    """A named, reusable set of checks."""

    name: str
    checks: tuple[Check, ...]

    def __post_init__(self) -> None:
        if not self.checks:
            raise ValueError(f"The suite {self.name!r} has no checks")

    def require_runnable(self, schema: StructType) -> None:
        """Raise ``ValueError`` listing the reasons if any checks cannot run against ``schema``."""
        errors = [reason for check in self.checks if (reason := check.obstacle(schema))]
        if errors:
            raise ValueError(f"The suite {self.name!r} cannot run: {'; '.join(errors)}")

    def violated(self) -> Column:
        """Return a predicate matching the rows that violate any check."""
        return reduce(or_, (check.violated() for check in self.checks))

    def failed_columns(self) -> Column:
        """Return the comma-separated columns of a row's failed checks, or null for a valid row."""
        column_names = [F.when(check.violated(), check.column) for check in self.checks]
        return F.when(self.violated(), F.concat_ws(",", *column_names))
