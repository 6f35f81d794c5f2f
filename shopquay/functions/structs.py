"""Helpers for quoting column names, building structs and exploding them into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_column(name: str) -> Column:
    """Reference a column by its literal ``name``, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def record(**fields: object) -> Column:
    """Build a struct of named fields, treating non-Column values as literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator for ``select`` that expands each input row into one row per record."""
    return F.inline(F.array(*[record(**fields) for fields in records]))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` to prevent repeated evaluation; use in ``select`` or ``withColumn``.

    The optimizer inlines a column's expression into every downstream filter that references it,
    but it cannot inline through a generator.
    """
    return F.explode(F.array(value))
