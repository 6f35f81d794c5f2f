"""Column profiling, usually the first step in writing a check suite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from shopquay.functions.structs import quoted_column, record
from shopquay.functions.text import is_not_blank


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile ``df`` in a single scan, returning one row per column.

    Every column gets ``row_count``, ``null_count`` and an exact ``distinct_count``. Integer columns
    also get ``min_value`` and ``max_value``; string columns get ``blank_count`` and ``max_length``.
    Metrics that do not apply to a column are null.
    """
    profiles = F.array(*[_profile_column(field) for field in df.schema])
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _profile_column(field: StructField) -> Column:
    value = quoted_column(field.name)
    null_value = F.lit(None)
    is_integer = isinstance(field.dataType, IntegralType)
    is_string = isinstance(field.dataType, StringType)
    return record(
        column_name=field.name,
        row_count=F.count("*"),
        null_count=F.count("*") - F.count(value),
        distinct_count=F.count_distinct(value),
        min_value=(F.min(value) if is_integer else null_value).cast("long"),
        max_value=(F.max(value) if is_integer else null_value).cast("long"),
        blank_count=(
            F.count_if(~is_not_blank(value)) if is_string else null_value
        ).cast("long"),
        max_length=(F.max(F.length(value)) if is_string else null_value).cast("int"),
    )
