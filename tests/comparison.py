"""Compare Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the SQL result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} surplus rows such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows such as {list(missing)[:3]}"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*map(_values, table.columns), strict=True))


def _values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64()).to_pylist()
    if pa.types.is_floating(column.type):
        return [
            "NaN" if v is not None and math.isnan(v) else v for v in column.to_pylist()
        ]
    return column.to_pylist()
