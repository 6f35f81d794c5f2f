"""Shared test helpers."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from shopquay.sources.keyed import DataFrameSource
from shopquay.sources.literals import from_rows


class SimulatedCrash(BaseException):
    """A simulated job crash that bypasses cleanup in ``except Exception`` handlers."""


@contextmanager
def crash_at(owner: object, method: str, call_no: int = 1) -> Iterator[None]:
    """Inject a crash just before call ``call_no`` of ``method`` and assert that it propagates."""
    with fail_at(owner, method, SimulatedCrash(), call_no), pytest.raises(
        SimulatedCrash
    ):
        yield


@contextmanager
def fail_at(
    owner: object, method: str, error: BaseException, call_no: int = 1
) -> Iterator[None]:
    """Temporarily patch ``method`` to raise ``error`` on call number ``call_no``."""
    original: Callable = getattr(owner, method)
    call_count = 0

    def wrapper(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count == call_no:
            raise error
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, wrapper)
        yield


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in sorted order, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def values(df: DataFrame, column: str = "id") -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in collect_sorted(df.select(column))]


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type: str
) -> list:
    """Evaluate ``expression`` for each value in ``inputs``, exposed as column ``v``."""
    df = from_rows(spark, [(value,) for value in inputs], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def make_keyed_df(spark: SparkSession, keys: Iterable[int | None]) -> DataFrame:
    """Build a DataFrame with one row per key; the key is deliberately not the first column."""
    return from_rows(
        spark, [(f"row {key}", key) for key in keys], "label string, id bigint"
    )


def make_keyed_source(
    spark: SparkSession, keys: Iterable[int | None]
) -> DataFrameSource:
    """Wrap the result of :func:`make_keyed_df` as an ingest source."""
    return DataFrameSource(make_keyed_df(spark, keys))


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def brute_force_page_rank(edges: list[tuple], iterations: int) -> dict:
    """Compute reference PageRank scores for ``(source, target, weight)`` edges in plain Python."""
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
