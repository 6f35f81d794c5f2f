"""Tests for upserts into range-partitioned tables."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopquay.sources import merged
from shopquay.sources.literals import from_rows
from shopquay.sources.merged import MergedTable, list_unreferenced_dirs
from shopquay.sources.storage import StoragePath
from tests.helpers import crash_at, get_physical_plan, collect_sorted


@pytest.fixture
def open_table(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return lambda: MergedTable(
        spark, str(tmp_path), sum_by_id, F.floor(F.col("id") / 100)
    )


def make_unit_counts(spark, keys):
    return from_rows(spark, [(key, 1) for key in keys], "id long, n long")


def test_upsert_merges_on_write_so_read_needs_no_shuffle(spark, open_table):
    table, expected = open_table(), Counter()
    assert table.read(make_unit_counts(spark, []).schema).isEmpty()
    for keys in ([None, *range(-150, 300)], [None, 7, 7, -120, 600], [], [7, 299]):
        table.upsert(make_unit_counts(spark, keys), size=len(keys))
        expected.update(keys)
    assert "Exchange" not in get_physical_plan(table.read())
    assert Counter(open_table().read().collect()) == Counter(expected.items())
    assert open_table().notes() == {"size": 2}


def test_single_row_upsert_reads_and_writes_only_affected_range(
    spark, open_table, tmp_path
):
    table = open_table()
    table.replace(make_unit_counts(spark, range(300)))
    unaffected_files = [
        *tmp_path.glob("*/*=0_0/*.parquet"),
        *tmp_path.glob("*/*=2_2/*.parquet"),
    ]
    original_contents = [file.read_bytes() for file in unaffected_files]
    for file in unaffected_files:
        # Deliberately corrupt these files so that any attempt to read them fails.
        file.write_bytes(b"not Parquet")
    table.upsert(make_unit_counts(spark, [150]))
    for file, content in zip(unaffected_files, original_contents, strict=True):
        file.write_bytes(content)
    assert len(unaffected_files) == 2
    assert collect_sorted(table.read()) == [
        (key, 1 + (key == 150)) for key in range(300)
    ]


def test_crash_before_commit_leaves_table_unchanged(spark, open_table):
    open_table().replace(make_unit_counts(spark, [1]))
    with crash_at(StoragePath, "write_text"):
        open_table().upsert(make_unit_counts(spark, [1, 200]))
    assert collect_sorted(open_table().read()) == [(1, 1)]


def test_writer_deletes_only_its_own_superseded_dirs(
    spark, open_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "GRACE_COMMITS", 0)
    open_table().replace(make_unit_counts(spark, [1]))
    [previous_writer_dir] = tmp_path.glob("*/*=0_0")
    table = open_table()
    for keys in ([1, 200], [1], [1]):
        table.upsert(make_unit_counts(spark, keys))
    assert [Path(path) for path in list_unreferenced_dirs(spark, str(tmp_path))] == [
        previous_writer_dir
    ]
    assert collect_sorted(table.read()) == [(1, 4), (200, 1)]
