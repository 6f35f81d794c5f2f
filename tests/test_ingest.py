"""Tests for snapshot and incremental ingestion, including failure recovery."""

import subprocess
import sys
import time
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shopquay.ingest import snapshot
from shopquay.ingest.incremental import ingest_incremental
from shopquay.ingest.live import repeat_ingest
from shopquay.ingest.marks import (
    LEGACY_WATERMARK_PATH,
    MarkFile,
    parse_watermark,
    parse_watermark_column,
)
from shopquay.ingest.ranges import compute_balanced_ranges
from shopquay.ingest.recent import RecentKeys
from shopquay.ingest.targets import date_partitioned_target
from shopquay.quality.checks import Suite, between, not_null
from shopquay.quality.validation import QualityError
from shopquay.sources.catalog import CatalogTable
from shopquay.sources.files import ParquetFolder
from shopquay.sources.jdbc import JdbcSource
from shopquay.sources.keyed import DataFrameSource
from shopquay.sources.literals import from_rows
from tests.awkward_tables import IDS, WATERMARK_TEXTS, START
from tests.helpers import (
    crash_at,
    evaluate_expression,
    get_file_mtimes,
    make_keyed_df,
    make_keyed_source,
    collect_sorted,
    values,
)

KEY_SUITE = Suite("keyed", (not_null("id"), between("id", 0, 99)))


@pytest.fixture
def folder(spark, tmp_path):
    return ParquetFolder(spark, str(tmp_path / "landed"))


@pytest.fixture(params=["folder", "catalog"])
def target(request, spark, folder, tmp_path):
    namespace = f"raw_{uuid4().hex}"
    return {
        "folder": folder,
        "catalog": CatalogTable(spark, "people", namespace, warehouse=str(tmp_path)),
    }[request.param]


@pytest.fixture
def mark_path(tmp_path):
    return tmp_path / "mark.txt"


@pytest.fixture
def marks(spark, mark_path):
    return MarkFile(spark, str(mark_path))


def test_snapshot_overwrites_target_even_when_source_is_empty(spark, target):
    for keys in ([1, 2], [2, 3, 3], []):
        assert snapshot.ingest_snapshot(make_keyed_source(spark, keys), target) == len(
            keys
        )
        assert collect_sorted(target.read()) == collect_sorted(
            make_keyed_df(spark, keys)
        )
    assert target.read().columns == ["label", "id"]


def test_managed_catalog_table_supports_orc(spark):
    table = CatalogTable(spark, "people", "managed", table_format="orc")
    table.replace(make_keyed_df(spark, [1]))
    table.append(make_keyed_df(spark, [2]).select("id", "label"))
    assert collect_sorted(spark.table("managed.people")) == [("row 1", 1), ("row 2", 2)]


def test_invalid_snapshot_reports_failed_checks_and_leaves_files_unchanged(
    spark, folder, tmp_path
):
    snapshot.ingest_validated_snapshot(
        make_keyed_source(spark, [1]), folder.path, KEY_SUITE
    )
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(QualityError, match=r"failed: between\(id, 0, 99\) in 2 rows$"):
        snapshot.ingest_validated_snapshot(
            make_keyed_source(spark, [2, -1, 100]), folder.path, KEY_SUITE
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_failing_source_does_not_block_other_snapshots(
    spark, database, folder, tmp_path
):
    snapshots = [
        snapshot.ValidatedSnapshot(
            JdbcSource(spark, database, "absent"), f"{tmp_path}/a", KEY_SUITE
        ),
        snapshot.ValidatedSnapshot(
            make_keyed_source(spark, [None]), f"{tmp_path}/b", KEY_SUITE
        ),
        snapshot.ValidatedSnapshot(
            make_keyed_source(spark, [1]), folder.path, KEY_SUITE
        ),
    ]
    with pytest.raises(ExceptionGroup) as exc_info:
        snapshot.ingest_validated_snapshots(snapshots)
    assert len(exc_info.value.exceptions) == 1
    assert values(folder.read()) == [1]


def test_incremental_runs_full_load_then_delta_then_skips(
    spark, target, marks, tmp_path
):
    target.replace(make_keyed_df(spark, [999]))
    assert ingest_incremental(make_keyed_source(spark, range(3)), target, marks) == (
        "full",
        3,
        2,
    )
    assert ingest_incremental(make_keyed_source(spark, range(5)), target, marks) == (
        "delta",
        2,
        4,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert ingest_incremental(make_keyed_source(spark, range(5)), target, marks) == (
        "skipped",
        0,
        4,
    )
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted(target.read()) == collect_sorted(
        make_keyed_df(spark, range(5))
    )


def test_empty_initial_load_preserves_existing_data(spark, folder, marks):
    folder.replace(make_keyed_df(spark, [1]))
    assert ingest_incremental(make_keyed_source(spark, []), folder, marks) == (
        "skipped",
        0,
        None,
    )
    assert values(folder.read()) == [1]


@pytest.mark.parametrize(
    ("text", "mode", "landed"),
    [(" \n7", "full", [None, -1, 0, 1]), ("0", "delta", [1])],
)
def test_blank_watermark_is_unset_but_zero_is_valid(
    spark, folder, marks, mark_path, text, mode, landed
):
    mark_path.write_text(text)
    assert (
        ingest_incremental(
            make_keyed_source(spark, [None, -1, 0, 1]), folder, marks
        ).mode
        == mode
    )
    assert values(folder.read()) == landed
    assert mark_path.read_text() == "1\n"


@pytest.mark.parametrize(
    ("text", "key", "complaint"),
    [
        ("abc", "id", "not a 64-bit"),
        ("", "ID", "missing"),
        ("1", "label", "not an integer"),
    ],
)
def test_invalid_watermark_or_key_fails_before_writing(
    spark, folder, marks, mark_path, text, key, complaint
):
    mark_path.write_text(text)
    with pytest.raises(ValueError, match=complaint):
        ingest_incremental(make_keyed_source(spark, [5]), folder, marks, key)
    assert list(mark_path.parent.iterdir()) == [mark_path]


def test_watermark_with_missing_target_raises(spark, folder, marks, tmp_path):
    ingest_incremental(make_keyed_source(spark, [1]), folder, marks)
    missing_target = ParquetFolder(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(FileNotFoundError):
        ingest_incremental(make_keyed_source(spark, [1, 2]), missing_target, marks)


@pytest.mark.parametrize("step", ["announce", "commit"])
def test_interrupted_runs_do_not_lose_or_duplicate_rows(spark, target, marks, step):
    with crash_at(MarkFile, step):
        ingest_incremental(make_keyed_source(spark, range(2)), target, marks)
    assert (
        ingest_incremental(make_keyed_source(spark, range(3)), target, marks).mode
        == "full"
    )
    for size in (5, 7):
        with crash_at(MarkFile, step):
            ingest_incremental(make_keyed_source(spark, range(size)), target, marks)
        assert marks.read() == 2
    assert (
        ingest_incremental(make_keyed_source(spark, range(9)), target, marks).mark == 8
    )
    assert collect_sorted(target.read()) == collect_sorted(
        make_keyed_df(spark, range(9))
    )


def test_retry_completes_partially_written_batch(spark, folder, marks):
    ingest_incremental(make_keyed_source(spark, range(3)), folder, marks)
    marks.announce(8)
    folder.append(make_keyed_df(spark, [4, 8]))
    assert ingest_incremental(make_keyed_source(spark, range(9)), folder, marks) == (
        "delta",
        4,
        8,
    )
    assert values(folder.read()) == list(range(9))


def test_resumes_from_watermark_inside_target_dir(spark, folder):
    folder.replace(make_keyed_df(spark, range(5)))
    watermark_path = Path(folder.path, "_metadata", "last_id.txt")
    watermark_path.parent.mkdir()
    watermark_path.write_text("2")
    ingest_incremental(
        make_keyed_source(spark, range(7)), folder, MarkFile(spark, str(watermark_path))
    )
    assert values(folder.read()) == list(range(7))


@pytest.mark.parametrize(
    "stop", [(MarkFile, "announce"), (MarkFile, "commit"), (RecentKeys, "add")]
)
def test_crash_while_ingesting_late_rows_creates_no_duplicates(
    spark, folder, marks, stop
):
    recent_keys = RecentKeys(spark, marks)
    ingest_incremental(
        make_keyed_source(spark, [1, 9]), folder, marks, recent=recent_keys
    )
    with crash_at(*stop):
        ingest_incremental(
            make_keyed_source(spark, [1, 5, 9, 12]), folder, marks, recent=recent_keys
        )
    ingest_incremental(
        make_keyed_source(spark, [1, 5, 9, 10, 12]), folder, marks, recent=recent_keys
    )
    assert values(folder.read()) == [1, 5, 9, 10, 12]


def test_key_gaps_are_rechecked_before_expiring(spark, folder, marks):
    recent_keys = RecentKeys(spark, marks, longest_transaction=timedelta(0))
    for keys in ([1, 9], [1, 5, 9, 20]):
        ingest_incremental(
            make_keyed_source(spark, keys), folder, marks, recent=recent_keys
        )
    assert (values(folder.read()), recent_keys.floor()) == ([1, 5, 9, 20], 9)


@pytest.mark.parametrize("has_warehouse", [True, False])
def test_recovers_missing_catalog_entry_without_data_loss(
    spark, marks, tmp_path, has_warehouse
):
    namespace = f"raw_{uuid4().hex}"
    table = CatalogTable(
        spark, "people", namespace, warehouse=str(tmp_path) * has_warehouse
    )
    default_location = f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace}.db"
    # Simulate an earlier process with an in-memory catalog: only data files and the watermark remain.
    sink = ParquetFolder(
        spark, f"{tmp_path / namespace if has_warehouse else default_location}/people"
    )
    ingest_incremental(make_keyed_source(spark, range(3)), sink, marks)
    with crash_at(MarkFile, "commit"):
        ingest_incremental(make_keyed_source(spark, range(5)), sink, marks)
    assert ingest_incremental(make_keyed_source(spark, range(8)), table, marks) == (
        "delta",
        3,
        7,
    )
    assert values(spark.table(table.name)) == list(range(8))
    table.replace(make_keyed_df(spark, [1]))
    assert values(table.read()) == [1]


def test_new_process_resumes_interrupted_catalog_ingest(
    spark, marks, tmp_path, monkeypatch
):
    table = CatalogTable(spark, "people", f"raw_{uuid4().hex}", warehouse=str(tmp_path))
    ingest_incremental(make_keyed_source(spark, range(3)), table, marks)
    with crash_at(MarkFile, "commit"):
        ingest_incremental(make_keyed_source(spark, range(5)), table, marks)
    make_keyed_df(spark, range(8)).write.parquet(f"{tmp_path}/source")
    cli_args = [
        f"--source-path={tmp_path}/source",
        f"--catalog-table={table.table}",
        f"--namespace={table.namespace}",
        f"--warehouse={table.warehouse}",
        f"--mark={marks}",
    ]
    monkeypatch.setenv("PYTHONPATH", str(Path(__file__).parents[1]), prepend=":")
    command = [sys.executable, "-m", "shopquay", "incremental", *cli_args]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    assert (values(table.read()), marks.read()) == (list(range(8)), 7)


def test_missing_target_raises_after_interrupted_run(spark, folder, marks, tmp_path):
    ingest_incremental(make_keyed_source(spark, [1]), folder, marks)
    marks.announce(2)
    with pytest.raises(FileNotFoundError):
        ingest_incremental(
            make_keyed_source(spark, [2]), ParquetFolder(spark, f"{tmp_path}/no"), marks
        )


def test_empty_partitioned_snapshot_preserves_schema_and_allows_appends(
    spark, tmp_path
):
    sink = date_partitioned_target(spark, str(tmp_path), "at")
    df = from_rows(spark, [(1, START)], "id long, at timestamp")
    snapshot.ingest_snapshot(DataFrameSource(df.where("id < 0")), sink)
    assert sink.read().dtypes == [*df.dtypes, ("event_date", "date")]
    sink.append(df)
    assert values(sink.read()) == [1]


def test_legacy_watermark_is_detected_automatically(spark, folder):
    folder.replace(make_keyed_df(spark, [None, 2, 2]))
    legacy_path = Path(folder.path, LEGACY_WATERMARK_PATH)
    watermark_file = MarkFile.beside(spark, folder.path)
    legacy_path.parent.mkdir()
    legacy_path.write_text("two")
    with pytest.raises(ValueError, match="last_ingested_id"):
        ingest_incremental(make_keyed_source(spark, range(4)), folder, watermark_file)
    legacy_path.write_text("2")
    assert ingest_incremental(
        make_keyed_source(spark, range(4)), folder, watermark_file
    ) == ("delta", 1, 3)
    assert values(folder.read()) == [None, 2, 2, 3]


@given(st.lists(st.integers(0, len(IDS)), max_size=3))
def test_incremental_loads_match_snapshot_for_any_split(spark, tmp_path_factory, sizes):
    sink = ParquetFolder(spark, str(tmp_path_factory.mktemp("split") / "landed"))
    watermark_file = MarkFile.beside(spark, sink.path)
    for size in [*sorted(sizes), len(IDS)]:
        ingest_incremental(make_keyed_source(spark, IDS[:size]), sink, watermark_file)
    assert values(sink.read()) == IDS


def test_late_events_update_only_their_date_partition(spark, marks, tmp_path):
    events = [
        (n, START + timedelta(hours=hours)) for n, hours in enumerate([0, 24, 48, 23])
    ]
    sink = date_partitioned_target(spark, str(tmp_path / "days"), "at")

    def run_ingest(num_events):
        df = from_rows(spark, events[:num_events], "id long, at timestamp")
        ingest_incremental(DataFrameSource(df), sink, marks)

    run_ingest(2)
    mtimes_before = get_file_mtimes(tmp_path / "days" / "event_date=2025-03-04")
    with crash_at(MarkFile, "commit"):
        run_ingest(4)
    run_ingest(4)
    assert collect_sorted(sink.read().select("id", F.day("event_date"))) == [
        (0, 3),
        (1, 4),
        (2, 5),
        (3, 3),
    ]
    assert (
        get_file_mtimes(tmp_path / "days" / "event_date=2025-03-04")
        == mtimes_before
        != {}
    )


def test_python_and_spark_watermark_parsers_match(spark):
    def parse_in_python(text):
        try:
            return parse_watermark(text), False
        except ValueError:
            return None, True

    spark_results = evaluate_expression(
        spark, F.struct(*parse_watermark_column("v")), WATERMARK_TEXTS, "string"
    )
    assert [tuple(row) for row in spark_results] == [
        parse_in_python(text) for text in WATERMARK_TEXTS
    ]


def test_live_ingest_stops_only_after_max_consecutive_failures(spark):
    outcomes = iter([False, False, True, False, False, False, True])

    def run_flaky_ingest():
        if not next(outcomes):
            raise ConnectionError("database down")

    with pytest.raises(StreamingQueryException, match="database down"):
        repeat_ingest(
            spark, run_flaky_ingest, "10 milliseconds", max_failures=3
        ).awaitTermination(120)
    assert list(outcomes) == [True]


@pytest.mark.parametrize(
    ("keys", "ranges"),
    [
        ([], 32),
        ([7], 32),
        (IDS[:31], 32),
        (IDS[:33], 32),
        (IDS, 32),
        (IDS, 200),
        ([-5, *range(2**62, 2**62 + 150_000)], 32),
    ],
    ids=lambda value: f"{len(value)} keys" if isinstance(value, list) else None,
)
def test_key_ranges_are_contiguous_and_balanced(spark, keys, ranges):
    df = from_rows(spark, [(key,) for key in keys], "id long").repartition(5)
    actual = collect_sorted(compute_balanced_ranges(df, "id", ranges))
    assert [row[0] for row in actual] == list(range(1, min(len(keys), ranges) + 1))
    assert all(current[1] == previous[2] + 1 for previous, current in pairwise(actual))
    counts = Counter(
        range_no
        for key in keys
        for range_no, lower, upper, _ in actual
        if lower <= key <= upper
    )
    assert counts.total() == len(keys)
    for range_no, lower, upper, row_count in actual:
        assert keys[0] <= lower <= upper <= keys[-1]
        assert (
            row_count
            == counts[range_no]
            == pytest.approx(len(keys) / len(actual), 0.05, abs=2)
        )
