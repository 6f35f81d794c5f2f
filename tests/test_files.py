"""Tests for Parquet sinks, CSV reports, staged replacement, state files and scratch directories."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shopquay import workspace
from shopquay.schemas import MESSAGE_SCHEMA
from shopquay.sources import files
from shopquay.sources.literals import from_rows
from shopquay.sources.staging import (
    finish_replacement,
    get_backup_dir,
    staged_replacement,
)
from shopquay.sources.storage import StoragePath
from shopquay.sources.streams import to_message_schema
from tests.helpers import (
    crash_at,
    get_file_mtimes,
    make_keyed_df,
    spark_settings,
    collect_sorted,
    values,
)


@pytest.fixture
def folder(spark, tmp_path):
    return files.ParquetFolder(spark, str(tmp_path / "rows"))


def test_append_preserves_existing_files_and_duplicates(spark, folder):
    assert folder.replace(make_keyed_df(spark, [1, 2])) == 2
    initial_files = set(Path(folder.path).glob("part-*"))
    assert folder.append(make_keyed_df(spark, [2, 3])) == 2
    assert values(folder.read()) == [1, 2, 2, 3]
    assert initial_files < set(Path(folder.path).glob("part-*"))


@pytest.mark.parametrize("order", [1, -1])
def test_read_merges_schemas_across_files(spark, folder, order):
    for batch_df in [
        make_keyed_df(spark, [1]).drop("label"),
        make_keyed_df(spark, [2]),
    ][::order]:
        folder.append(batch_df)
    assert collect_sorted(folder.read().select("id", "label")) == [
        (1, None),
        (2, "row 2"),
    ]


def test_append_does_not_commit_task_output_from_aborted_write(spark, folder, tmp_path):
    folder.replace(make_keyed_df(spark, [1]))
    files.write_parquet(make_keyed_df(spark, [2]), str(tmp_path / "killed"))
    shutil.copytree(
        tmp_path / "killed", f"{folder.path}/_temporary/0/task_1_0001_m_000000"
    )
    folder.append(make_keyed_df(spark, [2]))
    assert values(folder.read()) == [1, 2]


@pytest.mark.parametrize("order", [1, -1])
def test_append_rejects_mismatched_partitioning(spark, folder, order):
    first_sink, second_sink = [
        folder,
        files.ParquetFolder(spark, folder.path, {"n": F.col("id")}),
    ][::order]
    first_sink.append(make_keyed_df(spark, [1]))
    with pytest.raises(ValueError, match="not partitioned like this load"):
        second_sink.append(make_keyed_df(spark, [2]))


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, folder):
    with spark_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for key in (1, 2):
            files.write_parquet(
                make_keyed_df(spark, [key]), folder.path, partition_by=["id"]
            )
    assert values(folder.read()) == [2]


def test_csv_report_is_single_sorted_file_and_round_trips(spark, tmp_path):
    df = from_rows(
        spark, [(3, None), (1, "[30,45)"), (2, ' a "b"\nc ')], "n int, label string"
    )
    files.write_csv_report(df, str(tmp_path), order=["n"])
    [report_path] = tmp_path.glob("*.csv")
    assert report_path.read_text() == 'n,label\n1,"[30,45)"\n2," a ""b""\nc "\n3,\n'
    assert collect_sorted(
        files.read_csv_report(spark, str(tmp_path), df.schema)
    ) == collect_sorted(df)


@pytest.mark.parametrize("copies", [1, 7, 10_000, 20_001])
def test_from_rows_repeats_each_row_exactly(spark, copies):
    df = from_rows(spark, [(1,), (1,), (None,)], "id long", repeat=copies)
    assert collect_sorted(df.groupBy("id").count()) == [(None, copies), (1, 2 * copies)]


def test_staged_replacement_can_read_from_target_and_keeps_backup(spark, folder):
    folder.replace(make_keyed_df(spark, [1, 2]))
    with staged_replacement(folder.read().where("id = 2"), folder.path) as staged_df:
        assert values(staged_df) == [2]
        assert values(folder.read()) == [1, 2]
    assert values(folder.read()) == [2]
    backup_dir = get_backup_dir(spark, folder.path)
    assert [
        values(files.read_parquet(spark, f"{backup_dir}/{run}"))
        for run in backup_dir.names()
    ] == [[1, 2]]


def test_failed_staged_replacement_leaves_files_unchanged(spark, folder, tmp_path):
    folder.replace(make_keyed_df(spark, [1]))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(KeyError), staged_replacement(
        make_keyed_df(spark, [2]), folder.path
    ):
        raise KeyError
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(("rename_no", "expected"), [(1, [1]), (2, [2])])
def test_interrupted_swap_recovers_to_consistent_state(
    spark, folder, rename_no, expected
):
    folder.replace(make_keyed_df(spark, [1]))
    replacement = staged_replacement(make_keyed_df(spark, [2]), folder.path)
    with crash_at(StoragePath, "move_to", rename_no), replacement:
        pass
    finish_replacement(spark, folder.path)
    assert values(folder.read()) == expected


def test_state_file_is_readable_after_manual_edit(spark, tmp_path):
    state_path = StoragePath(spark, tmp_path.as_uri()) / "new" / "state.txt"
    assert state_path.read_text() is None
    state_path.write_text("één")
    assert state_path.read_text() == "één"
    (tmp_path / "new" / "state.txt").write_text("two")
    assert state_path.read_text() == "two"


def test_rename_over_overwrites_existing_state_file(spark, tmp_path):
    (tmp_path / "draft").write_text("new")
    (tmp_path / "state").write_text("old")
    draft_path, state_path = (
        StoragePath(spark, str(tmp_path / name)) for name in ("draft", "state")
    )
    state_path._rename_over(draft_path._path)
    assert state_path.read_text() == "new"


def test_scratch_dir_is_created_in_shared_dir_and_removed_on_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with workspace.ScratchDir(spark, "passing") as scratch:
        assert values(scratch.save(make_keyed_df(spark, [1]))) == [1]
        assert list(shared_dir.glob("passing-*"))
    assert not list(shared_dir.glob("passing-*"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_converts_kafka_records_to_message_schema(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages_df = to_message_schema(
        from_rows(spark, [(None, "é".encode(), 2, 7, None)], schema)
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_sorted(messages_df) == [(7, 2, None, None, "é")]
