"""Test that table maintenance and merges are crash-safe and idempotent."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopquay.customers import changes
from shopquay.events import merge
from shopquay.events.cleaning import publish_clean_events
from shopquay.sources.files import ParquetFolder, read_parquet, read_table
from shopquay.sources.storage import StoragePath
from shopquay.sources.streams import stream_files
from shopquay.upkeep import compaction
from shopquay.upkeep.compaction import compact_folder
from tests.helpers import (
    crash_at,
    get_file_mtimes,
    make_keyed_df,
    collect_sorted,
    values,
)


@pytest.fixture
def folder(spark, tmp_path):
    return ParquetFolder(spark, str(tmp_path / "landed"))


@pytest.fixture
def three_small_files(spark, folder):
    for keys in ([1, 1], [None], [1, 2]):
        folder.append(make_keyed_df(spark, keys).coalesce(1))
    return [None, 1, 1, 1, 2]


def list_data_files(folder):
    return sorted(Path(folder.path).glob("*.parquet"))


def test_compacted_files_have_disjoint_key_ranges(spark, folder):
    df = spark.range(4_000).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("x")
    )
    folder.append(df.repartition(20))
    compact_folder(spark, folder.path, 80_000)
    file_stats = (
        folder.read()
        .groupBy(F.input_file_name())
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    ranges = sorted(row[1:] for row in file_stats)
    assert len(ranges) > 2
    assert all(previous[1] < current[0] for previous, current in pairwise(ranges))


@pytest.mark.parametrize(("target", "file_count"), [(10**6, 1), (200_000, 2)])
def test_compaction_sorts_large_files_in_small_partitions_and_recovers_from_crash(
    spark, folder, monkeypatch, target, file_count
):
    def spy_in_files(*args):
        partitioned = original_in_files(*args)
        partition_sizes.extend(
            values(partitioned.groupBy(F.spark_partition_id()).count(), "count")
        )
        return partitioned

    original_in_files = compaction._in_files
    partition_sizes = []
    monkeypatch.setattr(compaction, "_in_files", spy_in_files)
    monkeypatch.setattr(compaction, "SORT_BYTES", 40_000, raising=False)
    key = F.expr("CASE WHEN id >= 1500 THEN id WHEN id >= 100 THEN 2000 END").alias(
        "id"
    )
    df = spark.range(4_000).select(
        key, F.sha2(F.col("id").cast("string"), 256).alias("a.b")
    )
    folder.append(df.repartition(20))
    with crash_at(StoragePath, "move_files", 2):
        compact_folder(spark, folder.path, target)
    compact_folder(spark, folder.path, target)
    assert max(partition_sizes) < 700
    assert collect_sorted(folder.read()) == collect_sorted(df)
    assert len(list_data_files(folder)) == file_count
    keys_by_file = sorted(
        pq.read_table(f)["id"].fill_null(-1).to_pylist()
        for f in list_data_files(folder)
    )
    keys = [key for file_keys in keys_by_file for key in file_keys]
    assert keys == sorted(keys)


def test_readers_and_writers_reject_partially_compacted_folder(spark, tmp_path):
    folder = ParquetFolder(spark, str(tmp_path), {"n": F.lit(1)})
    df = make_keyed_df(spark, [1])
    for _ in range(2):
        folder.append(df)
    with crash_at(StoragePath, "move_files", 2):
        compact_folder(spark, folder.path)
    for operation in (
        lambda: read_parquet(spark, folder.path),
        lambda: read_parquet(spark, f"{folder}/n=1"),
        lambda: stream_files(spark, folder.path, df.schema),
        lambda: folder.read(df.schema),
        lambda: folder.append(df),
    ):
        with pytest.raises(RuntimeError, match="must be run again"):
            operation()


def test_compaction_preserves_rows_and_is_idempotent(spark, folder, three_small_files):
    assert compact_folder(spark, folder.path) == (3, 1, 5)
    compacted_files = list_data_files(folder)
    assert compact_folder(spark, folder.path) == (1, 1, 0)
    assert list_data_files(folder) == compacted_files
    assert values(folder.read()) == three_small_files


def test_compaction_approximates_target_size_and_skips_large_files(spark, folder):
    def make_hashed_df(num_rows):
        return spark.range(num_rows).select(
            "id", F.sha2(F.col("id").cast("string"), 256).alias("x")
        )

    folder.append(make_hashed_df(2_000).coalesce(1))
    [large_file] = list_data_files(folder)
    folder.append(make_hashed_df(6_000).repartition(40))
    target_bytes = 100_000
    result = compact_folder(spark, folder.path, target_bytes)
    sizes = [
        path.stat().st_size for path in list_data_files(folder) if path != large_file
    ]
    assert large_file.exists()
    assert result == (41, len(sizes) + 1, 6_000)
    assert all(0.6 * target_bytes < size < 1.2 * target_bytes for size in sizes)


def test_compaction_preserves_partitions_and_handles_schema_drift(spark, tmp_path):
    folder = ParquetFolder(spark, str(tmp_path), {"sign": F.sign("id")})
    folder.append(make_keyed_df(spark, [-1, 1]).drop("label"))
    folder.append(make_keyed_df(spark, [-2, 2]))
    before = collect_sorted(folder.read().select("id", "label", "sign"))
    assert compact_folder(spark, folder.path) == (4, 2, 4)
    assert collect_sorted(folder.read().select("id", "label", "sign")) == before


@pytest.mark.parametrize(
    ("step", "call_no"),
    [("write_text", 1), ("move_files", 1), ("move_files", 2), ("move_to", 1)],
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, folder, three_small_files, step, call_no
):
    with crash_at(StoragePath, step, call_no):
        compact_folder(spark, folder.path)
    if step == "write_text":
        assert values(folder.read()) == three_small_files
    else:
        with pytest.raises(RuntimeError, match="must be run again"):
            folder.read()
    compact_folder(spark, folder.path)
    folder.append(make_keyed_df(spark, [3]))
    assert values(folder.read()) == [*three_small_files, 3]


@pytest.mark.parametrize("files_moved", [1, 2])
def test_compaction_resumes_after_crash_between_file_moves(
    spark, folder, three_small_files, files_moved
):
    with crash_at(StoragePath, "move_files"):
        compact_folder(spark, folder.path)
    [staging_dir] = Path(folder.path, compaction.STAGING_DIR).iterdir()
    file_names = [path.name for path in list_data_files(folder)[:files_moved]]
    StoragePath(spark, folder.path).move_files(
        file_names, StoragePath(spark, f"{staging_dir}/old")
    )
    compact_folder(spark, folder.path)
    assert values(folder.read()) == three_small_files


def test_compaction_rejects_folder_with_spark_metadata_log(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="own list of files"):
        compact_folder(spark, str(tmp_path))


def test_compaction_leaves_files_unchanged_on_row_count_mismatch(
    spark, folder, three_small_files, monkeypatch, tmp_path
):
    original_write = compaction.write_and_read
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.setattr(
        compaction, "write_and_read", lambda df, path: original_write(df.limit(4), path)
    )
    with pytest.raises(RuntimeError, match="4 rows instead of 5"):
        compact_folder(spark, folder.path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_merge_changes_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    change_log = read_table(spark, awkward_dir, "ecommerce_changes")
    table = changes.get_customer_table(spark, str(tmp_path))
    table.replace(
        changes.build_initial_states(read_table(spark, awkward_dir, "ecommerce"))
    )
    initial = collect_sorted(changes.read_current_customers(table))
    with crash_at(StoragePath, "write_text"):
        changes.merge_changes(table, change_log)
    assert collect_sorted(changes.read_current_customers(table)) == initial

    changes.merge_changes(table, change_log)
    merged = collect_sorted(changes.read_current_customers(table))
    for replay in (change_log, change_log.where("change_id < 100")):
        changes.merge_changes(table, replay)
        assert (
            collect_sorted(changes.read_current_customers(table)) == merged != initial
        )


def test_merging_topic_events_is_idempotent(spark, awkward_dir, folder):
    merge.initialize_from_snapshot(
        folder, read_table(spark, awkward_dir, "clickstream")
    )
    streamed_events = merge.topic_events(
        read_table(spark, awkward_dir, "click_messages")
    )
    assert merge.insert_new_events(folder, streamed_events) > 0
    assert merge.insert_new_events(folder, streamed_events) == 0


def test_clean_and_quarantined_counts_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    events = read_table(spark, awkward_dir, "clickstream")
    clean = publish_clean_events(events, f"{tmp_path}/clean", f"{tmp_path}/unknown")
    quarantined = read_parquet(spark, f"{tmp_path}/unknown")
    assert collect_sorted(quarantined) == collect_sorted(
        events.where("event_type = ''")
    )
    assert sum(values(clean, "copies")) + quarantined.count() == events.count()
