"""Tests for how a topic's micro-batch is shuffled and written. All messages are synthetic."""

import json
import re
from datetime import UTC, datetime, timedelta

import pytest

from shopquay import schemas
from shopquay.events.messages import RECORD_KEY
from shopquay.operators import joins
from shopquay.sources import files
from shopquay.sources.literals import from_rows
from shopquay.streaming import landing
from tests.helpers import get_physical_plan, spark_settings, collect_sorted, values

START = datetime(2025, 4, 5, 12, tzinfo=UTC)


class SingleBatchRunner:
    """Stream runner stub that processes a static DataFrame as a single micro-batch."""

    def for_each_batch(self, df, process_batch):
        process_batch(df, 0)


def make_message(partition_no, offset, received_at=START, valid=True):
    text_fields = dict.fromkeys(schemas.EVENT_TEXT_COLUMNS, "x")
    payload = json.dumps({"id": 1, "event_time": START.isoformat(), **text_fields})
    return offset, partition_no, received_at, None, payload if valid else None


@pytest.fixture
def land(spark, tmp_path):
    def land_batch(messages):
        path = str(tmp_path / "landed")
        landing.split_by_delay(
            from_rows(spark, messages, schemas.MESSAGE_SCHEMA),
            path,
            SingleBatchRunner(),
        )
        return collect_sorted(
            landing.read_records(spark, path).select(*RECORD_KEY, "status")
        )

    return land_batch


@pytest.fixture(autouse=True)
def batch_size(request, monkeypatch):
    """Set thresholds so a tiny batch counts as small, large or huge (too large to broadcast)."""
    size = getattr(request, "param", "large")
    if size != "small":
        monkeypatch.setattr(landing, "_SMALL_BATCH_ROWS", 1)
        monkeypatch.setattr(landing, "_LEAST_RANGE_ROWS", 1)
    if size == "huge":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)


@pytest.mark.parametrize("batch_size", ["large", "huge"], indirect=True)
def test_events_are_shuffled_once_in_first_and_later_batches(spark, land, monkeypatch):
    original_write = files.write_parquet
    event_shuffle_counts = []

    def count_shuffles_and_write(df, *args):
        column_counts = re.findall(
            r"\) Exchange\nInput \[(\d+)\]", get_physical_plan(df)
        )
        event_shuffle_counts.append(
            sum(int(count) > len(RECORD_KEY) for count in column_counts)
        )
        original_write(df, *args)

    monkeypatch.setattr(files, "write_parquet", count_shuffles_and_write)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        land([make_message(0, 1), make_message(0, 2)])
        assert len(land([make_message(0, 2), make_message(0, 3)])) == 3
    assert event_shuffle_counts == [1, 1]


@pytest.mark.parametrize("batch_size", ["small", "large", "huge"], indirect=True)
def test_deduplicates_keys_across_batches_and_null_keys_within_batch(land):
    next_day = START + timedelta(days=1)
    batch = [
        *[make_message(0, 1), make_message(0, 1), make_message(1, 1, next_day)],
        *[
            make_message(0, 2, next_day),
            make_message(0, 2, next_day + timedelta(days=1)),
        ],
        *[
            make_message(None, 3),
            make_message(None, 3),
            make_message(0, None),
            make_message(None, None),
        ],
        *[make_message(0, 4, received_at=None), make_message(0, 5, valid=False)],
    ]
    deduplicated = [(0, 1, "on_time"), (0, 2, "late"), (1, 1, "late")]
    unmatched = [
        (*key, "on_time") for key in ((None, None), (None, 3), (0, None), (0, 4))
    ]
    assert land([]) == []
    assert sorted(land(batch), key=str) == sorted(deduplicated + unmatched, key=str)
    assert sorted(land(batch), key=str) == sorted(deduplicated + 2 * unmatched, key=str)
    assert len(land([])) == len(deduplicated + 2 * unmatched)


def test_offset_range_repartitioning_deduplicates_hot_key(spark, land):
    messages = [*[make_message(0, 7)] * 1_500, *(make_message(0, n) for n in range(20))]
    batch_df = from_rows(spark, messages, schemas.MESSAGE_SCHEMA).drop("msg_key")
    deliveries_df = batch_df.selectExpr("*", "false AS landed")
    repartitioned_df = landing._repartition_by_offset_range(
        deliveries_df, landing._summarize_batch(batch_df)
    )
    assert values(repartitioned_df, "msg_offset") == list(range(20))
    assert land(messages) == land(messages) == [(0, n, "on_time") for n in range(20)]


def test_backlog_tasks_do_not_write_to_every_date_partition(
    land, monkeypatch, tmp_path
):
    monkeypatch.setattr(landing, "_LEAST_RANGE_ROWS", 50)
    assert (
        len(
            land(
                [
                    make_message(0, n, START + timedelta(days=n // 40))
                    for n in range(400)
                ]
            )
        )
        == 400
    )
    file_names = [file.name for file in tmp_path.rglob("part-*.parquet")]
    num_tasks = len({name.split("-")[1] for name in file_names})
    assert num_tasks == 8
    assert len(file_names) < num_tasks + 10
