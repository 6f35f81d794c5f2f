"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopquay import schemas, streaming
from shopquay.sources import merged
from shopquay.sources.files import read_parquet, read_table
from shopquay.sources.merged import MergedTable
from shopquay.sources.storage import StoragePath
from shopquay.sources.streams import stream_files
from shopquay.streaming import landing
from shopquay.streaming.carts import StreamingAbandonedCarts
from shopquay.streaming.counts import StreamingTripQuality
from shopquay.streaming.customers import StreamingAgeHistogram
from shopquay.streaming.events import StreamingSessions
from shopquay.streaming.publishing import publish_to_folder
from shopquay.streaming.queries import stream_event_publish
from shopquay.streaming.runs import StreamRunner
from tests.awkward_tables import SCHEMAS
from tests.comparison import assert_matches_sql
from tests.helpers import crash_at, fail_at, collect_sorted


@dataclass
class ShuffledFileSource:
    """A file source that delivers a table's rows in random order, one batch at a time."""

    spark: object
    data_dir: str
    table: str
    folder: Path

    def __post_init__(self):
        arrow_table = pq.read_table(f"{self.data_dir}/{self.table}.parquet")
        indices = random.Random(3).sample(range(len(arrow_table)), len(arrow_table))
        half, fifth = len(indices) // 2, len(indices) // 5
        self.waves = list(
            map(
                arrow_table.take,
                (indices[:half], indices[half:-fifth], indices[-fifth:]),
            )
        )
        self.output = str(self.folder / "output")
        self.run = StreamRunner(str(self.folder / "progress"))
        (self.folder / "inbox").mkdir()

    def stream(self):
        return stream_files(self.spark, str(self.folder / "inbox"), SCHEMAS[self.table])

    def deliver(self):
        pq.write_table(self.waves.pop(0), self.folder / "wave")
        (self.folder / "wave").rename(
            self.folder / "inbox" / f"{len(self.waves)}.parquet"
        )

    def feed(self, start_query: Callable):
        """Restart the query for each batch, deleting the last commit each time to force a replay."""
        for batch_id in range(len(self.waves)):
            self.deliver()
            start_query().awaitTermination()
            for commit in Path(self.run.progress_path, "commits").glob(f"*{batch_id}*"):
                commit.unlink()
        start_query().awaitTermination()

    def assert_result(self, df, sql_name):
        sql = (
            Path(streaming.__file__)
            .with_name(f"{sql_name}.sql")
            .read_text(encoding="utf-8")
        )
        assert_matches_sql(df, sql, self.data_dir)


@pytest.fixture(autouse=True)
def narrow_id_ranges(monkeypatch):
    """Shrink the ID ranges so that even small test tables span many range partitions."""
    monkeypatch.setattr(merged, "ID_RANGE_BITS", 7)


@pytest.fixture
def arrivals(spark, awkward_dir, tmp_path):
    return lambda table: ShuffledFileSource(spark, awkward_dir, table, tmp_path)


def test_late_records_are_written_once_to_separate_partition(spark, arrivals):
    source = arrivals("click_messages")
    source.feed(
        lambda: landing.split_by_delay(source.stream(), source.output, source.run)
    )
    lateness = landing.hourly_lateness(landing.read_records(spark, source.output))
    source.assert_result(lateness, "stream_late_event_cutoff")
    assert {path.name for path in Path(source.output).glob("s*")} == {
        "status=late",
        "status=on_time",
    }


def test_range_partitioned_batches_are_idempotent_on_replay(
    spark, arrivals, monkeypatch
):
    for name in ("_SMALL_BATCH_ROWS", "_LEAST_RANGE_ROWS", "_HOT_DELIVERIES"):
        monkeypatch.setattr(landing, name, 20)
    source = arrivals("click_messages")
    source.feed(
        lambda: landing.split_by_delay(source.stream(), source.output, source.run)
    )
    lateness = landing.hourly_lateness(landing.read_records(spark, source.output))
    source.assert_result(lateness, "stream_late_event_cutoff")


@pytest.mark.parametrize("upsert_no", [1, 2])
def test_abandoned_carts_recover_from_failure_in_either_upsert(
    spark, arrivals, upsert_no
):
    source = arrivals("clickstream")
    carts = StreamingAbandonedCarts(spark, source.output)
    while source.waves:
        source.deliver()
        failure = fail_at(MergedTable, "upsert", OSError("storage down"), upsert_no)
        with failure, pytest.raises(StreamingQueryException, match="storage down"):
            carts.follow(source.stream(), source.run).awaitTermination()
        carts.follow(source.stream(), source.run).awaitTermination()
    source.assert_result(carts.read(), "stream_abandoned_carts")


def test_sessions_reject_reprocessing_after_checkpoint_reset(spark, arrivals, tmp_path):
    source = arrivals("clickstream")
    sessions = StreamingSessions(spark, source.output)
    source.deliver()
    sessions.follow(source.stream(), source.run).awaitTermination()
    with pytest.raises(StreamingQueryException, match="was it reset"):
        sessions.follow(
            source.stream(), StreamRunner(str(tmp_path / "fresh"))
        ).awaitTermination()


def test_stream_with_trigger_interval_keeps_running(spark, arrivals):
    source = arrivals("trips")
    quality = StreamingTripQuality(spark, source.output)
    assert quality.read().isEmpty()
    query = quality.follow(
        source.stream(), StreamRunner(source.run.progress_path, "200 milliseconds")
    )
    try:
        while source.waves:
            source.deliver()
            query.processAllAvailable()
    finally:
        query.stop()
    source.assert_result(quality.read(), "stream_quality_monitor")


def test_events_round_trip_through_publishing_and_landing(
    spark, awkward_dir, arrivals, tmp_path
):
    source = arrivals("clickstream")
    source.feed(lambda: publish_to_folder(source.stream(), source.output, source.run))
    messages = stream_files(spark, source.output, schemas.MESSAGE_SCHEMA)
    landing_path = f"{tmp_path}/landed"
    landing.land_stream(
        messages, landing_path, StreamRunner(f"{tmp_path}/landing")
    ).awaitTermination()
    events = read_table(spark, awkward_dir, "clickstream")
    assert collect_sorted(
        landing.read_records(spark, landing_path).select(*events.columns)
    ) == collect_sorted(events)
    assert read_parquet(spark, source.output).count() == events.count()


def test_each_event_is_published_once_keyed_by_user(spark, data_dir):
    events = read_table(spark, data_dir, "clickstream").select("id", "user_id")
    assert collect_sorted(
        stream_event_publish(spark, data_dir).drop("payload")
    ) == collect_sorted(events)


def test_crash_during_publish_preserves_previous_histogram(
    spark, awkward_dir, tmp_path
):
    histogram = StreamingAgeHistogram(spark, str(tmp_path))
    customers = read_table(spark, awkward_dir, "ecommerce")
    histogram.start_from(customers)
    published = collect_sorted(histogram.read())
    with crash_at(StoragePath, "write_bytes"):
        histogram.start_from(customers)
    assert collect_sorted(histogram.read()) == published != []
