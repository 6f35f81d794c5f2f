"""Tests for the page report, association rules and events using the source's time column name."""

import random
from collections import Counter
from datetime import timedelta
from itertools import permutations

import pytest

from shopquay.events.baskets import mine_association_rules
from shopquay.events.queries import daily_traffic_report
from shopquay.ingest.snapshot import ingest_snapshot
from shopquay.plans.pages import snapshot_and_report
from shopquay.sources.files import ParquetFolder, read_table
from shopquay.sources.keyed import DataFrameSource
from shopquay.sources.literals import from_rows
from tests.awkward_tables import START
from tests.helpers import collect_sorted


def test_event_jobs_accept_snapshot_with_timestamp_column(spark, awkward_dir, tmp_path):
    events_df = read_table(spark, awkward_dir, "clickstream")
    source = DataFrameSource(events_df.withColumnRenamed("event_time", "timestamp"))
    ingest_snapshot(source, ParquetFolder(spark, f"{tmp_path}/clickstream.parquet"))
    reports = [
        daily_traffic_report(spark, data_dir)
        for data_dir in (str(tmp_path), awkward_dir)
    ]
    assert collect_sorted(reports[0]) == collect_sorted(reports[1])


def test_page_report_for_two_sessions(spark, tmp_path):
    events = [
        (0, "view", "/A?x"),
        (30, "Purchase", "/b"),
        (61, "view", "/a#y"),
        (61, "view", "/a"),
    ]
    rows = [
        (n, START + timedelta(minutes=m), "u", *rest)
        for n, (m, *rest) in enumerate(events)
    ]
    schema = "id long, at timestamp, user_id string, event_type string, page_url string"
    source_df = from_rows(spark, rows, schema)
    sink = ParquetFolder(spark, f"{tmp_path}/events")
    with pytest.raises(ValueError, match="page_url"):
        snapshot_and_report(
            DataFrameSource(source_df.drop("page_url")), sink, f"{tmp_path}/r", "at"
        )
    assert not list(tmp_path.iterdir())
    report_df = snapshot_and_report(
        DataFrameSource(source_df), sink, f"{tmp_path}/r", "at"
    )
    assert collect_sorted(report_df) == [
        ("/a", 3, 2, 1, 1, 1, 900.0),
        ("/b", 1, 0, 1, 0, 0, None),
    ]
    assert sink.read().columns == source_df.columns


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_basket_counts_match_brute_force_with_large_basket(spark, min_baskets):
    rng = random.Random(min_baskets)
    baskets = [rng.sample(range(25), rng.randint(1, 6)) for _ in range(60)] + [
        range(300)
    ]
    rows = [
        (f"u{n}", START, "purchase", str(p))
        for n, basket in enumerate(baskets)
        for p in basket
    ]
    schema = (
        "user_id string, event_time timestamp, event_type string, product_id string"
    )
    rules_df = mine_association_rules(from_rows(spark, rows * 2, schema), min_baskets)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(map(str, basket), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )
    assert collect_sorted(rules_df.drop("confidence", "lift")) == expected
