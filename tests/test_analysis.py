"""Tests for customer analysis publishing, the dashboard, histogram refresh and storage check."""

from datetime import timedelta

import pytest

from shopquay.customers.ages import count_age_groups
from shopquay.customers.refresh import read_histogram_history, refresh_histogram
from shopquay.customers.segment import Segment, select_segment
from shopquay.ingest.marks import MarkFile
from shopquay.plans.analysis import Publication, ingest_and_publish, publish_analysis
from shopquay.plans.dashboard import read_dashboard
from shopquay.plans.storage_check import check_storage
from shopquay.schemas import CUSTOMER_SCHEMA
from shopquay.sources import files
from shopquay.sources.keyed import DataFrameSource
from shopquay.sources.literals import from_rows
from tests.awkward_tables import START
from tests.helpers import crash_at, get_file_mtimes, collect_sorted, values

# Synthetic customer record for tests.
SEGMENT_CUSTOMER = {
    "id": 1,
    "name": "Ann",
    "age": 40,
    "occupation": "businessman",
    "income": 300_000,
    "owns_car": "yes",
    "phone_number": "555",
}


def customers(spark, *overrides):
    return from_rows(
        spark,
        [(SEGMENT_CUSTOMER | override).values() for override in overrides],
        CUSTOMER_SCHEMA,
    )


@pytest.fixture
def published(spark, tmp_path):
    return Publication(spark, str(tmp_path / "analysis"))


@pytest.mark.parametrize(
    ("column", "matching", "failing"),
    [
        ("occupation", ["BUSINESSMAN"], [" businessman", "teacher", None]),
        ("income", [300_000], [299_999, None]),
        ("owns_car", ["1", "True", "YES", "y"], [" yes", "t", "no", "", None]),
        ("phone_number", ["\t", " 09 "], ["", "  ", None]),
        ("age", [None, -1], []),
    ],
)
def test_segment_filter_edge_cases(spark, column, matching, failing):
    df = customers(spark, *[{column: value} for value in matching + failing])
    assert values(select_segment(df), column) == matching


def test_segment_criteria_are_configurable(spark):
    df = customers(spark, {}, {"id": 2, "occupation": "doctor", "income": 5})
    assert values(select_segment(df, Segment("Doctor", 5))) == [2]


def test_fractional_ages_are_truncated(spark):
    ages_df = from_rows(spark, [(29.9,), (30.0,)], "age double")
    assert collect_sorted(count_age_groups(ages_df)) == [("<30", 1), ("[30,45)", 1)]


def test_missing_columns_are_reported_in_order_before_any_write(
    spark, published, tmp_path
):
    df = customers(spark, {}).drop("name").withColumnRenamed("age", "Age")
    with pytest.raises(ValueError, match=r"\['age', 'name'\]"):
        publish_analysis(df, published)
    assert not list(tmp_path.iterdir())


def test_rerun_after_crash_overwrites_all_outputs(spark, published, tmp_path):
    publish_analysis(customers(spark, {"age": 50}), published)
    with crash_at(files, "write_csv_report"):
        publish_analysis(customers(spark, {"age": 51}, {}), published)
    df = customers(
        spark, {"age": None}, {"age": 60}, {}, {"age": 1}, {"age": 2, "income": 0}
    )
    assert publish_analysis(df, published) == 4

    [report] = (tmp_path / "analysis" / "b_age_groups_csv").glob("*.csv")
    assert (
        report.read_text()
        == 'age_group,customer_count\n<30,2\n"[30,45)",1\n>=60,1\n,1\n'
    )
    dashboard = read_dashboard(published, preview_rows=3)
    assert dashboard.histogram.collect() == [
        ("<30", 2),
        ("[30,45)", 1),
        (">=60", 1),
        (None, 1),
    ]
    assert (dashboard.size.first()[0], dashboard.preview.count()) == (4, 3)


def test_failed_ingest_leaves_published_outputs_unchanged(spark, published, tmp_path):
    sink = files.ParquetFolder(spark, str(tmp_path / "landed"))
    watermark_file = MarkFile(spark, str(tmp_path / "mark"))
    ingest_and_publish(
        DataFrameSource(customers(spark, {})), sink, watermark_file, published
    )
    mtimes_before = get_file_mtimes(tmp_path / "analysis")
    (tmp_path / "mark").write_text("broken")
    with pytest.raises(ValueError, match="broken"):
        ingest_and_publish(
            DataFrameSource(customers(spark, {}, {"id": 2})),
            sink,
            watermark_file,
            published,
        )
    assert get_file_mtimes(tmp_path / "analysis") == mtimes_before


def test_histogram_refresh_is_incremental_and_idempotent(spark, tmp_path):
    def refresh(*records):
        rows = [(age, START + timedelta(days=day)) for age, day in records]
        refresh_histogram(
            from_rows(spark, rows, "age int, loaded_at timestamp"), str(tmp_path)
        )

    refresh((20, 0), (None, 6), (20, 7))
    for _run in range(2):
        refresh((20, 7), (20, 13), (70, 28))
    week1, week2, week5 = (START.date() + timedelta(weeks=n) for n in (0, 1, 4))
    assert collect_sorted(read_histogram_history(spark, str(tmp_path))) == [
        *[(week1, None, 1, 1), (week1, "<30", 1, 1)],
        *[(week2, None, 0, 1), (week2, "<30", 2, 3)],
        *[(week5, None, 0, 1), (week5, "<30", 0, 3), (week5, ">=60", 1, 1)],
    ]


def test_storage_check_is_idempotent(spark, tmp_path):
    probe_df = from_rows(spark, [(1,), (None,)], "id long")
    for _run in range(2):
        assert collect_sorted(check_storage(probe_df, str(tmp_path), copies=3)) == [
            (None, 3),
            (1, 3),
        ]
