"""Test data quality suites, their persistence, and the quality gates that use them."""

import math

import pytest

from shopquay.quality import landing, saved
from shopquay.quality.checks import Suite, between, not_null
from shopquay.quality.learned import learn_ranges, ranges_to_definitions
from shopquay.quality.suites import TRIP_SUITE
from shopquay.quality.validation import all_passed, enforce_suite, validate
from shopquay.schemas import SAVED_CHECK_SCHEMA
from shopquay.sources.files import read_parquet, read_table
from shopquay.sources.literals import from_rows
from tests.helpers import make_keyed_df, get_physical_plan, collect_sorted, values

SUITE = Suite("amounts", (not_null("x"), between("x", 0, 10)))


def amounts(spark, rows):
    return from_rows(spark, rows, "vendor long, x double")


def test_bounds_are_inclusive_null_passes_and_nan_fails(spark):
    df = amounts(spark, [(1, x) for x in (0.0, 10.0, None, -0.1, 10.1, math.nan)])
    assert collect_sorted(validate(df, SUITE)) == [
        ("between", "x", 6, 3, False, False),
        ("not_null", "x", 6, 1, False, False),
    ]


def test_nan_bound_is_treated_as_unbounded():
    assert between("x", math.nan, 1) == between("x", None, 1)


def test_empty_table_passes(spark):
    assert enforce_suite(amounts(spark, []), SUITE).passed
    assert all_passed(validate(amounts(spark, []), SUITE))


def test_validate_raises_on_missing_and_non_numeric_columns(spark):
    suite = Suite("wrong", (not_null("ID"), between("label", 0, 1)))
    with pytest.raises(
        ValueError, match="no column 'ID'; column 'label' is not numeric"
    ):
        validate(make_keyed_df(spark, [1]), suite)


def test_column_names_are_not_parsed_as_expressions(spark):
    df = amounts(spark, [(1, None)]).toDF("vendor", "a.`b`")
    assert not all_passed(validate(df, Suite("odd", (not_null("a.`b`"),))))


def test_batch_validation_scans_once_and_matches_table_totals(spark, awkward_dir):
    trips = read_table(spark, awkward_dir, "trips")
    by_vendor = validate(trips, TRIP_SUITE, "vendor_id")
    assert get_physical_plan(by_vendor).count("Location:") == 1
    totals = validate(trips, TRIP_SUITE).select("column_name", "violation_count")
    assert collect_sorted(
        by_vendor.groupBy("column_name").sum("violation_count")
    ) == collect_sorted(totals)


def test_save_checks_overwrites_only_suite_with_same_name(spark, tmp_path):
    for suite in (Suite("amounts", (not_null("old"),)), TRIP_SUITE, SUITE):
        saved.save_checks(
            saved.suite_to_definitions(spark, suite, "trips"), str(tmp_path)
        )
    definitions = read_parquet(spark, str(tmp_path), SAVED_CHECK_SCHEMA)
    assert saved.load_suite(definitions, SUITE.name) == SUITE
    assert saved.load_suite(definitions, TRIP_SUITE.name) == TRIP_SUITE
    with pytest.raises(LookupError):
        saved.load_suite(definitions, "absent")


def test_learned_bounds_can_be_used_as_a_suite(spark, awkward_dir, tmp_path):
    trips = read_table(spark, awkward_dir, "trips")
    ranges = learn_ranges(trips, ["fare_amount"])
    saved.save_checks(ranges_to_definitions(ranges), str(tmp_path))
    suite = saved.load_suite(
        read_parquet(spark, str(tmp_path), SAVED_CHECK_SCHEMA), "learned_vendor_1"
    )
    bounds = ranges.where("vendor_id = 1").first()
    vendor_trips = trips.where("vendor_id = 1")
    out_of_range = vendor_trips.where(
        ~vendor_trips.fare_amount.between(bounds.min_value, bounds.max_value)
    )
    count_columns = ["row_count", "violation_count"]
    expected = [(vendor_trips.count(), out_of_range.count())]
    assert collect_sorted(validate(trips, suite).select(count_columns)) == expected
    report = saved.run_saved_checks(
        read_parquet(spark, str(tmp_path)), {"trips": trips}
    )
    assert (
        collect_sorted(
            report.where("suite_name = 'learned_vendor_1'").select(count_columns)
        )
        == expected
    )
    assert len(set(values(report, "check_id"))) == ranges.count() > 1


def test_saved_check_results_are_independent_of_chunk_size(spark, monkeypatch):
    definitions = saved.suite_to_definitions(spark, SUITE, "amounts")
    tables = {"amounts": amounts(spark, [(1, None), (1, 99.0), (2, 1.0)])}
    expected = collect_sorted(saved.run_saved_checks(definitions, tables))
    monkeypatch.setattr(saved, "CHECKS_AT_ONCE", 1)
    assert collect_sorted(saved.run_saved_checks(definitions, tables)) == expected


def test_only_accepted_batches_overwrite_landed_rows(spark, tmp_path):
    def land(rows):
        paths = str(tmp_path / "landed"), str(tmp_path / "report")
        return landing.land_passing_batches(
            amounts(spark, rows), SUITE, "vendor", *paths
        )

    land([(1, 1.0), (2, 1.0), (3, 1.0), (None, 1.0)])
    report = land([(1, 2.0), (1, 2.0), (2, 2.0), (2, 99.0), (None, 2.0)])
    landed = read_parquet(spark, str(tmp_path / "landed")).select("vendor", "x")
    assert collect_sorted(landed) == [
        (None, 2.0),
        (1, 2.0),
        (1, 2.0),
        (2, 1.0),
        (3, 1.0),
    ]
    assert collect_sorted(report.where("NOT accepted")) == [
        (2, 2, False, ["between(x)"])
    ]


def test_valid_load_clears_quarantine(spark, tmp_path):
    landing.land_passing_rows(
        amounts(spark, [(1, None), (1, 1.0)]), SUITE, str(tmp_path)
    )
    result = landing.land_passing_rows(amounts(spark, [(2, 2.0)]), SUITE, str(tmp_path))
    assert collect_sorted(result) == [(2, 2.0, "landed", None)]
