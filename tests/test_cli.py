"""Tests for CLI commands, run against the test Spark session."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shopquay import cli
from shopquay.cli.options import database_from_options, target_from_options
from shopquay.customers.changes import get_customer_table
from shopquay.sources.files import read_parquet, read_table, write_parquet
from shopquay.streaming.customers import StreamingCustomers
from tests.helpers import make_keyed_df, collect_sorted, values


@pytest.fixture
def shopquay(spark, monkeypatch):
    """Provide a CLI runner that takes options as keyword arguments and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return cli.main([*args, *flags])

    return run


def test_flags_override_env_vars_and_empty_values_are_ignored(monkeypatch):
    # Dummy credentials for this test.
    env_vars = {
        "POSTGRES_HOST": "db",
        "POSTGRES_PORT": "",
        "POSTGRES_PASSWORD": "made-up",
    }
    env_vars |= {
        "POSTGRES_USER": "nobody",
        "ECOMMERCE_TABLE": "",
        "INCREMENTAL_KEY_COLUMN": "no",
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(name, value)
    options = cli.build_parser().parse_args(
        ["incremental", "--user=me", "--key=", "--database="]
    )
    database = database_from_options(options)
    assert (options.table, options.key) == ("ecommerce", "no")
    assert database.url == "jdbc:postgresql://db:5432/postgres"
    assert (database.user, database.password) == ("me", "made-up")


def test_missing_required_option_is_a_usage_error(shopquay, capsys):
    with pytest.raises(SystemExit, match="2"):
        shopquay("analyze")
    assert "--input is required" in capsys.readouterr().err


def test_database_to_dashboard_end_to_end(
    spark, shopquay, database, awkward_dir, tmp_path, capsys
):
    jdbc_options = {
        "jdbc_url": database.url,
        "jdbc_class": "org.apache.derby.jdbc.EmbeddedDriver",
    }
    landing_path = tmp_path / "landed"
    output_base = tmp_path / "analysis"
    shopquay("load", input=f"{awkward_dir}/ecommerce.parquet", key="id", **jdbc_options)
    shopquay(
        "ingest-and-analyze",
        output=landing_path,
        output_base=output_base,
        **jdbc_options,
    )
    shopquay("incremental", output=landing_path, **jdbc_options)
    assert (
        shopquay(
            "reconcile", input=landing_path, report=tmp_path / "report", **jdbc_options
        )
        == 0
    )

    shopquay(
        "analyze",
        input=landing_path,
        output_base=output_base,
        occupation="Cook, head",
        min_income=0,
    )
    shopquay("dashboard", output_base=output_base)
    stdout = capsys.readouterr().out
    assert stdout.count("cook, head") == 20
    assert stdout.index("<30") < stdout.index("[30,45)") < stdout.index(">=60")


def test_snapshot_writes_to_catalog_and_aborts_on_failed_validation(
    spark, shopquay, awkward_dir, tmp_path
):
    trips_path = f"{awkward_dir}/trips.parquet"
    shopquay(
        "snapshot",
        source_path=trips_path,
        catalog_table="cli_trips",
        warehouse=tmp_path,
    )
    assert (
        spark.table("raw.cli_trips").count() == read_parquet(spark, trips_path).count()
    )
    assert (
        shopquay(
            "snapshot",
            source_path=trips_path,
            output=tmp_path / "t",
            suite="trip_intake",
        )
        == 1
    )
    assert not (tmp_path / "t").exists()


def test_snapshot_does_not_overwrite_incremental_dataset(
    shopquay, awkward_dir, tmp_path, capsys
):
    shopquay(
        "incremental",
        source_path=f"{awkward_dir}/ecommerce.parquet",
        output=tmp_path / "a",
    )
    with pytest.raises(SystemExit, match="2"):
        shopquay(
            "snapshot",
            source_path=f"{awkward_dir}/trips.parquet",
            output=tmp_path / "a",
        )
    assert "belongs to an incremental ingest" in capsys.readouterr().err


def test_iceberg_catalog_is_configured_from_env_vars(spark, monkeypatch):
    monkeypatch.setenv("ICEBERG_TABLE", "clickstream")
    monkeypatch.setenv("SPARK_ICEBERG_CATALOG", "lake")
    monkeypatch.setenv("SPARK_ICEBERG_WAREHOUSE", "/warehouse")
    session = spark.newSession()
    table = target_from_options(session, cli.build_parser().parse_args(["snapshot"]))
    assert (table.name, table.table_format) == ("`lake`.`raw`.`clickstream`", "iceberg")
    assert session.conf.get("spark.sql.catalog.lake.warehouse") == "/warehouse"


def test_live_ingest_includes_late_committed_rows(
    spark, shopquay, tmp_path, monkeypatch
):
    source_path = str(tmp_path / "source")

    def trigger_twice(_spark, run, interval):
        assert interval == "5 minutes"
        for key in (10**7, 1):
            write_parquet(make_keyed_df(spark, [key]), source_path, "append")
            run()
        return SimpleNamespace(awaitTermination=lambda: None)

    monkeypatch.setattr(cli.landing, "repeat_ingest", trigger_twice)
    shopquay("live", source_path=source_path, output=tmp_path / "landed")
    assert values(read_parquet(spark, f"{tmp_path}/landed")) == [1, 10**7]


def test_event_commands_accept_alternate_time_column(
    spark, shopquay, awkward_dir, tmp_path
):
    events_df = read_table(spark, awkward_dir, "clickstream")
    source_path = f"{tmp_path}/source"
    write_parquet(events_df.withColumnRenamed("event_time", "timestamp"), source_path)
    shopquay(
        "page-report",
        source_path=source_path,
        output=tmp_path / "copy",
        report=tmp_path / "pages",
    )
    paths = {"output": tmp_path / "topic", "progress": tmp_path / "progress"}
    shopquay("publish", input=source_path, time_column="timestamp", **paths)
    messages_df = read_parquet(spark, f"{tmp_path}/topic").where(
        "contains(payload, 'event_time')"
    )
    reported_count = sum(
        values(read_parquet(spark, f"{tmp_path}/pages"), "event_count")
    )
    assert reported_count == messages_df.count() == events_df.count()


def test_restore_prints_row_status_summary(
    shopquay, database, awkward_dir, tmp_path, capsys
):
    landing_path = f"{awkward_dir}/ecommerce_landed.parquet"
    outputs = []
    for _run in range(2):
        shopquay(
            "restore", input=landing_path, quarantine=tmp_path, jdbc_url=database.url
        )
        outputs.append(sorted(capsys.readouterr().out.splitlines()))
    assert outputs[0] == outputs[1]
    assert all(
        status in str(outputs[0]) for status in ("restored", "superseded", "rejected")
    )


def test_validation_sets_exit_code(shopquay, sample_dir, tmp_path):
    options = {"saved_suites": f"{sample_dir}/check_suites.parquet", "report": tmp_path}
    customers_path = f"{sample_dir}/ecommerce.parquet"
    trips_path = f"{sample_dir}/trips.parquet"
    assert (
        shopquay("validate", input=customers_path, suite="customer_source", **options)
        == 0
    )
    options["split_by"] = "vendor_id"
    assert shopquay("validate", input=trips_path, suite="trip_billing", **options) == 1


def test_repair_commands_reconcile_dataset_with_source(spark, shopquay, tmp_path):
    source_path = str(tmp_path / "source")
    landing_path = str(tmp_path / "landed")
    write_parquet(make_keyed_df(spark, [1, 2, 3]), source_path)
    write_parquet(make_keyed_df(spark, [1, 1, None, 3]), landing_path)
    reconcile_options = {
        "source_path": source_path,
        "input": landing_path,
        "report": tmp_path / "report",
    }
    assert shopquay("reconcile", **reconcile_options) == 1
    shopquay(
        "deduplicate",
        input=landing_path,
        output=landing_path,
        quarantine=tmp_path / "quarantine",
    )
    shopquay("backfill", source_path=source_path, output=landing_path)
    shopquay("compact", input=landing_path)
    assert shopquay("reconcile", **reconcile_options) == 0
    assert values(read_parquet(spark, landing_path)) == [1, 2, 3]


def test_word_count_reads_text_files_and_parquet_columns(spark, shopquay, tmp_path):
    (tmp_path / "in.txt").write_text("row 1\r\nrow\t2\n")
    write_parquet(make_keyed_df(spark, [1, 2]), str(tmp_path / "in"))
    for options in (
        {"input": tmp_path / "in.txt"},
        {"input": tmp_path / "in", "column": "label"},
    ):
        shopquay("word-count", output=tmp_path / "out", **options)
        assert collect_sorted(read_parquet(spark, f"{tmp_path}/out")) == [
            ("1", 1),
            ("2", 1),
            ("row", 2),
        ]


def test_check_storage_prints_counts(shopquay, awkward_dir, tmp_path, capsys):
    shopquay(
        "check-storage",
        input=f"{awkward_dir}/probe_rows.parquet",
        output=tmp_path,
        copies=21,
    )
    assert "|42" in capsys.readouterr().out
    shopquay("check-storage", output=tmp_path, copies=21)
    assert capsys.readouterr().out.count("|21 ") == 5


def test_list_unused_prints_directories_without_deleting_them(
    spark, shopquay, tmp_path, capsys
):
    for key in (1, 2):
        get_customer_table(spark, str(tmp_path)).replace(make_keyed_df(spark, [key]))
    shopquay("list-unused", input=tmp_path)
    assert [Path(line).exists() for line in capsys.readouterr().out.splitlines()] == [
        True
    ]


def test_stream_resumes_from_checkpoint(spark, shopquay, awkward_dir, tmp_path):
    paths = {"output": tmp_path / "out", "progress": tmp_path / "progress"}
    for _run in range(2):
        shopquay(
            "stream", "landing", input=f"{awkward_dir}/click_messages.parquet", **paths
        )
    expected_df = read_table(spark, awkward_dir, "click_messages").distinct()
    assert read_parquet(spark, str(tmp_path / "out")).count() == expected_df.count()


def test_late_event_cutoff_is_configurable(shopquay, awkward_dir, tmp_path):
    paths = {"output": tmp_path / "out", "progress": tmp_path / "progress"}
    messages_path = f"{awkward_dir}/click_messages.parquet"
    shopquay("stream", "late-cutoff", input=messages_path, max_delay=90_000, **paths)
    assert [path.name for path in (tmp_path / "out").glob("status=*")] == [
        "status=on_time"
    ]


def test_change_stream_bootstraps_from_initial_table(
    spark, shopquay, awkward_dir, tmp_path
):
    shopquay(
        "stream",
        "customers",
        input=f"{awkward_dir}/ecommerce_changes.parquet",
        start_from=f"{awkward_dir}/ecommerce.parquet",
        output=tmp_path / "out",
        progress=tmp_path / "progress",
    )
    shopquay(
        "query",
        "stream_customer_upsert",
        data_dir=awkward_dir,
        output=tmp_path / "query",
    )
    expected = collect_sorted(read_parquet(spark, str(tmp_path / "query")))
    assert (
        collect_sorted(StreamingCustomers(spark, str(tmp_path / "out")).read())
        == expected
    )


def test_queries_are_listed_with_descriptions(shopquay, capsys):
    shopquay("query")
    assert "Each day's ten most purchased products." in capsys.readouterr().out
