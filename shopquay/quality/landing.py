"""Batch-level and row-level quality gates that land only the data passing a suite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.operators.joins import broadcast_if_small
from shopquay.quality.checks import Suite
from shopquay.quality.validation import validate
from shopquay.sources.files import ParquetFolder, overwrite_partitions, write_parquet

LANDED = "landed"
QUARANTINED = "quarantined"


def land_passing_batches(
    df: DataFrame, suite: Suite, batch_column: str, path: str, report_path: str
) -> DataFrame:
    """Split ``df`` by ``batch_column`` and write only the batches whose rows all pass ``suite``.

    An accepted batch overwrites its partition under ``path``; a rejected one leaves it untouched.
    Writes and returns one report row per batch with ``row_count``, ``accepted`` and
    ``failed_checks``. ``df`` is scanned twice, so it must come from files, not a live database.
    """
    failed_check = F.when(
        ~F.col("passed"), F.format_string("%s(%s)", "check_name", "column_name")
    )
    batch_results_df = (
        validate(df, suite, batch_column)
        .groupBy(batch_column, "row_count", F.col("batch_passed").alias("accepted"))
        .agg(F.sort_array(F.collect_list(failed_check)).alias("failed_checks"))
    )
    report_sink = ParquetFolder(df.sparkSession, report_path)
    batch_count = report_sink.replace(batch_results_df)
    report_df = report_sink.read(batch_results_df.schema)

    accepted_keys_df = report_df.where("accepted").select(
        F.col(batch_column).alias("_accepted")
    )
    join_condition = F.col(batch_column).eqNullSafe(F.col("_accepted"))
    valid_df = df.join(
        broadcast_if_small(accepted_keys_df, batch_count), join_condition, "left_semi"
    )
    overwrite_partitions(valid_df, path, [batch_column])
    return report_df


def land_passing_rows(df: DataFrame, suite: Suite, path: str) -> DataFrame:
    """Overwrite ``path`` with valid rows in ``status=landed``, the rest in ``status=quarantined``.

    Quarantined rows list their ``failed_columns``. A single write produces both partitions, so no
    row can be lost or end up in both. Returns both partitions, read back from storage.
    """
    suite.require_runnable(df.schema)
    flagged_df = df.withColumns(
        {
            "status": F.when(suite.violated(), QUARANTINED).otherwise(LANDED),
            "failed_columns": suite.failed_columns(),
        }
    )
    write_parquet(flagged_df, path, partition_by=["status"])
    return ParquetFolder(df.sparkSession, path).read(flagged_df.schema)
