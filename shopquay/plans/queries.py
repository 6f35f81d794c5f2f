"""Run the end-to-end pipelines on a directory of Parquet tables, writing to scratch paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.operators.counting import row_count
from shopquay.plans import analysis
from shopquay.plans.dashboard import read_dashboard, union_panels
from shopquay.plans.storage_check import DEFAULT_COPIES, check_storage
from shopquay.sources.files import read_table
from shopquay.workspace import new_scratch_path


def customer_analysis_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analysis of the landed customers; return the segment size and both histograms."""
    outputs = _publish(spark, data_dir, "ecommerce_landed")
    segment_size_df = row_count(outputs.segment(), "customer_count")
    dfs_by_name = {
        analysis.HISTOGRAM_OUTPUT: outputs.histogram(),
        analysis.HISTOGRAM_CSV_OUTPUT: outputs.histogram_csv(),
        analysis.SEGMENT_OUTPUT: segment_size_df.withColumn("age_group", F.lit(None)),
    }
    tagged_dfs = [
        df.select(F.lit(name).alias("output_name"), "*")
        for name, df in dfs_by_name.items()
    ]
    return reduce(lambda left, right: left.unionByName(right), tagged_dfs)


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analysis of the source customers and return the three dashboard panels."""
    return union_panels(read_dashboard(_publish(spark, data_dir, "ecommerce")))


def storage_round_trip(
    spark: SparkSession, data_dir: str, copies: int = DEFAULT_COPIES
) -> DataFrame:
    """Write copies of the probe rows and return each row with the number of copies read back."""
    probe_df = read_table(spark, data_dir, "probe_rows")
    return check_storage(probe_df, new_scratch_path(spark, "storage-check"), copies)


def _publish(
    spark: SparkSession, data_dir: str, table_name: str
) -> analysis.Publication:
    outputs = analysis.Publication(spark, new_scratch_path(spark, "analysis"))
    analysis.publish_analysis(read_table(spark, data_dir, table_name), outputs)
    return outputs
