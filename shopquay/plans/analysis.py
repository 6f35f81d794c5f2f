"""Publish the customer analysis: the campaign segment and the age histogram."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shopquay.customers import ages
from shopquay.customers.segment import DEFAULT_SEGMENT, Segment, select_segment
from shopquay.ingest.incremental import DEFAULT_KEY, LoadResult, ingest_incremental
from shopquay.ingest.marks import MarkFile
from shopquay.ingest.targets import Target
from shopquay.sources import files
from shopquay.sources.keyed import Source

logger = logging.getLogger(__name__)

# Downstream consumers depend on these output names.
SEGMENT_OUTPUT = "a_businessman_300k_car_phone"
HISTOGRAM_OUTPUT = "b_age_groups"
HISTOGRAM_CSV_OUTPUT = "b_age_groups_csv"
OUTPUTS = (SEGMENT_OUTPUT, HISTOGRAM_OUTPUT, HISTOGRAM_CSV_OUTPUT)


@dataclass(frozen=True)
class Publication:
    """Paths and readers for the three analysis outputs under a base directory."""

    spark: SparkSession
    base: str

    def path(self, output_name: str) -> str:
        """Return the path of the given output."""
        return f"{self.base.rstrip('/')}/{output_name}"

    def segment(self) -> DataFrame:
        """Read the published segment."""
        return files.read_parquet(self.spark, self.path(SEGMENT_OUTPUT))

    def histogram(self) -> DataFrame:
        """Read the published histogram. Row order is not guaranteed."""
        return files.read_parquet(
            self.spark, self.path(HISTOGRAM_OUTPUT), ages.HISTOGRAM_SCHEMA
        )

    def histogram_csv(self) -> DataFrame:
        """Read the CSV export of the published histogram."""
        path = self.path(HISTOGRAM_CSV_OUTPUT)
        return files.read_csv_report(self.spark, path, ages.HISTOGRAM_SCHEMA)


def publish_analysis(
    customers_df: DataFrame, outputs: Publication, segment: Segment = DEFAULT_SEGMENT
) -> int:
    """Overwrite all three outputs and return the segment's row count.

    The histogram covers all customers, not only the segment. Missing customer columns raise before
    anything is written. The CSV is exported from the stored histogram to avoid another scan.
    """
    segment_df = select_segment(customers_df, segment)
    segment_size = files.ParquetFolder(
        outputs.spark, outputs.path(SEGMENT_OUTPUT)
    ).replace(segment_df)
    histogram_df = ages.sort_by_age_group(ages.count_age_groups(customers_df))
    files.write_parquet(histogram_df, outputs.path(HISTOGRAM_OUTPUT))
    csv_path = outputs.path(HISTOGRAM_CSV_OUTPUT)
    files.write_csv_report(outputs.histogram(), csv_path, [ages.age_group_order()])
    logger.info(
        "Published %s; the segment has %d rows",
        [*map(outputs.path, OUTPUTS)],
        segment_size,
    )
    return segment_size


def ingest_and_publish(
    source: Source,
    target: Target,
    watermark_file: MarkFile,
    outputs: Publication,
    key: str = DEFAULT_KEY,
    segment: Segment = DEFAULT_SEGMENT,
) -> tuple[LoadResult, int]:
    """Incrementally ingest new customers, then republish the analysis of the full target.

    Returns the load result and the segment's row count. If ingestion fails, nothing is republished.
    """
    load_result = ingest_incremental(source, target, watermark_file, key)
    customers_df = target.read() if target.exists() else target.read(source.schema)
    return load_result, publish_analysis(customers_df, outputs, segment)
