"""Customer dashboard tables, built from the published analysis."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.customers.ages import age_group_order, sort_by_age_group
from shopquay.operators.counting import PREVIEW_ROWS, preview, row_count
from shopquay.plans.analysis import Publication
from shopquay.schemas import CUSTOMER_COLUMNS


class Dashboard(NamedTuple):
    """The segment's row count, its first rows by id, and the histogram in ascending age order."""

    size: DataFrame
    preview: DataFrame
    histogram: DataFrame


def read_dashboard(outputs: Publication, preview_rows: int = PREVIEW_ROWS) -> Dashboard:
    """Read the three dashboard panels. Each is small enough to collect for plotting."""
    segment_df = outputs.segment()
    return Dashboard(
        size=row_count(segment_df, "customer_count"),
        preview=preview(segment_df, preview_rows, order_by="id"),
        histogram=sort_by_age_group(outputs.histogram()),
    )


def union_panels(dashboard: Dashboard) -> DataFrame:
    """Union all panels into one table keyed by ``panel`` and ``row_no``; unused columns are null."""
    histogram_df = dashboard.histogram.select(
        F.lit("histogram").alias("panel"), age_group_order().alias("row_no"), "*"
    )
    count_df = dashboard.size.select(
        F.lit("count").alias("panel"), F.lit(1).alias("row_no"), "*"
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct(*CUSTOMER_COLUMNS)))
    preview_df = (
        dashboard.preview.agg(sorted_rows.alias("rows"))
        .select(F.posexplode("rows").alias("place", "row"))
        .select(
            F.lit("preview").alias("panel"),
            (F.col("place") + 1).alias("row_no"),
            "row.*",
        )
    )
    combined_df = histogram_df.unionByName(count_df, allowMissingColumns=True)
    return combined_df.unionByName(preview_df, allowMissingColumns=True)
