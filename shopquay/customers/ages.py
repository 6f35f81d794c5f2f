"""Age bucketing and metrics per age group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.functions.buckets import bucketize, label_ordinal
from shopquay.functions.structs import explode_records
from shopquay.operators.counting import PREVIEW_ROWS, count_by, order_by_labels
from shopquay.operators.groups import top_per_group
from shopquay.operators.sketches import integer_quantiles
from shopquay.schemas import CUSTOMER_COLUMNS

# Bucket boundaries (each starts a new group) and the published group labels, youngest first.
AGE_EDGES = (30, 45, 60)
AGE_GROUPS = ("<30", "[30,45)", "[45,60)", ">=60")

HISTOGRAM_SCHEMA = "age_group string, customer_count bigint"
INCOME_PERCENTILES = (10, 25, 50, 75, 90, 99)
_QUANTILE_SKETCH_SIZE = 16_000


def age_group() -> Column:
    """Bucket ``age`` into ``age_group``. Negative ages map to the youngest group; null stays null."""
    return bucketize(F.col("age").cast("long"), AGE_EDGES, AGE_GROUPS).alias(
        "age_group"
    )


def age_group_order() -> Column:
    """Return the sort key for ``age_group``: 1 to 4 from youngest to oldest, and 5 for null."""
    return label_ordinal(F.col("age_group"), AGE_GROUPS)


def count_age_groups(customers: DataFrame) -> DataFrame:
    """Return the ``customer_count`` of each non-empty age group."""
    return count_by(customers, age_group(), "customer_count")


def sort_by_age_group(histogram: DataFrame) -> DataFrame:
    """Sort a histogram into display order, which neither files nor shuffles preserve."""
    return order_by_labels(histogram, "age_group", AGE_GROUPS)


def income_quantiles(
    customers: DataFrame, percentiles: Sequence[int] = INCOME_PERCENTILES
) -> DataFrame:
    """Compute approximate income percentiles per age group, with a rank error of about 0.02%."""
    incomes = customers.select(age_group(), "income")
    probabilities = [pct / 100 for pct in percentiles]
    group_quantiles = integer_quantiles(
        incomes, ["age_group"], "income", probabilities, _QUANTILE_SKETCH_SIZE
    )
    percentile_records = explode_records(
        {
            "pct": pct,
            "customer_count": F.col("row_count"),
            "income": F.col("quantiles")[index].cast(incomes.schema["income"].dataType),
        }
        for index, pct in enumerate(percentiles)
    )
    return group_quantiles.select("age_group", percentile_records)


def sample_by_age_group(
    customers: DataFrame, sample_size: int = PREVIEW_ROWS, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` customers from each age group; smaller groups are returned in full.

    Sampling uses a seeded hash of the id, so it does not depend on row order or file layout.
    """
    hashed = customers.select(
        age_group(),
        *CUSTOMER_COLUMNS,
        F.xxhash64(F.lit(seed).cast("long"), "id").alias("_lot"),
    )
    sampled = top_per_group(
        hashed, ["age_group"], ["_lot", "id"], sample_size, rank="draw_no"
    )
    # Safe to broadcast: there are at most five groups.
    group_sizes = F.broadcast(count_age_groups(customers).toDF("_group", "group_size"))
    return sampled.join(
        group_sizes, F.col("age_group").eqNullSafe(F.col("_group"))
    ).select("age_group", "draw_no", "group_size", *CUSTOMER_COLUMNS)
