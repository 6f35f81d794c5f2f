"""Campaign segmentation by occupation, income, car ownership and phone number availability."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.customers.ages import age_group
from shopquay.functions.structs import record
from shopquay.functions.text import equals_ci, is_not_blank, is_truthy
from shopquay.schemas import CUSTOMER_COLUMNS, require_columns

INCOME_THRESHOLDS = range(50_000, 500_001, 50_000)


@dataclass(frozen=True)
class Segment:
    """Campaign targeting criteria. Matching ignores case, does not trim, and rejects nulls."""

    occupation: str = "businessman"
    min_income: int = 300_000

    def conditions(self) -> list[Column]:
        """Return the five filter conditions in the order that reports number them."""
        return [
            equals_ci("occupation", self.occupation),
            *_prospect_conditions(self.min_income),
        ]

    def matches(self) -> Column:
        """Return the segment membership predicate; a null result counts as no match."""
        return _all_of(self.conditions())


DEFAULT_SEGMENT = Segment()


def is_prospect(min_income: int) -> Column:
    """Return whether a customer meets every segment condition other than occupation."""
    return _all_of(_prospect_conditions(min_income))


def select_segment(
    customers: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Filter to ``segment``, keeping the seven customer columns unchanged. Supports streaming."""
    require_columns(customers, CUSTOMER_COLUMNS)
    return customers.where(segment.matches()).select(*CUSTOMER_COLUMNS)


def condition_breakdown(
    customers: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Per condition, count rows that pass it, pass it and all earlier ones, or fail only it."""
    conditions = [condition.eqNullSafe(True) for condition in segment.conditions()]
    flag_names = [f"condition_{i}" for i in range(len(conditions))]
    flags = [F.col(name) for name in flag_names]
    metrics = [
        record(
            condition_no=i + 1,
            passing_rows=F.count_if(flag),
            remaining_rows=F.count_if(_all_of(flags[: i + 1])),
            blocked_rows=F.count_if(~flag & _all_of(flags[:i] + flags[i + 1 :])),
        )
        for i, flag in enumerate(flags)
    ]
    flags_df = customers.select(*conditions).toDF(*flag_names)
    return flags_df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))


def aggregate_prospects_by_age_and_occupation(
    customers: DataFrame, min_income: int = DEFAULT_SEGMENT.min_income
) -> DataFrame:
    """Compute customer count, prospect count and mean income by age group and occupation.

    Null marks a subtotal. Pre-aggregating before the cube avoids expanding every customer row.
    """
    aggregated_df = customers.groupBy(
        age_group(), F.lower("occupation").alias("occupation")
    ).agg(
        F.count("*").alias("customers"),
        F.count_if(is_prospect(min_income)).alias("prospects"),
        F.count("income").alias("incomes"),
        F.sum(F.col("income").cast("double")).alias("total_income"),
    )
    return aggregated_df.cube("age_group", "occupation").agg(
        F.sum("customers").alias("customer_count"),
        F.sum("prospects").alias("prospect_count"),
        F.try_divide(F.sum("total_income"), F.sum("incomes")).alias("mean_income"),
    )


def sweep_income_thresholds(
    customers: DataFrame, thresholds: Sequence[int] = INCOME_THRESHOLDS
) -> DataFrame:
    """Compute segment size and share per occupation and income threshold in a single scan."""
    segment_sizes = [
        record(
            min_income=threshold, segment_size=F.count_if(F.col("income") >= threshold)
        )
        for threshold in thresholds
    ]
    prospect_income = F.when(is_prospect(min(thresholds)), F.col("income"))
    return (
        customers.select(
            F.lower("occupation").alias("occupation"), prospect_income.alias("income")
        )
        .groupBy("occupation")
        .agg(F.count("*").alias("customers"), F.array(*segment_sizes).alias("sizes"))
        .select("occupation", F.inline("sizes"), "customers")
        .withColumn("segment_share", F.col("segment_size") / F.col("customers"))
        .drop("customers")
    )


def _prospect_conditions(min_income: int) -> list[Column]:
    return [
        F.col("income") >= min_income,
        is_truthy("owns_car"),
        F.col("phone_number").isNotNull(),
        is_not_blank("phone_number"),
    ]


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)
