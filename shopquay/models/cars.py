"""Predict the probability of car ownership for customers with a missing or invalid ``owns_car``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.customers.ages import AGE_EDGES
from shopquay.functions.buckets import bucket_index
from shopquay.functions.text import parse_boolean
from shopquay.models.logistic import LogisticModel, fit_logistic

HOLDOUT_MODULUS = 5
INCOME_EDGES = (50_000, 100_000, 150_000, 200_000, 300_000, 500_000)

_FEATURE_CARDINALITIES = {
    "income_band": len(INCOME_EDGES) + 1,
    "age_band": len(AGE_EDGES) + 1,
    "trade": 128,
}


def fit_car_model(customers: DataFrame) -> LogisticModel:
    """Fit a car ownership model on income band, age band and hashed lowercase occupation.

    Training uses only labelled customers outside the holdout set. Bucketing lets the model capture
    nonlinear effects and limits the influence of age and income outliers.
    """
    train_df = _build_examples(customers).where(
        F.col("label").isNotNull() & ~F.col("held_out")
    )
    return fit_logistic(train_df, categories=_FEATURE_CARDINALITIES)


def score_car_ownership(customers: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each customer's ``id``, self-reported ``label``, ``held_out`` and ``probability``."""
    return _build_examples(customers).select(
        "id", "label", "held_out", model.probability()
    )


def held_out_log_loss(scored_df: DataFrame) -> float | None:
    """Return the mean log loss on labelled holdout customers, or ``None`` if there are none."""
    likelihood = F.when(F.col("label"), F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    holdout_df = scored_df.where(F.col("held_out") & F.col("label").isNotNull())
    return holdout_df.agg(F.avg(-F.log(likelihood))).first()[0]


def _build_examples(customers: DataFrame) -> DataFrame:
    return customers.select(
        "id",
        parse_boolean("owns_car").alias("label"),
        (F.col("id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        bucket_index(F.col("income"), INCOME_EDGES).alias("income_band"),
        bucket_index(F.col("age"), AGE_EDGES).alias("age_band"),
        F.pmod(
            F.hash(F.lower("occupation")), F.lit(_FEATURE_CARDINALITIES["trade"])
        ).alias("trade"),
    )
