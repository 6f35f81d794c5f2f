"""Purchase propensity: the probability that each known user buys in the next week."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.events.types import ADD_TO_CART, PURCHASE, is_event_type
from shopquay.functions.times import DAY, WEEK, to_micros, utc_date
from shopquay.models.history import TemporalSplit, split_at
from shopquay.models.logistic import LogisticModel, fit_logistic

# Counts are normalised to weekly rates so that histories of different lengths are comparable.
# Ratios are smoothed with a prior of one typical week or twenty typical events, to avoid extreme
# values for users with few events.
_FEATURES = {
    "event_rate": "log1p(events / weeks)",
    "cart_rate": "log1p(carts / weeks)",
    "purchase_rate": "log1p(past_purchases / weeks)",
    "active_day_rate": "log1p(active_days / weeks)",
    "regularity": "ln(active_days / (known_days + 7))",
    "cart_share": "ln((carts + 2) / (events + 20))",
    "purchase_share": "ln((past_purchases + 1) / (events + 20))",
    "idleness": "log1p(idle_days)",
}


def fit_propensity_model(split: TemporalSplit) -> LogisticModel:
    """Fit on the history only, taking labels from its last week and features from earlier events.

    A history shorter than two weeks is split in half instead.
    """
    horizon = min(to_micros(WEEK), (split.cutoff - split.start) // 2)
    train_split = split_at(split.history, split.start, split.cutoff - horizon)
    return fit_logistic(
        _build_user_features(train_split).withColumnRenamed("bought", "label"),
        list(_FEATURES),
    )


def score_propensity(split: TemporalSplit, model: LogisticModel) -> DataFrame:
    """Return ``past_purchases``, the holdout label ``bought`` and ``probability`` per known user."""
    return _build_user_features(split).select(
        "user_id", "past_purchases", "bought", model.probability()
    )


def area_under_roc(predictions: DataFrame, score_col: str = "probability") -> float:
    """Compute the ROC AUC of ``score_col`` against the ``bought`` label."""
    eval_df = predictions.select(
        F.col(score_col).cast("double"), F.col("bought").cast("double")
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="bought"
    ).evaluate(eval_df)


def _build_user_features(split: TemporalSplit) -> DataFrame:
    """Build per-user features from the history, labelled by whether the user bought afterwards."""

    def days_since(timestamp: Column) -> Column:
        return F.floor((split.cutoff - F.unix_micros(timestamp)) / to_micros(DAY))

    totals = split.history.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_event_type(ADD_TO_CART)).alias("carts"),
        F.count_if(is_event_type(PURCHASE)).alias("past_purchases"),
        F.count_distinct(utc_date("event_time")).alias("active_days"),
        days_since(F.min("event_time")).alias("known_days"),
        days_since(F.max("event_time")).alias("idle_days"),
        F.lit(max(split.cutoff - split.start, 1) / to_micros(WEEK)).alias("weeks"),
    )
    features = totals.withColumns(
        {name: F.expr(sql) for name, sql in _FEATURES.items()}
    )
    buyers = split.future.where(is_event_type(PURCHASE)).select(
        "user_id", F.lit(True).alias("bought")
    )
    return features.join(buyers.distinct(), "user_id", "left").fillna({"bought": False})
