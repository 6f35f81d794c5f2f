"""Logistic regression, trained by Spark ML and applied as a plain column expression."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.sources.literals import from_rows
from shopquay.sources.storage import StoragePath
from shopquay.workspace import ScratchDir

_PRIOR_PRECISION = 2.0
_TOLERANCE = 1e-4
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds coefficients: an intercept, a slope per numeric feature and an effect per category."""

    intercept: float
    slopes: dict[str, float]
    effects: dict[str, list[float]]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, strictly between 0 and 1."""
        terms = [F.col(name) * slope for name, slope in self.slopes.items()]
        terms += [F.get(F.lit(effects), name) for name, effects in self.effects.items()]
        log_odds = sum(terms, F.lit(self.intercept))
        clipped = F.greatest(
            F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
        )
        return (1 / (1 + F.exp(-clipped))).alias("probability")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a JSON file."""
        StoragePath(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by :meth:`save`."""
        text = StoragePath(spark, path).read_text()
        if text is None:
            raise FileNotFoundError(f"There is no model at {path}")
        return cls(**json.loads(text))


def fit_logistic(
    examples: DataFrame,
    numeric_cols: Sequence[str] = (),
    categories: Mapping[str, int] | None = None,
) -> LogisticModel:
    """Fit a model that predicts the boolean ``label`` from ``numeric_cols`` and ``categories``.

    ``categories`` maps each column of zero-based integer codes to its cardinality. Duplicate
    examples are aggregated into weighted rows, so the solver only scans distinct ones. The model is
    well-defined on small, single-class or empty datasets: one pseudo-observation is added per class,
    as in Laplace smoothing, and the coefficients have an L2 penalty that shrinks as the data grows.
    """
    spark, categories = examples.sparkSession, categories or {}
    labelled = examples.select(
        *numeric_cols, *categories, F.col("label").cast("double")
    )
    prior_features = [0.0] * len(numeric_cols) + [-1] * len(categories)
    prior = from_rows(
        spark, [(*prior_features, 0.0), (*prior_features, 1.0)], labelled.schema
    )
    features = [
        F.array(*numeric_cols),
        *[_one_hot_encode(name, size) for name, size in categories.items()],
    ]
    weighted_examples = (
        labelled.unionByName(prior)
        .groupBy(*labelled.columns)
        .agg(F.count("*").alias("n"))
        .select(
            F.concat(*features).cast("array<double>").alias("features"), "label", "n"
        )
    )
    with ScratchDir(spark, "training") as scratch:
        train_df = scratch.save(weighted_examples)
        penalty = _PRIOR_PRECISION / train_df.agg(F.sum("n")).first()[0]
        estimator = LogisticRegression(
            weightCol="n", regParam=penalty, standardization=False, tol=_TOLERANCE
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(F.col("features")))
        )
    # Round for reproducibility: the trailing digits depend on task completion order.
    weights = (
        round(w, 6) for w in (model.intercept, *model.coefficients.toArray().tolist())
    )
    return LogisticModel(
        intercept=next(weights),
        slopes={name: next(weights) for name in numeric_cols},
        effects={
            name: list(islice(weights, size)) for name, size in categories.items()
        },
    )


def _one_hot_encode(name: str, cardinality: int) -> Column:
    codes = F.sequence(F.lit(0), F.lit(cardinality - 1))
    return F.transform(codes, lambda code: (code == F.col(name)).cast("double"))
