"""Queries that train and apply the models on a directory of Parquet tables.

Each query saves its model and a ``quality.json`` to a scratch directory and logs the path.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from shopquay.models import cars, clusters, propensity
from shopquay.models.history import hold_out_last_week
from shopquay.models.recommendations import count_hits, recommend_products
from shopquay.schemas import rename_time_column
from shopquay.sources.files import read_table, write_and_read
from shopquay.sources.storage import StoragePath
from shopquay.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def customer_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign each customer to one of four clusters fitted on age and income."""
    customers = read_table(spark, data_dir, "ecommerce")
    path = new_scratch_path(spark, "centres")
    centroids = clusters.fit_centroids(customers, seed)
    clusters.save_centroids(spark, centroids, path)
    logger.info("Saved the centres in %s", path)
    return clusters.assign_clusters(customers, centroids)


def car_ownership_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of owning a car."""
    customers = read_table(spark, data_dir, "ecommerce")
    output_dir = new_scratch_path(spark, "cars")
    model = cars.fit_car_model(customers)
    model.save(spark, f"{output_dir}/model.json")
    predictions = cars.score_car_ownership(customers, model)
    _report_metrics(
        spark, output_dir, held_out_log_loss=cars.held_out_log_loss(predictions)
    )
    return predictions


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each previously seen user's probability of buying in the clickstream's last week."""
    output_dir = new_scratch_path(spark, "propensity")
    split = hold_out_last_week(
        rename_time_column(read_table(spark, data_dir, "clickstream"))
    )
    model = propensity.fit_propensity_model(split)
    model.save(spark, f"{output_dir}/model.json")
    predictions = write_and_read(
        propensity.score_propensity(split, model), f"{output_dir}/scores"
    )
    _report_metrics(
        spark, output_dir, area_under_roc=propensity.area_under_roc(predictions)
    )
    return predictions


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, holding out the clickstream's last week."""
    output_dir = new_scratch_path(spark, "suggestions")
    split = hold_out_last_week(
        rename_time_column(read_table(spark, data_dir, "clickstream"))
    )
    recommendations = recommend_products(split.history)
    personalised = write_and_read(recommendations.by_taste, f"{output_dir}/suggestions")
    _report_metrics(
        spark,
        output_dir,
        hits=count_hits(personalised, split.future),
        hits_of_most_popular=count_hits(recommendations.by_popularity, split.future),
    )
    return personalised


def _report_metrics(
    spark: SparkSession, output_dir: str, **metrics: float | None
) -> None:
    (StoragePath(spark, output_dir) / "quality.json").write_text(json.dumps(metrics))
    logger.info("Saved %s with the quality %s", output_dir, metrics)
