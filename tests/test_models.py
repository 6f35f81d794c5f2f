"""Tests for model quality against simple baselines on held-out data, and for degenerate input."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopquay.models import cars, clusters, propensity, queries, recommendations
from shopquay.models.history import hold_out_last_week
from shopquay.models.logistic import LogisticModel
from shopquay.sources.files import read_table
from shopquay.sources.literals import from_rows
from tests.helpers import collect_sorted


@pytest.fixture(scope="module")
def large_dir(sample_root):
    """Return the path of a dataset large enough for meaningful holdout metrics."""
    return str(sample_root / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def split(data_dir):
    events = pd.read_parquet(f"{data_dir}/clickstream.parquet")
    is_history = events.event_time < events.event_time.max() - pd.Timedelta(hours=168)
    return events[is_history], events[~is_history]


def test_clusters_converge_with_lower_inertia_than_age_groups(spark, data_dir):
    result_pdf = to_pandas(queries.customer_clusters(spark, data_dir))
    source_pdf = pd.read_parquet(f"{data_dir}/ecommerce.parquet")
    assert sorted(result_pdf.id) == sorted(source_pdf.id)
    if source_pdf.empty:
        return
    result_pdf = result_pdf.merge(source_pdf, on="id")
    points = result_pdf[["x", "y"]].to_numpy()
    centroids = result_pdf[["centre_x", "centre_y"]].to_numpy()
    assert np.allclose(result_pdf.x, (result_pdf.age.clip(20, 75) - 20) / 55)
    assert np.allclose(
        result_pdf.y, (result_pdf.income.clip(40_000, 400_000) - 40_000) / 360_000
    )
    assert sorted(set(result_pdf.cluster_no)) == [1, 2, 3, 4]

    def compute_group_means(groups):
        return result_pdf.groupby(groups)[["x", "y"]].transform("mean").to_numpy()

    squared_distances = ((points[:, None] - np.unique(centroids, axis=0)) ** 2).sum(
        axis=2
    )
    assert np.allclose(
        ((points - centroids) ** 2).sum(axis=1), squared_distances.min(axis=1)
    )
    assert (
        np.linalg.norm(compute_group_means("cluster_no") - centroids, axis=1).max()
        <= 0.01
    )
    age_groups = np.digitize(result_pdf.age, [30, 45, 60])
    assert ((points - centroids) ** 2).sum() < (
        (points - compute_group_means(age_groups)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    rows = [(n, 33, 50_000 + 70_001 * (n % distinct)) for n in range(20)]
    customers_df = from_rows(spark, rows, "id long, age int, income int")
    result_pdf = to_pandas(
        clusters.assign_clusters(customers_df, clusters.fit_centroids(customers_df))
    )
    assert sorted(set(result_pdf.cluster_no)) == list(range(1, min(distinct, 4) + 1))


def test_centroids_are_independent_of_partitioning_and_can_be_reloaded(
    spark, awkward_dir, tmp_path
):
    customers_df = read_table(spark, awkward_dir, "ecommerce")
    clusters.save_centroids(
        spark, clusters.fit_centroids(customers_df, seed=5), str(tmp_path)
    )
    refitted_centroids = clusters.fit_centroids(customers_df.repartition(7), seed=5)
    assert clusters.load_centroids(spark, str(tmp_path)) == refitted_centroids


def log_loss(label, probability):
    return -np.log(np.where(label.astype(bool), probability, 1 - probability)).mean()


def test_car_model_scores_every_customer_with_valid_probability(spark, data_dir):
    source_pdf = pd.read_parquet(f"{data_dir}/ecommerce.parquet")
    result_pdf = to_pandas(queries.car_ownership_model(spark, data_dir)).merge(
        source_pdf, on="id"
    )
    label_map = dict.fromkeys(["yes", "y", "true", "1"], True)
    label_map |= dict.fromkeys(["no", "n", "false", "0"], False)
    assert len(result_pdf) == len(source_pdf)
    assert list(result_pdf.label) == [
        label_map.get(value.lower()) for value in result_pdf.owns_car
    ]
    assert list(result_pdf.held_out) == [key % 5 == 0 for key in result_pdf.id]
    assert result_pdf.probability.between(0, 1, inclusive="neither").all()


def test_car_model_log_loss_is_competitive_with_income_baseline(spark, sample_dir):
    source_pdf = pd.read_parquet(f"{sample_dir}/ecommerce.parquet")
    scored_df = queries.car_ownership_model(spark, sample_dir)
    result_pdf = to_pandas(scored_df).merge(source_pdf, on="id").dropna(subset="label")
    result_pdf = result_pdf.assign(
        label=result_pdf.label.astype(float), rich=result_pdf.income >= 150_000
    )
    base_rates = result_pdf[~result_pdf.held_out].groupby("rich").label.mean()
    test_pdf = result_pdf[result_pdf.held_out]
    loss = log_loss(test_pdf.label, test_pdf.probability)
    assert loss <= 1.03 * log_loss(test_pdf.label, test_pdf.rich.map(base_rates))
    assert cars.held_out_log_loss(scored_df) == pytest.approx(loss)


def test_held_out_labels_do_not_leak_into_saved_model(spark, awkward_dir, tmp_path):
    customers_df = read_table(spark, awkward_dir, "ecommerce")
    model_path = str(tmp_path / "model.json")
    masked_label = F.when(F.col("id") % 5 == 0, "no").otherwise(F.col("owns_car"))
    cars.fit_car_model(customers_df.withColumn("owns_car", masked_label)).save(
        spark, model_path
    )
    loaded_scores, refitted_scores = (
        [
            row[-1]
            for row in collect_sorted(cars.score_car_ownership(customers_df, model))
        ]
        for model in (
            LogisticModel.load(spark, model_path),
            cars.fit_car_model(customers_df),
        )
    )
    assert loaded_scores == refitted_scores


def area_under_roc(label, score):
    return (score.rank()[label].mean() - (label.sum() + 1) / 2) / (~label).sum()


def test_propensity_scores_every_user_in_history(spark, data_dir):
    history_pdf, holdout_pdf = split(data_dir)
    buyers = set(holdout_pdf[holdout_pdf.event_type.str.lower() == "purchase"].user_id)
    purchase_counts = (
        (history_pdf.event_type.str.lower() == "purchase")
        .groupby(history_pdf.user_id)
        .sum()
    )
    actual = collect_sorted(queries.purchase_propensity(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (user, n, user in buyers) for user, n in sorted(purchase_counts.items())
    ]
    assert all(0 <= row[3] <= 1 for row in actual)


def test_propensity_auc_exceeds_past_purchases_baseline(spark, large_dir):
    scored_df = queries.purchase_propensity(spark, large_dir)
    result_pdf = to_pandas(scored_df)
    auc = area_under_roc(result_pdf.bought, result_pdf.probability)
    assert auc > area_under_roc(result_pdf.bought, result_pdf.past_purchases) + 0.02
    assert propensity.area_under_roc(scored_df) == pytest.approx(auc, abs=0.002)


def test_held_out_week_does_not_leak_into_propensity_scores(spark, awkward_dir):
    full_split = hold_out_last_week(read_table(spark, awkward_dir, "clickstream"))
    scores = [
        collect_sorted(
            propensity.score_propensity(
                data, propensity.fit_propensity_model(data)
            ).drop("bought")
        )
        for data in (full_split, full_split._replace(future=full_split.future.limit(0)))
    ]
    assert scores[0] == scores[1]


def interests(events):
    seen_by_user = defaultdict(set)
    for user, product in zip(events.user_id, events.product_id, strict=True):
        if user and product:
            seen_by_user[user].add(product)
    return dict(seen_by_user)


def products_by_user(recommendations_df):
    by_user = defaultdict(list)
    for user, rank, product, score in collect_sorted(recommendations_df):
        assert rank == len(by_user[user]) + 1
        assert math.isfinite(score)
        assert all(score <= previous_score for _, previous_score in by_user[user])
        by_user[user].append((product, score))
    return {
        user: [product for product, _ in scored] for user, scored in by_user.items()
    }


def test_recommends_up_to_ten_unseen_products_per_user(spark, data_dir, monkeypatch):
    monkeypatch.setattr(recommendations, "_PLACES_PER_BLOCK", 7)
    seen_by_user = interests(split(data_dir)[0])
    all_products = set().union(*seen_by_user.values())
    recs_by_user = products_by_user(queries.product_recommendations(spark, data_dir))
    assert recs_by_user.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        recs = recs_by_user.get(user, [])
        assert set(recs) <= all_products - seen
        assert len(recs) == len(set(recs)) == min(10, len(all_products - seen))


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    seen_by_user, holdout_by_user = map(interests, split(large_dir))
    user_counts = pd.Series(
        [product for seen in seen_by_user.values() for product in seen]
    ).value_counts()
    ranked_products = sorted(
        user_counts.index, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        user: [p for p in ranked_products if p not in seen][:10]
        for user, seen in seen_by_user.items()
    }

    def count_hits(recs_by_user):
        return sum(
            bool(holdout_by_user.get(user, set()).intersection(recs))
            for user, recs in recs_by_user.items()
        )

    time_split = hold_out_last_week(read_table(spark, large_dir, "clickstream"))
    result = recommendations.recommend_products(time_split.history)
    assert products_by_user(result.by_popularity) == baseline
    reported_hits = recommendations.count_hits(result.by_taste, time_split.future)
    assert (
        reported_hits
        == count_hits(products_by_user(result.by_taste))
        > 1.3 * count_hits(baseline)
    )
