"""Test physical plan properties that matter at scale, and code paths used only for large data."""

import re

import pytest
from pyspark.sql import functions as F

from shopquay.cli.analyzing import discover_queries
from shopquay.models import recommendations
from shopquay.operators import components, joins
from shopquay.workspace import ScratchDir
from tests.helpers import get_physical_plan, spark_settings, collect_sorted

QUERIES = discover_queries()
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": 64,
}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("customer_segment", "id name age occupation income owns_car phone_number", 0),
        ("age_histogram", "age", 1),
        ("segment_condition_breakdown", "occupation income owns_car phone_number", 1),
        ("segment_threshold_sweep", "occupation income owns_car phone_number", 1),
        ("duplicate_customers", "id name phone_number", 1),
        ("validation_batches", "vendor_id", 1),
        ("daily_traffic_report", "event_time user_id event_type device", 2),
        ("top_products_daily", "event_time event_type product_id", 2),
        ("user_sessions", "id event_time user_id event_type page_url", 2),
        ("search_word_count", "user_id page_url", 2),
    ],
)
def test_single_pruned_scan_and_expected_shuffle_count(
    spark, awkward_dir, name, columns, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert extract_operators(plan).count("Exchange") == shuffles


def test_filters_are_pushed_down(spark, sample_dir):
    segment_plan = get_physical_plan(QUERIES["customer_segment"](spark, sample_dir))
    extract_plan = get_physical_plan(
        QUERIES["database_extract_after_mark"](spark, sample_dir)
    )
    assert "GreaterThanOrEqual(income,300000)" in segment_plan
    assert re.search(r"GreaterThan\(id,\d+\), LessThanOrEqual\(id,\d+\)", extract_plan)


@pytest.mark.parametrize("name", ["purchase_attribution", "purchase_funnel"])
def test_jobs_with_hot_user_detection_do_not_rescan_source(spark, awkward_dir, name):
    assert "clickstream" not in str(QUERIES[name](spark, awkward_dir).inputFiles())


def test_payloads_are_parsed_once(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["topic_delivery_audit"](spark, awkward_dir))
    assert plan.count("from_json(ArrayType") == 1


@pytest.mark.parametrize(
    "name",
    [
        "learned_range_checks",
        "linked_user_groups",
        "page_importance",
        "product_basket_rules",
        "product_recommendations",
        "resume_from_marks",
        "stream_age_histogram",
        "vendor_gated_landing",
    ],
)
def test_results_match_with_broadcast_disabled(spark, awkward_dir, request, name):
    def run_query():
        df = QUERIES[name](spark, awkward_dir)
        if name == "page_importance":
            # Round because floating-point sums depend on summation order.
            double_columns = [
                column for column, dtype in df.dtypes if dtype == "double"
            ]
            df = df.withColumns(
                {column: F.round(column, 9) for column in double_columns}
            )
        return collect_sorted(df.select(F.to_json(F.struct("*"))))

    broadcast_result = run_query()
    request.getfixturevalue("nothing_is_small")
    assert run_query() == broadcast_result


def test_aqe_splits_skewed_partitions_in_large_joins(spark, nothing_is_small):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).cast("string")
    # Spark detects skew from compressed sizes, which block overhead would dominate in a smaller table.
    unique_key = F.col("id").cast("string")
    ids = spark.range(0, 200_000, numPartitions=8)
    with spark_settings(spark, FORCE_SKEW_JOIN_CONF), ScratchDir(
        spark, "skew"
    ) as scratch:
        edges = scratch.save(ids.select(skewed_key, unique_key).toDF("a", "b"))
        node_mapping = scratch.save_counted(
            components._find_min_neighbours(edges, seed=1)
        ).lookup()
        users = scratch.save_counted(
            ids.select(unique_key, unique_key, F.lit(1)).toDF(
                "user_id", "group", "seen"
            )
        )
        rankings = scratch.save_counted(
            ids.select(F.lit(""), "id", unique_key, "id").toDF(
                "group", "place", "product_id", "share"
            )
        )
        skewed_by_user = edges.toDF("user_id", "product_id")
        skewed_by_product = edges.toDF("product_id", "user_id")
        for joined in (
            components._contract_edges(edges, node_mapping),
            components._contract_edges(edges.toDF("b", "a"), node_mapping),
            recommendations._count_group_product_users(skewed_by_user, users, scratch),
            recommendations._group_users_by_majority(
                skewed_by_product, node_mapping.toDF("product_id", "group")
            ),
            recommendations._get_unseen_candidates(
                users.rows, rankings, skewed_by_user, size=1
            ),
        ):
            joined.toArrow()
            assert "SortMergeJoin(skew=true)" in get_physical_plan(joined)


def test_ranked_products_join_is_balanced_without_aqe(spark, nothing_is_small):
    unique_key = F.col("id").cast("string")
    ids = spark.range(8_000)
    aqe_disabled = spark_settings(spark, {"spark.sql.adaptive.enabled": False})
    with aqe_disabled, ScratchDir(spark, "charts") as scratch:
        users = ids.select(unique_key, unique_key, F.lit(1)).toDF(
            "user_id", "group", "seen"
        )
        rankings = ids.selectExpr(
            "'' group", "id place", "string(id) product_id", "id share"
        )
        joined = recommendations._join_ranked_products(
            users, scratch.save_counted(rankings), size=1
        )
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)
