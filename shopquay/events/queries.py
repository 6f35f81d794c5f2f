"""Entry points for running clickstream analytics on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopquay.events import activity, baskets, graphs, merge, purchases, traffic
from shopquay.events.cleaning import publish_clean_events
from shopquay.events.messages import audit_deliveries
from shopquay.events.search import count_search_terms
from shopquay.events.visits import sessionize_events
from shopquay.schemas import rename_time_column
from shopquay.sources.files import ParquetFolder, read_table, write_and_read
from shopquay.workspace import new_scratch_path


def clean_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean event table, quarantining events of unknown type."""
    base_path = new_scratch_path(spark, "clean-events")
    return publish_clean_events(
        _read_events(spark, data_dir), f"{base_path}/events", f"{base_path}/quarantine"
    )


def daily_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and each of the four event types per day and device."""
    return traffic.aggregate_daily_traffic(_read_events(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten most purchased products."""
    return traffic.get_top_products(_read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return traffic.compute_cohort_retention(_read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users from stored daily sketches."""
    summaries = activity.build_daily_summaries(_read_events(spark, data_dir))
    return activity.active_users(
        write_and_read(summaries, new_scratch_path(spark, "daily-users"))
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, split on more than 30 minutes of inactivity."""
    return sessionize_events(_read_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per product at each funnel stage: view, click, add to cart and purchase."""
    return purchases.compute_product_funnel(_read_events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last promotion, search or category referral."""
    return purchases.attribute_purchases(_read_events(spark, data_dir))


def product_basket_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = baskets.MIN_BASKETS
) -> DataFrame:
    """Return association rules, with confidence and lift, for products that share baskets."""
    return baskets.mine_association_rules(_read_events(spark, data_dir), min_baskets)


def search_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct users for each search term."""
    return count_search_terms(_read_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the user accounts that are connected by shared IP addresses."""
    return graphs.link_users(_read_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the page transition graph."""
    return graphs.rank_pages(_read_events(spark, data_dir))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, redeliveries, invalid records and resent events per topic partition."""
    return audit_deliveries(_read_messages(spark, data_dir))


def snapshot_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshot and topic events into one stored table and return each with its origin."""
    table = ParquetFolder(spark, new_scratch_path(spark, "all-events"))
    merge.initialize_from_snapshot(table, _read_events(spark, data_dir))
    stream_events = merge.topic_events(_read_messages(spark, data_dir))
    merge.insert_new_events(table, stream_events)
    return merge.read_events_with_origin(table, stream_events)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_time_column(read_table(spark, data_dir, "clickstream"))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_messages", spread=True)
