"""Clickstream graph analytics: users linked by shared IP addresses, and page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.functions.urls import url_path
from shopquay.operators.components import connected_components
from shopquay.operators.groups import collect_small_groups, with_group_aggregates
from shopquay.operators.pagerank import DEFAULT_ITERATIONS, page_rank

MISSING_ADDRESS_VALUES = ("", "unknown")
MAX_USERS_PER_ADDRESS = 20


def link_users(events: DataFrame, max_users: int = MAX_USERS_PER_ADDRESS) -> DataFrame:
    """Group users into connected components by shared IP address.

    Returns each ``user_id`` with ``group_id``, the smallest user id in its group, and
    ``group_size``. An address with more than ``max_users`` users is treated as a gateway and
    ignored. Edges run only from an address's first user, which is enough to connect all its users.
    """
    user_ips = (
        events.where(~F.col("ip").isin(*MISSING_ADDRESS_VALUES))
        .select("ip", "user_id")
        .distinct()
    )
    edges = (
        collect_small_groups(user_ips, "ip", "user_id", max_users)
        .select(F.get("members", 0).alias("a"), F.explode("members").alias("b"))
        .where(F.col("a") != F.col("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    groups = with_group_aggregates(
        components, ["component"], group_id=F.min("user_id"), group_size=F.count("*")
    )
    users = events.select("user_id").distinct()
    return users.join(groups, "user_id", "left").select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count transitions (``weight``) from each ``source`` path to a different ``target`` path."""
    source, target = F.col("source"), F.col("target")
    return (
        events.groupBy(
            url_path("referrer").alias("source"), url_path("page_url").alias("target")
        )
        .agg(F.count("*").alias("weight"))
        .where((source != "") & (target != "") & (source != target))
    )


def rank_pages(events: DataFrame, iterations: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Compute the PageRank ``score`` of each ``path`` in the page transition graph."""
    return page_rank(count_page_transitions(events), iterations).withColumnRenamed(
        "node", "path"
    )
