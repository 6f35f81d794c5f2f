"""Product recommendations from user-product interactions.

Users are grouped by label propagation over the user-product graph. A product's score for a user is
the fraction of the user's group who interacted with it, or the fraction of all users if that is
larger. Every step is linear in the number of interactions: there are no product-product or
user-user pairs, and no potential top-k candidate is pruned.

A table of users, groups or products is broadcast only if its row count is known to be small.
Otherwise the top ranking positions, which are hot join keys, are salted, and Spark splits the
skewed partitions of a best seller or a guest account (adaptive skew join).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.operators.counting import count_by
from shopquay.operators.groups import top_per_group
from shopquay.operators.joins import broadcast_if_small
from shopquay.operators.scans import with_previous_total
from shopquay.session import get_parallelism
from shopquay.workspace import CountedDataFrame, ScratchDir, materialize

DEFAULT_TOP_K = 10

_GLOBAL_GROUP = ""
# Pseudocount added to each group's size, so that small groups do not get overconfident scores.
_GROUP_PRIOR = 5
_PLACES_PER_BLOCK = 1_000


class Recommendations(NamedTuple):
    """Personalised and popularity-based rows of ``user_id``, ``rank_no``, ``product_id``, ``score``."""

    by_taste: DataFrame
    by_popularity: DataFrame


def recommend_products(
    history: DataFrame, size: int = DEFAULT_TOP_K, iterations: int = 1
) -> Recommendations:
    """Recommend the top ``size`` unseen products for each user in ``history``.

    ``iterations`` is the number of label propagation rounds; the first gives by far the most gain.
    """
    with ScratchDir(history.sparkSession, "recommendations") as scratch:
        interactions = scratch.save(_count_interactions(history))
        popularity = scratch.save_counted(count_by(interactions, "product_id", "fans"))
        users = scratch.save_counted(_group_users_by_top_product(interactions))
        for _iteration in range(iterations):
            user_counts = _count_group_product_users(interactions, users, scratch)
            product_groups = scratch.save_counted(
                _assign_product_groups(user_counts, popularity)
            )
            users = scratch.save_counted(
                _group_users_by_majority(interactions, product_groups.lookup())
            )
        global_group_cols = {
            "group": F.lit(_GLOBAL_GROUP),
            "members": F.lit(users.size),
        }
        user_counts = _count_group_product_users(interactions, users, scratch).drop(
            "interests"
        )
        user_counts = scratch.save(
            user_counts.unionByName(popularity.rows.withColumns(global_group_cols))
        )
        rankings = scratch.save_counted(_rank_group_products(user_counts))
        candidates = materialize(
            _get_unseen_candidates(users.rows, rankings, interactions, size),
            "candidates",
        )
    return Recommendations(
        _select_top_k(candidates, "taste", size),
        _select_top_k(candidates, "popularity", size),
    )


def count_hits(recommendations: DataFrame, future: DataFrame) -> int:
    """Count the users with an event in ``future`` for a product recommended to them."""
    hits = recommendations.join(
        _count_interactions(future), ["user_id", "product_id"], "left_semi"
    )
    return hits.select("user_id").distinct().count()


def _count_interactions(events: DataFrame) -> DataFrame:
    valid_events = events.where((F.col("user_id") != "") & (F.col("product_id") != ""))
    return valid_events.groupBy("user_id", "product_id").agg(
        F.count("*").alias("events")
    )


def _argmax_group(label: str, weight_col: str) -> Column:
    """Aggregate to the highest-weighted ``label`` as ``group``; ties go to the greatest label."""
    return F.max(F.struct(weight_col, label))[label].alias("group")


def _group_users_by_top_product(interactions: DataFrame) -> DataFrame:
    """Initialise each user's group to the product for which they have the most events."""
    top_product = _argmax_group("product_id", "events")
    return interactions.groupBy("user_id").agg(top_product, F.count("*").alias("seen"))


def _count_group_product_users(
    interactions: DataFrame, users: CountedDataFrame, scratch: ScratchDir
) -> DataFrame:
    """Count users per group and product as ``fans``, with group totals ``members`` and ``interests``."""
    group_totals = [F.count("*").alias("members"), F.sum("seen").alias("interests")]
    groups = scratch.save_counted(users.rows.groupBy("group").agg(*group_totals))
    grouped_users = broadcast_if_small(
        users.rows.join(groups.lookup(), "group"), users.size
    )
    return (
        interactions.join(grouped_users, "user_id")
        .groupBy("group", "members", "interests", "product_id")
        .agg(F.count("*").alias("fans"))
    )


def _assign_product_groups(
    user_counts: DataFrame, popularity: CountedDataFrame
) -> DataFrame:
    """Assign each product to the group where its user count most exceeds the expected count."""
    global_share = F.col("all_fans") / popularity.rows.agg(F.sum("fans")).scalar()
    return (
        user_counts.join(
            popularity.lookup().withColumnRenamed("fans", "all_fans"), "product_id"
        )
        .withColumn("surplus", F.col("fans") - F.col("interests") * global_share)
        .groupBy("product_id")
        .agg(_argmax_group("group", "surplus"))
    )


def _group_users_by_majority(
    interactions: DataFrame, product_groups: DataFrame
) -> DataFrame:
    """Assign each user to the most common group among their products."""
    votes = (
        interactions.join(product_groups, "product_id")
        .groupBy("user_id", "group")
        .count()
    )
    return votes.groupBy("user_id").agg(
        _argmax_group("group", "count"), F.sum("count").alias("seen")
    )


def _rank_group_products(user_counts: DataFrame) -> DataFrame:
    """Rank each group's products by ``share`` as a zero-based ``place``; smaller ids win ties."""
    share = F.col("fans") / (F.col("members") + _GROUP_PRIOR)
    with_sort_key = user_counts.select("group", "product_id", (-share).alias("order"))
    ranked = with_previous_total(
        with_sort_key, ["group"], ["order", "product_id"], F.lit(1), "place"
    )
    return ranked.select(
        "group", "place", "product_id", (-F.col("order")).alias("share")
    )


def _get_unseen_candidates(
    users: DataFrame, rankings: CountedDataFrame, interactions: DataFrame, size: int
) -> DataFrame:
    """Return scored candidates guaranteed to include each user's top ``size`` unseen products.

    A user who has seen ``n`` products needs the top ``n + size`` entries of both their group's
    ranking and the global ranking.
    """
    return (
        _join_ranked_products(users, rankings, size)
        .groupBy("user_id", "product_id")
        .agg(
            F.max("share").alias("taste"),
            F.max(F.when(F.col("slot.group") == _GLOBAL_GROUP, F.col("share"))).alias(
                "popularity"
            ),
        )
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )


def _join_ranked_products(
    users: DataFrame, rankings: CountedDataFrame, size: int
) -> DataFrame:
    """Join users to the ranking entries they need, exploding ranks in blocks as there can be many."""
    max_rank = F.col("seen") + size - 1
    block_end = F.least(max_rank, F.col("block") + _PLACES_PER_BLOCK - 1)
    user_ranks = (
        users.withColumn(
            "block", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_PLACES_PER_BLOCK)))
        )
        .repartition(get_parallelism(users.sparkSession), "user_id", "block")
        .withColumn("group", F.explode(F.array("group", F.lit(_GLOBAL_GROUP))))
        .withColumn("place", F.explode(F.sequence("block", block_end)))
    )
    join_key = F.struct("group", "place").alias("slot")
    entries = CountedDataFrame(
        rankings.rows.select(join_key, "product_id", "share"), rankings.size
    )
    return entries.attach(user_ranks.select("user_id", join_key), "slot")


def _select_top_k(candidates: DataFrame, score_col: str, size: int) -> DataFrame:
    scored = candidates.select(
        "user_id", "product_id", F.col(score_col).alias("score")
    ).dropna()
    top_k = top_per_group(scored, ["user_id"], [F.desc("score"), "product_id"], size)
    return top_k.select("user_id", "rank_no", "product_id", "score")
