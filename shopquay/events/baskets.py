"""Market basket analysis: association rules between co-occurring products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.events.types import ADD_TO_CART, PURCHASE
from shopquay.functions.times import utc_date
from shopquay.operators.counting import count_by
from shopquay.operators.groups import top_per_group
from shopquay.workspace import ScratchDir, materialize

GUEST_ACCOUNTS = ("U100",)
MIN_BASKETS = 2
_PRODUCTS_PER_BLOCK = 256


def mine_association_rules(
    events: DataFrame,
    min_baskets: int = MIN_BASKETS,
    guest_ids: Sequence[str] = GUEST_ACCOUNTS,
) -> DataFrame:
    """Compute confidence and lift, in both directions, for each frequent product pair.

    A frequent pair appears in at least ``min_baskets`` baskets. A basket is the set of products one
    user added to the cart or purchased on one UTC day. Shared accounts (``guest_ids``) and empty
    ids are excluded.

    Candidate generation skips each product's ``min_baskets - 1`` largest baskets, since a frequent
    pair must also co-occur in another basket. The skipped baskets are then checked for the
    candidates only. This keeps the cost of an oversized basket, such as a crawler's, linear in its
    size while the counts stay exact.
    """
    if min_baskets < 1:
        raise ValueError(f"A pair must share at least one basket, not {min_baskets}")
    basket_events = events.where(
        F.lower("event_type").isin(ADD_TO_CART, PURCHASE)
        & (F.col("product_id") != "")
        & ~F.col("user_id").isin("", *guest_ids)
    )
    basket_key = F.struct("user_id", utc_date("event_time").alias("day")).alias("visit")
    with ScratchDir(events.sparkSession, "baskets") as scratch:
        items = scratch.save(basket_events.select(basket_key, "product_id").distinct())
        basket_sizes = scratch.save_counted(count_by(items, "visit", "size"))
        basket = F.struct("size", "visit").alias("basket")
        items = scratch.save(
            basket_sizes.attach(items, "visit").select(basket, "product_id")
        )
        product_stats = scratch.save_counted(
            _aggregate_product_baskets(items, min_baskets - 1)
        )
        is_largest = F.array_contains("largest", F.col("basket"))
        candidate_items = product_stats.attach(items, "product_id").where(~is_largest)
        pairs = _add_largest_basket_counts(scratch.save(_pairs(candidate_items)), items)
        pairs = materialize(
            pairs.where(F.col("basket_count") >= min_baskets), "basket-pairs"
        )
    directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    confidence = F.col("basket_count") / F.col("a.baskets")
    return pairs.select(F.inline(directions), "basket_count").select(
        "a.product_id",
        F.col("b.product_id").alias("other_product_id"),
        "basket_count",
        confidence.alias("confidence"),
        (confidence * basket_sizes.size / F.col("b.baskets")).alias("lift"),
    )


def _aggregate_product_baskets(items: DataFrame, num_largest: int) -> DataFrame:
    """Return each product's ``baskets`` count and its ``largest`` baskets in ascending order."""
    top_baskets = top_per_group(
        items, ["product_id"], [F.desc("basket")], num_largest + 1
    )
    basket_list = F.collect_list(
        F.when(F.col("rank_no") <= num_largest, F.col("basket"))
    )
    largest_df = top_baskets.groupBy("product_id").agg(
        F.sort_array(basket_list).alias("largest")
    )
    return count_by(items, "product_id", "baskets").join(
        largest_df.hint("merge"), "product_id"
    )


def _pairs(items: DataFrame) -> DataFrame:
    """Count baskets per pair ``a < b``, salting the self-join to split up large baskets."""
    product = F.struct("largest", "product_id", "baskets")
    num_blocks = F.ceil(F.col("basket.size") / _PRODUCTS_PER_BLOCK)
    block_id = F.pmod(F.xxhash64("product_id"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    left = items.select("basket", block_id.alias("block"), product.alias("a"))
    right = items.select("basket", all_block_ids.alias("block"), product.alias("b"))
    pairs = left.join(right.hint("merge"), ["basket", "block"]).where(
        F.col("a") < F.col("b")
    )
    return pairs.groupBy("a", "b").count()


def _add_largest_basket_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add co-occurrences from the baskets skipped during candidate generation.

    ``a.largest`` starts no later than ``b.largest`` in sort order, so it contains every shared
    basket that has not been counted yet.
    """
    probe_df = pairs.select(
        "a", "b", "b.product_id", F.explode("a.largest").alias("basket")
    )
    matched_df = probe_df.join(
        items.hint("merge"), ["basket", "product_id"], "left_semi"
    )
    partial_counts = pairs.unionByName(
        matched_df.select("a", "b", F.lit(1).alias("count"))
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("count").alias("basket_count"))
