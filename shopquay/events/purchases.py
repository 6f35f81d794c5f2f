"""Per-product conversion funnels and last-touch purchase attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.events.types import (
    ADD_TO_CART,
    CLICK,
    EVENT_TYPES,
    PURCHASE,
    VIEW,
    is_event_type,
)
from shopquay.functions.buckets import label_ordinal
from shopquay.functions.times import WEEK, to_micros
from shopquay.operators.groups import with_group_aggregates
from shopquay.operators.scans import with_previous_value
from shopquay.workspace import materialize

CHANNELS = ("promo", "search", "category")
DEFAULT_CHANNEL = "direct"


def compute_product_funnel(events: DataFrame) -> DataFrame:
    """Count users at each funnel stage (view, click, add to cart, purchase) per viewed product.

    Stages must occur in order of time and id, with any other events allowed between them.
    Aggregates avoid sorting each user's events: the funnel is complete if and only if the first
    click after the first view precedes the last add-to-cart before the last purchase.
    """
    group_keys = ["user_id", "product_id"]
    order_key = F.struct("event_time", "id")
    stage = F.col("stage")

    def order_key_for(event_type: str, condition: Column | bool = True) -> Column:
        return F.when(
            (stage == EVENT_TYPES.index(event_type) + 1) & condition, order_key
        )

    funnel_events = events.select(
        *group_keys,
        "event_time",
        "id",
        label_ordinal(F.lower("event_type"), EVENT_TYPES).alias("stage"),
    )
    bounds = {
        "viewed": F.min(order_key_for(VIEW)),
        "purchased": F.max(order_key_for(PURCHASE)),
    }
    user_funnels = (
        with_group_aggregates(
            materialize(funnel_events, "funnel-stages"), group_keys, **bounds
        )
        .where(F.col("viewed").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.min(order_key_for(CLICK, order_key > F.col("viewed"))).alias("clicked"),
            F.max(order_key_for(ADD_TO_CART)).alias("carted"),
            F.max(order_key_for(ADD_TO_CART, order_key < F.col("purchased"))).alias(
                "carted_to_buy"
            ),
        )
    )
    return user_funnels.groupBy("product_id").agg(
        F.count("*").alias("viewed_users"),
        F.count("clicked").alias("clicked_users"),
        F.count_if(F.col("clicked") < F.col("carted")).alias("carted_users"),
        F.count_if(F.col("clicked") < F.col("carted_to_buy")).alias("purchased_users"),
    )


def attribute_purchases(events: DataFrame, lookback: timedelta = WEEK) -> DataFrame:
    """Attribute each purchase to the user's last touch within ``lookback``, or else to ``direct``.

    A touch is an event referred by a promotion, search or category page, and may be the purchase
    itself. Only touches and purchases are shuffled, and skewed user keys are scanned in slices.
    """
    channel = F.coalesce(
        *[F.when(F.col("referrer").startswith(f"/{c}"), c) for c in CHANNELS]
    )
    attribution_events = events.select(
        "id",
        "user_id",
        F.unix_micros("event_time").alias("time"),
        channel.alias("channel"),
        is_event_type(PURCHASE).alias("is_purchase"),
        F.when(is_event_type(PURCHASE), F.col("product_id")).alias("product_id"),
    ).where(F.col("is_purchase") | F.col("channel").isNotNull())
    attribution_events = materialize(attribution_events, "touches")

    current_touch = F.when(
        F.col("channel").isNotNull(), F.struct("id", "time", "channel")
    )
    last_touch = F.coalesce(current_touch, "earlier_touch")
    attributed_touch = F.when(
        F.col("time") - last_touch["time"] <= to_micros(lookback), last_touch
    )
    return (
        with_previous_value(
            attribution_events,
            ["user_id"],
            ["time", "id"],
            current_touch,
            "earlier_touch",
        )
        .where("is_purchase")
        .select(
            "id",
            "user_id",
            "product_id",
            attributed_touch["id"].alias("touch_id"),
            F.coalesce(attributed_touch["channel"], F.lit(DEFAULT_CHANNEL)).alias(
                "channel"
            ),
        )
    )
