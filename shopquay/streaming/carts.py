"""Abandoned carts: cart adds with no purchase by the same user of that product before a timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopquay.events.types import ADD_TO_CART, PURCHASE, is_event_type
from shopquay.functions.structs import explode_records
from shopquay.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    to_micros,
    period_index,
)
from shopquay.operators.groups import with_group_aggregates
from shopquay.operators.joins import prefilter_by_keys
from shopquay.schemas import EVENT_SCHEMA
from shopquay.sources.merged import MergedTable, Span
from shopquay.streaming.runs import StreamRunner
from shopquay.workspace import CountedDataFrame, ScratchDir

_USER_PRODUCT_KEY = ("user_id", "product_id")
_PERIOD_KEY = (*_USER_PRODUCT_KEY, "period")
_CART_ADD_COLUMNS = ("id", *_USER_PRODUCT_KEY, "event_time")
_STORED_CART_ADD_SCHEMA = StructType(
    [EVENT_SCHEMA[name] for name in _CART_ADD_COLUMNS]
).add("cleared", "boolean")


class StreamingAbandonedCarts:
    """Table of abandoned cart adds. A matching purchase clears an add however late it arrives.

    Only the first and last purchase per user, product and ``timeout``-long period are stored. A
    cart add is cleared by the last purchase of its own period or the first of the next, which
    avoids a many-to-many join between adds and purchases. Both tables are partitioned by UTC day,
    and a batch reads only the days within ``timeout`` of its own events.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = HOUR
    ) -> None:
        purchase_day = period_index(
            F.timestamp_micros(F.col("period") * to_micros(timeout)), DAY
        )
        cart_add_day = period_index("event_time", DAY)
        self.additions = MergedTable(
            spark, f"{path}/additions", _merge_cart_adds, cart_add_day
        )
        self.purchases = MergedTable(
            spark, f"{path}/purchases", _merge_purchases, purchase_day
        )
        self._patience = timeout

    def follow(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Update the tables from an event stream. Every step is idempotent."""
        projected = events.select(*_CART_ADD_COLUMNS, "event_type")
        return runner.for_each_batch(projected, self._apply)

    def read(self) -> DataFrame:
        """Return the uncleared cart adds whose deadline is before the latest event time."""
        max_event_time = self.additions.notes().get("latest")
        cutoff = (
            None
            if max_event_time is None
            else max_event_time - to_micros(self._patience)
        )
        is_abandoned = ~F.col("cleared") & (
            F.col("event_time") < timestamp_literal(cutoff)
        )
        return (
            self.additions.read(_STORED_CART_ADD_SCHEMA)
            .where(is_abandoned)
            .select(*_CART_ADD_COLUMNS)
        )

    def _apply(self, events: DataFrame, _batch_id: int) -> None:
        event_micros = F.unix_micros("event_time")
        is_cart_event = F.lower("event_type").isin(ADD_TO_CART, PURCHASE)
        bounds = (
            F.timestamp_micros(event_micros + sign * to_micros(self._patience))
            for sign in (-1, 1)
        )
        day_range = F.when(
            is_cart_event, F.struct(*(period_index(bound, DAY) for bound in bounds))
        )
        day_ranges, max_event_time = events.agg(
            F.collect_set(day_range), F.max(event_micros)
        ).first()
        if max_event_time is None:
            return
        max_event_time = max(
            max_event_time, self.additions.notes().get("latest", max_event_time)
        )
        cart_events = events.where(is_cart_event).select(
            *_CART_ADD_COLUMNS, is_event_type(PURCHASE).alias("is_purchase")
        )
        with ScratchDir(events.sparkSession, "cart-actions") as scratch:
            batch = scratch.save_counted(cart_events)
            new_purchases = batch.rows.where("is_purchase").select(
                *_USER_PRODUCT_KEY,
                period_index("event_time", self._patience).alias("period"),
                event_micros.alias("first"),
                event_micros.alias("last"),
            )
            combined = scratch.save(
                self._side_by_side(batch, new_purchases, day_ranges)
            )
            self.additions.upsert(
                self._changed_additions(combined), latest=max_event_time
            )
            self.purchases.upsert(new_purchases)

    def _side_by_side(
        self, batch: CountedDataFrame, new_purchases: DataFrame, day_ranges: list[Span]
    ) -> DataFrame:
        """Union the open cart adds and purchases for the batch's keys, tagged with a ``period``."""

        def prefilter(stored: DataFrame) -> DataFrame:
            return prefilter_by_keys(stored, batch.rows, _USER_PRODUCT_KEY, batch.size)

        new_adds = batch.rows.where("NOT is_purchase").select(
            *_CART_ADD_COLUMNS, F.lit(True).alias("is_new")
        )
        open_adds = self.additions.read(_STORED_CART_ADD_SCHEMA, day_ranges).where(
            ~F.col("cleared")
        )
        candidate_adds = prefilter(open_adds.drop("cleared"))
        cart_adds = new_adds.unionByName(candidate_adds, allowMissingColumns=True)
        purchases = prefilter(
            self.purchases.read(new_purchases.schema, day_ranges)
        ).unionByName(new_purchases)
        period = F.col("period")
        purchase_bounds = explode_records(
            [
                {"period": period, "last": F.col("last"), "next": None},
                {"period": period - 1, "last": None, "next": F.col("first")},
            ]
        )
        adds_with_period = cart_adds.withColumn(
            "period", period_index("event_time", self._patience)
        )
        return adds_with_period.unionByName(
            purchases.select(*_USER_PRODUCT_KEY, purchase_bounds),
            allowMissingColumns=True,
        )

    def _changed_additions(self, combined: DataFrame) -> DataFrame:
        """Return the new cart adds and the stored ones that a purchase now clears."""
        event_micros = F.unix_micros("event_time")
        with_purchase_times = with_group_aggregates(
            combined, _PERIOD_KEY, last_here=F.max("last"), first_next=F.min("next")
        )
        deadline = event_micros + to_micros(self._patience)
        is_cleared = (F.col("last_here") >= event_micros) | (
            F.col("first_next") <= deadline
        )
        cart_adds = with_purchase_times.dropna(subset="id").withColumn(
            "cleared", is_cleared.eqNullSafe(True)
        )
        return cart_adds.where(F.col("is_new") | F.col("cleared")).select(
            *_STORED_CART_ADD_SCHEMA.names
        )


def _merge_cart_adds(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_CART_ADD_COLUMNS).agg(F.bool_or("cleared").alias("cleared"))


def _merge_purchases(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_PERIOD_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
