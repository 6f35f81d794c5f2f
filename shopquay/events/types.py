"""Clickstream event types."""

from pyspark.sql import Column

from shopquay.functions.text import equals_ci

VIEW = "view"
CLICK = "click"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CLICK, ADD_TO_CART, PURCHASE)


def is_event_type(event_type: str) -> Column:
    """Return whether an event is of ``event_type``, ignoring case and without trimming."""
    return equals_ci("event_type", event_type)
