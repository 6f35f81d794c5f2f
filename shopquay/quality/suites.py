"""The shop's standard data quality suites."""

from shopquay.quality.checks import Suite, between, not_null
from shopquay.schemas import EVENT_COLUMNS

HAS_PICKUP = not_null("pickup_datetime")
HAS_PASSENGERS = not_null("passenger_count")
PLAUSIBLE_SURCHARGE = between("congestion_surcharge", 0, 1000)

TRIP_SUITE = Suite("trip_intake", (HAS_PICKUP, HAS_PASSENGERS, PLAUSIBLE_SURCHARGE))
EVENT_SUITE = Suite("event_intake", tuple(not_null(column) for column in EVENT_COLUMNS))

STANDARD_SUITES = {suite.name: suite for suite in (TRIP_SUITE, EVENT_SUITE)}
