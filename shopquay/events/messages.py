"""Parse and validate clickstream events from topic messages.

A record is keyed by ``partition_no`` and ``msg_offset``, and may be delivered more than once. It is
valid if its payload is a single JSON object with a 64-bit integer ``id``, an ISO 8601
``event_time`` with a time zone, and strings for the other event columns. Extra fields are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.functions.structs import evaluate_once, record
from shopquay.functions.times import parse_iso_timestamp
from shopquay.operators.groups import least_per_key
from shopquay.schemas import EVENT_TEXT_COLUMNS

RECORD_KEY = ("partition_no", "msg_offset")
ARRIVAL_ORDER = ("received_at", *RECORD_KEY)

_PAYLOAD_SCHEMA = "id bigint, event_time string, " + ", ".join(
    f"{name} string" for name in EVENT_TEXT_COLUMNS
)
_PAYLOAD_VARIANT_SCHEMA = ", ".join(f"{name} variant" for name in EVENT_TEXT_COLUMNS)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_STRING_JSON_PATTERN = (
    r"\A([\[{]|(true|false|\"?-?Infinity\"?|-?\d+(\.\d+)?([eE][+-]?\d+)?)\z)"
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add an ``event`` struct parsed from the payload, or null if the record is invalid."""
    # from_json ignores content after the first value. To detect it, wrap the payload in an array
    # whose second element must be a sentinel that the payload cannot contain: its own hash.
    sentinel = F.xxhash64("payload")
    json_array = F.concat(
        F.lit("["), "payload", F.lit(',{"id":'), sentinel.cast("string"), F.lit("}]")
    )
    values = F.from_json(
        json_array, f"array<struct<{_PAYLOAD_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )
    is_single_value = F.get("_values", 1)["id"] == sentinel

    fields = F.get("_values", 0)
    text_fields = {name: fields[name] for name in EVENT_TEXT_COLUMNS}
    event = {"id": fields["id"], "event_time": F.col("_time"), **text_fields}
    is_complete = reduce(and_, (value.isNotNull() for value in event.values()))
    is_valid = is_single_value & is_complete & _are_json_strings(text_fields)
    return (
        messages.withColumn("_values", evaluate_once(values))
        .withColumn("_time", parse_iso_timestamp(fields["event_time"]))
        .withColumn("event", evaluate_once(F.when(is_valid, record(**event))))
        .drop("_values", "_time")
    )


def extract_valid_records(messages: DataFrame) -> DataFrame:
    """Return the event columns and arrival metadata of each valid delivery."""
    parsed_df = parse_messages(messages)
    return parsed_df.where(F.col("event").isNotNull()).select("event.*", *ARRIVAL_ORDER)


def first_per_event(records: DataFrame) -> DataFrame:
    """Deduplicate :func:`extract_valid_records` output by event id, keeping the first arrival."""
    return least_per_key(records, ["id"], ARRIVAL_ORDER)


def audit_deliveries(messages: DataFrame) -> DataFrame:
    """Report deliveries, records, invalid records, resent events and offsets per topic partition.

    Payloads are reduced to their event id before any shuffle. Shuffles are keyed by record and by
    event, so a skewed topic partition is distributed across all tasks.
    """
    records = (
        parse_messages(messages)
        .groupBy(*RECORD_KEY, F.col("event.id").alias("event_id"))
        .agg(F.count("*").alias("deliveries"))
    )
    return records.groupBy("partition_no").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("record_count"),
        (F.count("*") - F.count("event_id")).alias("invalid_records"),
        (F.count("event_id") - F.count_distinct("event_id")).alias("resent_records"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def _are_json_strings(fields: dict[str, Column]) -> Column:
    """Return whether all ``fields`` are JSON strings in the raw payload.

    The parser coerces any JSON value to a string. The payload is reparsed to check the original
    types only when a field looks like a non-string JSON value.
    """

    def all_strings(variants: Column) -> Column:
        return reduce(
            and_, (F.schema_of_variant(variants[name]) == "STRING" for name in fields)
        )

    is_ambiguous = reduce(
        or_, (field.rlike(_NON_STRING_JSON_PATTERN) for field in fields.values())
    )
    variant_payload = F.array(
        F.from_json("payload", _PAYLOAD_VARIANT_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return F.when(is_ambiguous, F.forall(variant_payload, all_strings)).otherwise(True)
