"""Fuzz test of payload parsing against Python's JSON parser, using synthetic corrupted payloads."""

import json
import random
import re
from datetime import UTC, datetime

from pyspark.sql import functions as F

from shopquay.events.messages import parse_messages
from shopquay.functions.times import to_micros
from shopquay.schemas import EVENT_TEXT_COLUMNS
from shopquay.sources.literals import from_rows

VALID_PAYLOAD = {
    "note": "a\nb",
    "id": 1234,
    "event_time": "2025-04-05T12:34:56.123456+05:30",
    **dict(
        zip(
            EVENT_TEXT_COLUMNS,
            ["é", "12", "true", "", '"\\', "[]", "1.2", "P"],
            strict=True,
        )
    ),
    "app": {"id": [1, 2.5e3, None], "user_id": 7},
}
JSON_FRAGMENTS = [
    *"{}[]\",:\\\n\t 0-.eE'/",
    "null",
    "NaN",
    "/**/",
    ",null",
    '"x":',
    "\ufeff",
    "",
]
PAYLOAD_TEMPLATES = [
    " @\r\n",
    "5,@",
    "[],@",
    "@,5",
    "@,[]",
    "@,@",
    "@,null]",
    '@,{"id":0}]',
    "[@]",
]
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"


def generate_corrupted_payload(rng: random.Random) -> str:
    payload = json.dumps(VALID_PAYLOAD, ensure_ascii=False, separators=(",", ":"))
    for _ in range(rng.choice([1, 1, 2, 3])):
        start = rng.choice([0, len(payload), *[rng.randrange(len(payload) + 1)] * 8])
        end = start + rng.choice([0, 0, 1, 1, 2, 9, len(payload)])
        payload = payload[:start] + rng.choice(JSON_FRAGMENTS) + payload[end:]
    return payload


def expected_event(payload: str) -> tuple | None:
    try:
        body = json.loads(payload, parse_constant=int)
        event_id = body["id"]
        event_time = body["event_time"]
        text_values = [body[name] for name in EVENT_TEXT_COLUMNS]
        since_epoch = datetime.fromisoformat(event_time) - datetime.fromtimestamp(
            0, UTC
        )
    except (ValueError, KeyError, TypeError):
        return None
    has_valid_types = type(event_id) is int and all(
        type(value) is str for value in text_values
    )
    return (
        (event_id, to_micros(since_epoch), *text_values)
        if has_valid_types and re.fullmatch(TIMESTAMP_PATTERN, event_time)
        else None
    )


def test_parse_messages_matches_strict_parser_on_corrupted_payloads(spark):
    rng = random.Random(4)
    payloads = {generate_corrupted_payload(rng) for _ in range(20_000)}
    payloads |= {
        template.replace("@", json.dumps(VALID_PAYLOAD))
        for template in PAYLOAD_TEMPLATES
    }
    messages_df = from_rows(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    event_col = F.col("event").withField(
        "event_time", F.unix_micros("event.event_time")
    )
    actual = dict(parse_messages(messages_df).select("payload", event_col).collect())
    assert sum(event is not None for event in actual.values()) > 500
    assert [
        payload for payload in payloads if actual[payload] != expected_event(payload)
    ] == []
