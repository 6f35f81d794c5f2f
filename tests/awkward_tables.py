"""Edge-case test tables. All names, numbers and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopquay import schemas

START = datetime(2025, 3, 3, tzinfo=UTC)

SCHEMAS = {
    "clickstream": schemas.EVENT_SCHEMA,
    "click_messages": schemas.MESSAGE_SCHEMA,
    "ecommerce": schemas.CUSTOMER_SCHEMA,
    "ecommerce_landed": StructType([*schemas.CUSTOMER_SCHEMA]).add(
        "loaded_at", "timestamp"
    ),
    "ecommerce_live": StructType([*schemas.CUSTOMER_SCHEMA]).add(
        "committed_at", "timestamp"
    ),
    "ecommerce_changes": schemas.CUSTOMER_CHANGE_SCHEMA,
    "trips": schemas.TRIP_SCHEMA,
    "check_suites": schemas.SAVED_CHECK_SCHEMA,
    "load_marks": StructType().add("dataset", "string").add("mark_text", "string"),
    "probe_rows": StructType([*schemas.CUSTOMER_SCHEMA[:2]])
    .add("age", "long")
    .add("city", "string"),
    "documents": StructType().add("doc_id", "long").add("text", "string"),
}

# Keys around zero and at both ends of the 64-bit range, where doubles lose precision.
IDS = [
    *range(-(2**63), -(2**63) + 20, 2),
    *range(-20, 400),
    *range(2**62, 2**62 + 600, 3),
    2**63 - 1,
]
CUSTOMER_VALUES = {
    "name": [
        *["Ann Lee", "ann\tlee", "Anne Lea", "Ànn Lée", "Ann 😀", "Ann \uffff"],
        *["Bo", "", " ", 'a,"b\n'],
    ],
    "age": [-1, 0, 29, 30, 44, 45, 59, 60, 999],
    "occupation": [
        "businessman",
        "businessman",
        "BusinessMan",
        " businessman",
        "",
        "cook, head",
    ],
    "income": [-1, 0, 50_000, 299_999, 300_000, 300_000, 500_000, 2**31 - 1],
    "owns_car": ["yes", "Y", "TRUE", "1", " yes", "t", "no", "0", ""],
    "phone_number": [
        *[None, "", "  ", "\t", "123456", "٠١٢٣٤٥٦٧", "1234567", " 123-4567"],
        *["0000000"] * 5,
        *[f"555 01{n:02d}" for n in range(20)],
    ],
}
PAGES = [
    *[
        "",
        "/",
        "?x",
        "/Product/A#top",
        "/product/a?x=1",
        "/promo/x",
        "/Promo/x",
        "/category/c",
    ],
    *["/search?q=red+Shoe", "/search?x=1&q=a%20b%09c&q=z", "/search?q=caf%C3%A9#q=no"],
    *[
        "/search?q=%C3",
        "/search?q=100%",
        "/search?q=%+1",
        "/search?q=%EF%BF%BD",
        "/search?aq=1",
    ],
    *["/search?q=%ED%A0%80", "/search?q=a%2Bb?q=c", "/search?#q=x", "/Search?q=x"],
    *["/search?q=", "/search?q=É\nb"],
]
EVENT_VALUES = {
    "user_id": ["guest"] * 16 + ["", "u1 ", "é", *(f"U{n}" for n in range(28))],
    "event_type": [
        "view",
        "View",
        "click",
        "add_to_cart",
        "ADD_TO_CART",
        "purchase",
        " view ",
        "",
    ],
    "page_url": PAGES,
    "referrer": PAGES,
    "device": ["mobile", "Mobile", " mobile", "\tmobile", ""],
    "browser": ["b"],
    "ip": ["", "unknown"] * 20
    + ["gateway"] * 2000
    + [f"10.0.0.{n}" for n in range(150)],
    "product_id": ["P1"] * 8
    + ["p1", "", "😀", "\uffff", *(f"Q{n}" for n in range(12))],
}
TRIP_VALUES = {
    "passenger_count": [1, 1, 1, 2, 3, 96, None],
    "trip_distance": [0.0, -0.0, 1.5, 2.5, math.inf, math.nan, None],
    "congestion_surcharge": [0.0, 2.5, 1000.0, 1000.5, -0.5, -math.inf, math.nan, None],
}
WATERMARK_TEXTS = [
    *[
        None,
        "",
        " \t",
        "\n7",
        "0",
        "+12",
        "-5",
        " 007\t",
        "399\r\n1",
        str(2**62 + 1),
        "٣",
    ],
    *[
        "1.0",
        "1e3",
        "1 2",
        "1_0",
        "+",
        "\v1",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ],
]
TEXTS = [
    None,
    "",
    " \t\r\n",
    "a b\tA\r\na,  a",
    "no\u00a0cut\vor\fhere",
    "é e\u0301",
    "a " * 999,
]


def write_empty_tables(output_dir: Path) -> str:
    """Write every table to ``output_dir`` with no rows."""
    return _write(output_dir, dict.fromkeys(SCHEMAS, ()))


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write every table to ``output_dir``, with values sampled from the lists above."""
    rng = random.Random(seed)
    customers = [{"id": key, **_sample_values(rng, CUSTOMER_VALUES)} for key in IDS]
    events = _generate_events(rng)
    probes = [
        {"id": 1, "name": "é", "age": 2, "city": ""},
        {"name": "x"},
        {"name": "x"},
    ]
    tables = {
        "clickstream": events[:-40],
        "click_messages": _generate_messages(rng, events[-300:]),
        "ecommerce": rng.sample(customers, len(customers) - 30),
        "ecommerce_landed": _generate_landed_customers(rng, customers[:-25]),
        "ecommerce_changes": _generate_changes(rng),
        "trips": _generate_trips(rng),
        "check_suites": _generate_saved_checks(rng),
        "load_marks": [
            {"dataset": f"/d/{n}", "mark_text": t}
            for n, t in enumerate(WATERMARK_TEXTS)
        ],
        "probe_rows": probes,
        "documents": [{"doc_id": n, "text": text} for n, text in enumerate(TEXTS * 2)],
        "ecommerce_live": [
            {**row, "committed_at": START + timedelta(minutes=n * 7 % 90)}
            for n, row in enumerate(customers)
        ],
    }
    return _write(
        output_dir, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _write(output_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _sample_values(rng: random.Random, values_by_column: dict[str, list]) -> dict:
    return {name: rng.choice(choices) for name, choices in values_by_column.items()}


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _time(rng: random.Random) -> datetime:
    """Return a timestamp within one microsecond of a week, day, hour or session boundary."""
    return START + timedelta(
        days=rng.choice([0, 0, 1, 7, 7, 21, 28]),
        minutes=30 * rng.randrange(6),
        microseconds=rng.choice([-1, 0, 0, 1]),
    )


def _generate_events(rng: random.Random) -> list[dict]:
    events = [
        {"event_time": _time(rng), **_sample_values(rng, EVENT_VALUES)}
        for _ in IDS[50:]
    ]
    duplicates = [events[0]] * 40 + events[1:11]
    shuffled_ids = rng.sample(IDS, len(IDS))
    return [
        {"id": key, **row}
        for key, row in zip(shuffled_ids, duplicates + events, strict=True)
    ]


def _generate_payload(rng: random.Random, event: dict) -> str | None:
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 420, -210])))
    timestamp = event["event_time"].astimezone(tz).isoformat().replace("+00:00", "Z")
    body = {
        **event,
        "event_time": timestamp,
        "browser": rng.choice(['"\\\n', "12", "true", "[x", "{}"]),
    }
    valid = json.dumps({**body, "app": {"id": "x"}}, indent=rng.choice([None, 1]))
    invalid_fields = [
        *[{"id": value} for value in (None, "7", 7.5, 2**63, True)],
        *[
            {"event_time": value}
            for value in ("n/a", timestamp[:19], "2025-02-30T00:00:00Z", 1741)
        ],
        *[{"device": value} for value in (None, 12, 1e-5, False, [], {"a": "b"})],
    ]
    malformed = [
        None,
        "",
        "ping",
        "{}",
        "null",
        valid[:-1],
        f"[{valid}]",
        f"{valid} x",
        valid * 2,
    ]
    malformed += [json.dumps({**body, **field}) for field in invalid_fields]
    return valid if rng.random() < 0.7 else rng.choice(malformed)


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    retries = [{**event, "ip": "other"} for event in rng.choices(events[-60:], k=80)]
    delays = [timedelta(seconds=s) for s in (-0.5, 0, 0, 300, 300.000001, 90_000)]
    messages = [
        {
            "msg_offset": index // 3,
            "partition_no": index % 3,
            "received_at": event["event_time"] + rng.choice(delays),
            "payload": _generate_payload(rng, event),
        }
        for index, event in enumerate(
            rng.sample(events + retries, len(events) + len(retries))
        )
    ]
    return messages + rng.choices(messages, k=50) + [messages[0]] * 100


def _generate_landed_customers(rng: random.Random, customers: list[dict]) -> list[dict]:
    stale_rows = [
        {"id": key, **_sample_values(rng, CUSTOMER_VALUES)}
        for key in [7] * 200 + IDS[::9]
    ]
    rows = rng.choices(customers, k=len(customers)) + stale_rows[:-5]
    return [{**_inject_nulls(rng, row), "loaded_at": _time(rng)} for row in rows]


def _generate_changes(rng: random.Random) -> list[dict]:
    changes = [
        {
            "change_id": change_id,
            "op": rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            "changed_at": _time(rng),
            "id": rng.choice([7, rng.choice(IDS), rng.randrange(390, 410)]),
            **_inject_nulls(rng, _sample_values(rng, CUSTOMER_VALUES)),
        }
        for change_id in IDS
    ]
    return changes + rng.choices(changes, k=60)


def _generate_trips(rng: random.Random) -> list[dict]:
    valid_values = {"passenger_count": 1, "congestion_surcharge": None}
    trips = [
        {
            "vendor_id": vendor,
            "pickup_datetime": _time(rng),
            "fare_amount": rng.random() * 50,
        }
        | (_sample_values(rng, TRIP_VALUES) if vendor in (1, 2) else valid_values)
        for vendor in rng.choices([1, 1, 1, 1, 2, 3, -4, None], k=700)
    ]
    nan_trip = {
        **trips[0],
        **valid_values,
        "vendor_id": 5,
        "congestion_surcharge": math.nan,
    }
    return [*trips, *trips[:20], nan_trip, {"vendor_id": 6}, {"vendor_id": 1}]


def _generate_saved_checks(rng: random.Random) -> list[dict]:
    target_columns = [
        *[
            ("trips", column)
            for column in (*schemas.TRIP_SCHEMA.names, "Vendor_ID", None)
        ],
        *[("ecommerce", "age"), ("ecommerce", "phone_number"), ("clickstream", "ip")],
        *[("Trips", "vendor_id"), ("ecommerce_landed", "age")],
    ]
    bounds = [None, math.nan, -math.inf, 0.0, 2.5, 1000.0]
    choices = {"kind": ["not_null", "between", "between", "Between"]}
    choices |= {"min_value": bounds, "max_value": bounds}
    return [
        {
            "check_id": n,
            "suite_name": f"s{n // 2}",
            "table_name": table,
            "column_name": column,
        }
        | _sample_values(rng, choices)
        for n, (table, column) in enumerate(target_columns * 6)
    ]
