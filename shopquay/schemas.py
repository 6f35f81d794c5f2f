"""The shop's table schemas, and validators that fail fast before any data is read."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CUSTOMER_SCHEMA = _build_schema(
    id=LongType(),
    name=StringType(),
    age=IntegerType(),
    occupation=StringType(),
    income=IntegerType(),
    owns_car=StringType(),
    phone_number=StringType(),
)
CUSTOMER_CHANGE_SCHEMA = StructType(
    [
        *_build_schema(
            change_id=LongType(), op=StringType(), changed_at=TimestampType()
        ),
        *CUSTOMER_SCHEMA,
    ]
)
EVENT_SCHEMA = _build_schema(
    id=LongType(),
    event_time=TimestampType(),
    user_id=StringType(),
    event_type=StringType(),
    page_url=StringType(),
    referrer=StringType(),
    device=StringType(),
    browser=StringType(),
    ip=StringType(),
    product_id=StringType(),
)
MESSAGE_SCHEMA = _build_schema(
    msg_offset=LongType(),
    partition_no=IntegerType(),
    received_at=TimestampType(),
    msg_key=StringType(),
    payload=StringType(),
)
TRIP_SCHEMA = _build_schema(
    vendor_id=LongType(),
    pickup_datetime=TimestampType(),
    passenger_count=IntegerType(),
    trip_distance=DoubleType(),
    fare_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
)
SAVED_CHECK_SCHEMA = _build_schema(
    check_id=LongType(),
    suite_name=StringType(),
    table_name=StringType(),
    column_name=StringType(),
    kind=StringType(),
    min_value=DoubleType(),
    max_value=DoubleType(),
    batch_column=StringType(),
    batch_value=StringType(),
)

CUSTOMER_COLUMNS = tuple(CUSTOMER_SCHEMA.names)
CUSTOMER_ATTRIBUTES = CUSTOMER_COLUMNS[1:]
EVENT_COLUMNS = tuple(EVENT_SCHEMA.names)
EVENT_TEXT_COLUMNS = EVENT_COLUMNS[2:]
# Name of the event_time column in the source database.
SOURCE_TIME_COLUMN = "timestamp"


def rename_time_column(df: DataFrame, time_column: str | None = None) -> DataFrame:
    """Rename ``time_column`` to ``event_time``.

    By default, keeps an existing ``event_time`` column or falls back to ``SOURCE_TIME_COLUMN``.
    """
    if time_column is None:
        time_column = "event_time" if "event_time" in df.columns else SOURCE_TIME_COLUMN
    require_columns(df, [time_column])
    if time_column == "event_time":
        return df
    return df.drop("event_time").withColumnRenamed(time_column, "event_time")


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` with the sorted missing columns (case-sensitive)."""
    missing = sorted(set(columns).difference(df.columns))
    if missing:
        raise ValueError(f"The input lacks these columns: {missing}")
    return df


def require_integer_key(schema: StructType, key: str) -> None:
    """Raise ``ValueError`` unless ``key`` is a safe identifier and an integer column in ``schema``."""
    if require_identifier(key) not in schema.names:
        raise ValueError(
            f"The key column {key!r} is missing; the columns are {schema.names}"
        )
    key_type = schema[key].dataType
    if not isinstance(key_type, IntegralType):
        raise ValueError(
            f"The key column {key!r} is {key_type.simpleString()}, not an integer"
        )


def is_identifier(name: str) -> bool:
    """Return whether ``name`` is safe to interpolate into an SQL statement."""
    return bool(re.fullmatch(r"[A-Za-z0-9_]+", name))


def require_identifier(name: str) -> str:
    """Return ``name``, or raise ``ValueError`` if it is unsafe to interpolate into SQL."""
    if not is_identifier(name):
        raise ValueError(
            f"Unsafe name {name!r}: only letters, digits and underscores are allowed"
        )
    return name
