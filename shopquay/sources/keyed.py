"""The ingestion source interface: full reads and range reads on an integer key."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.schemas import require_integer_key


class KeyStats(NamedTuple):
    """A row count with the min and max key, which are ``None`` if there are no non-null keys."""

    rows: int
    first: int | None
    last: int | None

    def cuts(self, n: int) -> list[int | None]:
        """Return the inclusive upper bounds of all but the last of ``n`` equal-width key ranges."""
        if self.first is None:
            return [None] * (n - 1)
        return [self.first + (self.last - self.first) * i // n for i in range(1, n)]


class Source(Protocol):
    """A table that can be extracted. In a range, ``after`` is exclusive and ``upto`` inclusive."""

    @property
    def schema(self) -> StructType:
        """The table schema."""

    def read(self) -> DataFrame:
        """Read the entire table."""

    def read_range(
        self, key: str, after: int | None = None, upto: int | None = None
    ) -> DataFrame:
        """Read a key range. Null keys are included only when ``after`` is ``None``."""

    def key_span(self, key: str, after: int | None = None) -> KeyStats:
        """Return the current row count and key bounds for keys greater than ``after``."""


def filter_key_range(
    df: DataFrame, key: str, after: int | None = None, upto: int | None = None
) -> DataFrame:
    """Filter to ``after < key <= upto`` with predicates that Parquet and JDBC scans push down."""
    require_integer_key(df.schema, key)
    if after is not None:
        df = df.where(F.col(key) > after)
    if upto is not None:
        in_range = F.col(key) <= upto
        df = df.where(in_range | F.col(key).isNull() if after is None else in_range)
    return df


def key_span(df: DataFrame, key: str) -> KeyStats:
    """Compute the row count and the min and max key in one pass."""
    return KeyStats(*df.agg(F.count("*"), F.min(key), F.max(key)).first())


@dataclass(frozen=True)
class DataFrameSource:
    """A :class:`Source` over any DataFrame, such as a Parquet export of a database table."""

    rows: DataFrame

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    def read(self) -> DataFrame:
        return self.rows

    def read_range(
        self, key: str, after: int | None = None, upto: int | None = None
    ) -> DataFrame:
        return filter_key_range(self.rows, key, after, upto)

    def key_span(self, key: str, after: int | None = None) -> KeyStats:
        return key_span(self.read_range(key, after), key)
