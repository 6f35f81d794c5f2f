"""Parallel extracts from database tables over JDBC."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType, TimestampType

from shopquay.schemas import is_identifier, require_identifier, require_integer_key
from shopquay.sources.keyed import KeyStats, filter_key_range
from shopquay.workspace import new_scratch_path

JDBC_CONF_PREFIX = "spark.shopquay.jdbc"
DEFAULT_CONNECTIONS = 8

_FETCH_SIZE = 10_000
_HISTOGRAM_BINS = 256
_TIME_TYPES = (TimestampType, TimestampNTZType)
_TIME_STEPS = 16
_TIME_ZOOMS = 8


@dataclass(frozen=True)
class JdbcConfig:
    """JDBC connection settings, including the maximum number of connections per job."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def postgres(cls, host: str, port: int, name: str, **kwargs: object) -> JdbcConfig:
        """Build a PostgreSQL config. The JDBC driver jar must be on Spark's classpath."""
        url = f"jdbc:postgresql://{host}:{port}/{name}"
        return cls(url, jdbc_class="org.postgresql.Driver", **kwargs)

    def properties(self) -> dict[str, str]:
        """Return the connection properties for Spark's JDBC reader and writer."""
        settings = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {name: value for name, value in settings.items() if value}

    def connect(self, spark: SparkSession) -> closing:
        """Open a raw JDBC connection for metadata and DDL operations that Spark does not expose."""
        jvm = spark.sparkContext._jvm
        if self.jdbc_class:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.jdbc_class)
        return closing(
            jvm.java.sql.DriverManager.getConnection(self.url, self.user, self.password)
        )


@dataclass(frozen=True)
class JdbcSource:
    """A :class:`~shopquay.sources.keyed.Source` over a database table, ``name`` or ``schema.name``.

    Key bound queries and range filters are pushed down. Reads are partitioned into ranges with
    similar row counts, since equal-width ranges leave most connections idle on keys with wide gaps.

    A full read partitions on ``split_key`` if it is an integer or timestamp column, falling back to
    the first timestamp column, then the first integer column. ``predicates`` overrides this with
    trusted SQL conditions, one per partition. Every row must match exactly one of them.
    """

    spark: SparkSession
    database: JdbcConfig
    table: str
    split_key: str = "id"
    min_rows_per_connection: int = 5_000
    predicates: Sequence[str] = ()

    def __post_init__(self) -> None:
        for part in self.table.split(".", maxsplit=1):
            require_identifier(part)

    @property
    def schema(self) -> StructType:
        return self._scan(self.table).schema

    def read(self) -> DataFrame:
        if self.predicates:
            return self._scan(self.table, list(self.predicates))
        columns = [column for column in self.schema if is_identifier(column.name)]
        time_cols = [c.name for c in columns if isinstance(c.dataType, _TIME_TYPES)]
        candidates = time_cols + [
            c.name for c in columns if isinstance(c.dataType, IntegralType)
        ]
        if not candidates:
            return self._scan(self.table)
        partition_col = (
            self.split_key if self.split_key in candidates else candidates[0]
        )
        if partition_col in time_cols:
            return self._scan(self.table, self._time_pieces(self.quoted(partition_col)))
        return self.read_range(partition_col)

    def read_range(
        self, key: str, after: int | None = None, upto: int | None = None
    ) -> DataFrame:
        require_integer_key(self.schema, key)
        splits = self._balanced_cuts(key, self._span(key, after, upto))
        predicates = [
            self._condition(key, *bounds) for bounds in pairwise([after, *splits, upto])
        ]
        return filter_key_range(self._scan(self.table, predicates), key, after, upto)

    def key_span(self, key: str, after: int | None = None) -> KeyStats:
        require_integer_key(self.schema, key)
        return self._span(key, after, None)

    def quoted(self, column: str) -> str:
        """Quote ``column`` with the database's identifier quote string."""
        return f"{self._quote}{require_identifier(column)}{self._quote}"

    @cached_property
    def _quote(self) -> str:
        with self.database.connect(self.spark) as connection:
            return connection.getMetaData().getIdentifierQuoteString().strip()

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {**self.database.properties(), "fetchsize": str(_FETCH_SIZE)}
        return self.spark.read.jdbc(
            self.database.url, relation, predicates=predicates, properties=properties
        )

    def _spans(self, query: str) -> list[KeyStats]:
        rows = self._scan(f"({query}) spans").collect()
        return [
            KeyStats(*(None if value is None else int(value) for value in row))
            for row in rows
        ]

    def _condition(self, key: str, after: int | None, upto: int | None) -> str:
        column = self.quoted(key)
        if after is None:
            return (
                "1 = 1"
                if upto is None
                else f"({column} <= {upto:d} OR {column} IS NULL)"
            )
        return f"{column} > {after:d}" + (
            "" if upto is None else f" AND {column} <= {upto:d}"
        )

    def _span(self, key: str, after: int | None, upto: int | None) -> KeyStats:
        column = self.quoted(key)
        [stats] = self._spans(
            f"SELECT COUNT(*) AS n, MIN({column}) AS lo, MAX({column}) AS hi "
            f"FROM {self.table} WHERE {self._condition(key, after, upto)}"
        )
        return stats

    def _balanced_cuts(self, key: str, stats: KeyStats) -> list[int]:
        """Return the inclusive upper bound of every partition except the last."""
        num_partitions = min(
            self.database.connections, stats.rows // self.min_rows_per_connection
        )
        if num_partitions < 2 or stats.first is None:
            return []
        rows_per_partition = stats.rows / num_partitions
        cumulative_rows = 0
        splits = []
        for bucket in self._histogram(key, stats, max_rows=rows_per_partition / 4):
            cumulative_rows += bucket.rows
            if cumulative_rows >= rows_per_partition * (len(splits) + 1):
                splits.append(bucket.last)
        return splits[: num_partitions - 1]

    def _histogram(
        self, key: str, stats: KeyStats, max_rows: float
    ) -> Iterator[KeyStats]:
        """Compute a key histogram in the database, subdividing buckets above ``max_rows``."""
        if stats.rows <= max_rows or stats.first == stats.last:
            yield stats
            return
        column = self.quoted(key)
        width = (stats.last - stats.first) // _HISTOGRAM_BINS + 1
        buckets = self._spans(
            "SELECT COUNT(*) AS n, MIN(k) AS lo, MAX(k) AS hi FROM ("
            f"SELECT {column} AS k, FLOOR({column} / {width} - ({stats.first // width})) AS bar "
            f"FROM {self.table} WHERE {column} BETWEEN {stats.first} AND {stats.last}"
            ") barred GROUP BY bar"
        )
        for bucket in sorted(buckets, key=lambda bucket: bucket.first):
            yield from self._histogram(key, bucket, max_rows)

    def _time_pieces(self, column: str) -> list[str] | None:
        """Build roughly balanced partition predicates on a timestamp ``column``, covering nulls."""
        stats_sql = (
            f"SELECT COUNT({column}) AS n, MIN({column}) AS lo, MAX({column}) AS hi"
        )
        row_count, min_ts, max_ts = self._scan(
            f"({stats_sql} FROM {self.table}) extent"
        ).first()
        num_partitions = min(
            self.database.connections, row_count // self.min_rows_per_connection
        )
        if num_partitions < 2:
            return None
        # A timestamp's rank is the number of rows before it. The one-day margin covers any time
        # zone in which the database may interpret the literals.
        ranks = {min_ts - timedelta(days=1): 0, max_ts + timedelta(days=1): row_count}

        def find_bucket(target: float) -> tuple[datetime, datetime]:
            return next(
                bounds
                for bounds in pairwise(sorted(ranks))
                if ranks[bounds[1]] >= target
            )

        targets = [row_count * i / num_partitions for i in range(1, num_partitions)]
        for _ in range(_TIME_ZOOMS):
            tolerance = targets[0] / 8
            wide = {
                (a, b)
                for a, b in map(find_bucket, targets)
                if ranks[b] - ranks[a] > tolerance
            }
            probes = [
                a + (b - a) * n / _TIME_STEPS
                for a, b in wide
                for n in range(1, _TIME_STEPS)
            ]
            if not probes:
                break
            count_exprs = ", ".join(
                f"COUNT(CASE WHEN {column} < '{probe}' THEN 1 END) AS n{index}"
                for index, probe in enumerate(probes)
            )
            probe_ranks = self._scan(
                f"(SELECT {count_exprs} FROM {self.table}) counts"
            ).first()
            ranks |= zip(probes, probe_ranks, strict=True)
        splits = sorted({find_bucket(target)[1] for target in targets})
        return [
            f"({column} < '{splits[0]}' OR {column} IS NULL)",
            *(
                f"{column} >= '{start}' AND {column} < '{end}'"
                for start, end in pairwise(splits)
            ),
            f"{column} >= '{splits[-1]}'",
        ]


def get_jdbc_config(spark: SparkSession) -> JdbcConfig:
    """Build a config from the ``url``, ``user`` and ``password`` keys under ``JDBC_CONF_PREFIX``.

    Without a URL, a local session gets a new embedded Derby database visible only to its process.
    """
    url, user, password = (
        spark.conf.get(f"{JDBC_CONF_PREFIX}.{name}", None)
        for name in ("url", "user", "password")
    )
    if url:
        return JdbcConfig(url, user, password)
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Executors in other processes cannot see an embedded database: "
            f"set {JDBC_CONF_PREFIX}.url"
        )
    database_dir = urlparse(new_scratch_path(spark, "database")).path
    spark.sparkContext.setSystemProperty("derby.stream.error.file", os.devnull)
    return JdbcConfig(f"jdbc:derby:{database_dir};create=true")


def read_jdbc(spark: SparkSession, config: JdbcConfig, table: str) -> DataFrame:
    """Read an entire database table."""
    return JdbcSource(spark, config, table).read()


def read_jdbc_incremental(
    spark: SparkSession,
    config: JdbcConfig,
    table: str,
    key: str,
    after: int | None,
    upto: int | None = None,
) -> DataFrame:
    """Read the rows with ``after < key <= upto``, pushing the filter down to the database."""
    return JdbcSource(spark, config, table).read_range(key, after, upto)
