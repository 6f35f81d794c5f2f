"""Range-partitioned Parquet tables with atomic, copy-on-write upserts.

Each range of ids or days is stored in its own directory. An upsert merges a batch with only the
affected partitions and rewrites them. It then commits atomically by replacing the manifest, which
maps each range to its current directory. A table supports a single writer.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.sources.files import write_parquet
from shopquay.sources.storage import OwnedPath, StoragePath
from shopquay.workspace import cached

ID_RANGE_BITS = 22
# Retain superseded directories for this many commits so that in-flight reads can finish.
GRACE_COMMITS = 12
_MANIFEST_FILE = "current.json"
_PARTITION_COLUMN = "stored_range"

Span = tuple[int, int]


def id_range_bucket(key: str) -> Column:
    """Return the range bucket number for a sequential ``key``."""
    return F.shiftright(F.col(key).cast("long"), ID_RANGE_BITS)


class MergedTable:
    """A table that merges rows on write, so that reading it is a plain scan.

    ``merge`` combines matching rows and returns the same columns. Its result must not depend on
    row order or batching. Matching rows must share the same integer bucket, given by ``place``. If
    a row can also merge with rows in later buckets, ``reach`` is the last such bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame],
        place: Column,
        reach: Column | None = None,
    ) -> None:
        self.spark = spark
        self._merge = merge
        bounds = (place, place if reach is None else reach)
        self._range = F.concat_ws("_", *map(F.zeroifnull, bounds)).alias(
            _PARTITION_COLUMN
        )
        self._root = StoragePath(spark, path)
        self._own: dict[str, OwnedPath] = {}
        self._replaced: list[list[OwnedPath]] = []

    def __str__(self) -> str:
        return str(self._root)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return (self._root / _MANIFEST_FILE).exists()

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata stored in the manifest."""
        return _read_manifest(self._root)["notes"]

    def read(
        self, schema: StructType | None = None, spans: Iterable[Span] | None = None
    ) -> DataFrame:
        """Read all partitions, or only those overlapping the inclusive bucket ranges in ``spans``.

        With a ``schema``, a table without commits returns an empty DataFrame.
        """
        manifest = _read_manifest(self._root)
        if not schema and not manifest["schema"]:
            raise LookupError(f"Nothing was committed to {self}")
        dirs = manifest["folders"]
        partitions = dirs if spans is None else _filter_overlapping(dirs, spans)
        paths = [f"{self}/{dirs[name]}" for name in partitions]
        read_schema = schema or StructType.fromJson(manifest["schema"])
        return self.spark.read.schema(read_schema).parquet(*paths)

    def spans_of(self, df: DataFrame) -> list[Span]:
        """Return the bucket ranges in which existing rows could merge with ``df``."""
        return [_span(name) for (name,) in df.select(self._range).distinct().collect()]

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``df``, which must already be merged."""
        self._commit(df, {}, notes)

    def upsert(self, df: DataFrame, **notes: Any) -> None:
        """Merge ``df`` into the table in one commit."""
        dirs = _read_manifest(self._root)["folders"]
        if not dirs:
            self._commit(self._merge(df), {}, notes)
            return
        with cached(self._merge(df)) as batch_df:
            spans = self.spans_of(batch_df)
            for name in _filter_overlapping(dirs, spans):
                del dirs[name]
            self._commit(
                self._merge(self.read(spans=spans).unionByName(batch_df)), dirs, notes
            )

    def _commit(
        self, df: DataFrame, kept: Mapping[str, str], notes: Mapping[str, Any]
    ) -> None:
        run_dir = self._root.new_child("rows")
        partitioned_df = df.select("*", self._range).hint(
            "rebalance", _PARTITION_COLUMN
        )
        write_parquet(partitioned_df, str(run_dir), "error", [_PARTITION_COLUMN])
        new_dirs = {
            name.partition("=")[2]: f"{run_dir.name}/{name}" for name in run_dir.names()
        }
        dirs = {**kept, **new_dirs}
        notes = self.notes() | notes
        manifest = {"schema": df.schema.jsonValue(), "folders": dirs, "notes": notes}
        (self._root / _MANIFEST_FILE).write_text(json.dumps(manifest))
        self._own[run_dir.name] = run_dir
        self._own |= {
            subdir: run_dir / subdir.partition("/")[2] for subdir in new_dirs.values()
        }
        self._tidy(
            {*dirs.values(), *(subdir.partition("/")[0] for subdir in dirs.values())}
        )

    def _tidy(self, referenced_dirs: set[str]) -> None:
        self._replaced.append(
            [self._own.pop(name) for name in self._own.keys() - referenced_dirs]
        )
        if len(self._replaced) > GRACE_COMMITS:
            for expired_dir in self._replaced.pop(0):
                expired_dir.remove()


def list_unreferenced_dirs(spark: SparkSession, path: str) -> list[str]:
    """List partition directories not in the manifest. A writer only deletes those it created."""
    root = StoragePath(spark, path)
    dirs = {
        f"{run}/{name}" for run in root.listing()[1] for name in (root / run).names()
    }
    return [
        f"{root}/{subdir}"
        for subdir in sorted(dirs - {*_read_manifest(root)["folders"].values()})
    ]


def _read_manifest(root: StoragePath) -> dict[str, Any]:
    text = (root / _MANIFEST_FILE).read_text()
    return json.loads(text) if text else {"schema": None, "folders": {}, "notes": {}}


def _span(name: str) -> Span:
    start, end = name.split("_")
    return int(start), int(end)


def _filter_overlapping(names: Iterable[str], spans: Iterable[Span]) -> list[str]:
    sorted_spans = sorted(spans)
    starts = [start for start, _end in sorted_spans]
    max_ends = list(accumulate((end for _start, end in sorted_spans), max))

    def overlaps(start: int, end: int) -> bool:
        num_candidates = bisect_right(starts, end)
        return num_candidates > 0 and max_ends[num_candidates - 1] >= start

    return [name for name in names if overlaps(*_span(name))]
