"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files. Resharding never modifies or deletes a file: the new layout
reuses unaffected files and references newly written files in place of the rest.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopquay.llm.flow import Transfer, plan_transfers
from shopquay.operators.joins import broadcast_if_small
from shopquay.sources.files import get_partition_columns, read_parquet
from shopquay.sources.storage import StoragePath
from shopquay.workspace import ScratchDir

RECORD_OVERHEAD_BYTES = 16
BLOCK_ROWS = 256


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus ``RECORD_OVERHEAD_BYTES``."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


class ShardFile(NamedTuple):
    """A Parquet file's shard id, URI and row count."""

    shard: int
    uri: str
    rows: int


@dataclass(frozen=True)
class ShardLayout:
    """The files that make up each shard, in read order."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_dataset(cls, spark: SparkSession, path: str) -> ShardLayout:
        """Create one shard per non-empty file of an unpartitioned Parquet dataset, in name order."""
        df = read_parquet(spark, path)
        if partition_cols := get_partition_columns(df):
            raise ValueError(
                f"The files of {path} do not hold the columns {partition_cols} themselves"
            )
        row_counts = sorted(
            df.groupBy(df.metadataColumn("_metadata").file_path).count().collect()
        )
        files = (
            ShardFile(shard, uri, count)
            for shard, (uri, count) in enumerate(row_counts)
        )
        return cls(spark, df.schema, tuple(files))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShardLayout:
        """Load a layout from a manifest written by :meth:`save`."""
        manifest = json.loads(StoragePath(spark, path).read_text())
        files = tuple(ShardFile(*file) for file in manifest["files"])
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def save(self, path: str) -> None:
        """Atomically overwrite the manifest at ``path``."""
        manifest = {"schema": self.schema.jsonValue(), "files": self.files}
        StoragePath(self.spark, path).write_text(json.dumps(manifest))

    def read(self) -> DataFrame:
        """Read all rows with their ``shard`` and ``slot``, a contiguous zero-based index per shard.

        These two columns replace any stored columns with the same names.
        """
        shard_row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.rows
        joined_df = self.records().join(
            _build_file_lookup(self.spark, file_offsets, "shard", "first_slot"), "uri"
        )
        data_cols = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        return joined_df.select(
            *(F.col("record")[name].alias(name) for name in data_cols),
            F.col("shard").cast("int"),
            (F.col("first_slot") + F.col("row")).alias("slot"),
        )

    def records(self) -> DataFrame:
        """Read each ``record`` with its source file ``uri`` and ``row`` index within that file."""
        paths = [_uri_to_escaped_path(file.uri) for file in self.files]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            metadata.file_path.alias("uri"),
            metadata.row_index.alias("row"),
            F.struct("*").alias("record"),
        )


class ReshardResult(NamedTuple):
    """The new ``layout`` and the ``transfers`` planned to produce it."""

    layout: ShardLayout
    transfers: list[Transfer]


class _RowRange(NamedTuple):
    """A file's rows ``first`` to ``last`` (inclusive), assigned to the ``target`` shard."""

    uri: str
    target: int
    first: int
    last: int


def reshard(
    layout: ShardLayout,
    shares: Sequence[int],
    output_dir: str,
    zones: Mapping[int, str] | None = None,
) -> ReshardResult:
    """Redistribute the rows of ``layout`` into shards sized in proportion to ``shares``.

    Transfers are planned as a minimum-cost flow (see :func:`plan_transfers`). Each existing shard
    retains its leading bytes and transfers the rest in contiguous ranges, so few files are affected.
    Only those are reread and written to a new directory in ``output_dir``, and no text is shuffled.
    Rows are never split, so a shard's size can be off by up to half a row per range boundary.

    Rows are identified by file position, so nulls, duplicate rows and all columns are preserved.
    A very long text may leave a shard empty; an empty table leaves all shards empty.
    """
    if not sum(shares) or min(shares) < 0:
        raise ValueError("Shares must not be negative, and one must be positive")
    with ScratchDir(layout.spark, "row-sizes") as scratch:
        size = stored_size(F.col("record.text")).alias("size")
        sizes_df = scratch.save(layout.records().select("uri", "row", size))
        file_sizes = dict(sizes_df.groupBy("uri").agg(F.sum("size")).collect())
        shard_sizes, file_offsets = Counter(), []
        for file in layout.files:
            file_offsets.append((file.uri, file.shard, shard_sizes[file.shard]))
            shard_sizes[file.shard] += file_sizes[file.uri]
        transfers = plan_transfers(
            shard_sizes, _compute_shard_capacities(shard_sizes.total(), shares), zones
        )
        row_ranges = _to_row_ranges(
            sizes_df, _assign_byte_ranges(file_offsets, file_sizes, transfers)
        )
    shard_by_uri = {file.uri: file.shard for file in layout.files}
    affected_uris = {r.uri for r in row_ranges if r.target != shard_by_uri[r.uri]}
    unchanged_files = tuple(
        file for file in layout.files if file.uri not in affected_uris
    )
    affected_layout = replace(
        layout, files=tuple(file for file in layout.files if file.uri in affected_uris)
    )
    new_files = (
        _rewrite_files(affected_layout, row_ranges, output_dir) if affected_uris else ()
    )
    return ReshardResult(replace(layout, files=unchanged_files + new_files), transfers)


def _compute_shard_capacities(total_bytes: int, shares: Sequence[int]) -> list[int]:
    total_shares = sum(shares)
    boundaries = [
        total_bytes * cum_share // total_shares
        for cum_share in accumulate(shares, initial=0)
    ]
    return [end - start for start, end in pairwise(boundaries)]


def _assign_byte_ranges(
    file_offsets: list[tuple[str, int, int]],
    file_sizes: dict[str, int],
    transfers: list[Transfer],
) -> list[tuple[str, int, int, int]]:
    """Assign each file's byte ranges to target shards, as ``(uri, target, start, end)`` tuples."""
    ranges_by_shard = defaultdict(list)
    assigned_bytes = Counter()
    for source, target, size in sorted(transfers, key=lambda t: t.source != t.target):
        ranges_by_shard[source].append(
            (target, assigned_bytes[source], assigned_bytes[source] + size)
        )
        assigned_bytes[source] += size
    return [
        (uri, target, start - offset, end - offset)
        for uri, shard, offset in file_offsets
        for target, start, end in ranges_by_shard[shard]
        if start < offset + file_sizes[uri] and end > offset
    ]


def _to_row_ranges(
    sizes_df: DataFrame, byte_ranges: list[tuple[str, int, int, int]]
) -> list[_RowRange]:
    """Convert byte ranges to row ranges, assigning each row to the range containing its midpoint.

    The running sum is computed over blocks of rows first, so no task has to sort a whole file.
    """

    def compute_byte_offset(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("size")

    rows_df = sizes_df.withColumn("block", F.floor(F.col("row") / BLOCK_ROWS))
    blocks_df = rows_df.groupBy("uri", "block").agg(F.sum("size").alias("size"))
    blocks_df = blocks_df.select(
        "uri", "block", compute_byte_offset("block", "uri").alias("block_start")
    )
    midpoint = (
        F.col("block_start")
        + compute_byte_offset("row", "uri", "block")
        + F.floor(F.col("size") / 2)
    )
    ranges_df = (
        rows_df.join(blocks_df.hint("merge"), ["uri", "block"])
        .select("uri", "row", midpoint.alias("middle"))
        .join(
            _build_file_lookup(
                sizes_df.sparkSession, byte_ranges, "target", "start", "end"
            ),
            "uri",
        )
        .where((F.col("start") <= F.col("middle")) & (F.col("middle") < F.col("end")))
        .groupBy("uri", "target")
        .agg(F.min("row"), F.max("row"))
    )
    return [_RowRange(*row) for row in ranges_df.collect()]


def _rewrite_files(
    layout: ShardLayout, row_ranges: list[_RowRange], output_dir: str
) -> tuple[ShardFile, ...]:
    spark, partition_col = layout.spark, "shard"
    while partition_col in map(str.lower, layout.schema.names):
        partition_col += "_"
    shards_dir = str(StoragePath(spark, output_dir).new_child("shards"))
    assigned_df = layout.records().join(
        _build_file_lookup(spark, row_ranges, "target", "first", "last"), "uri"
    )
    assigned_df = assigned_df.where(F.col("row").between(F.col("first"), F.col("last")))
    assigned_df.select("record.*", F.col("target").alias(partition_col)).write.parquet(
        shards_dir, partitionBy=partition_col
    )
    written_df = read_parquet(spark, shards_dir, layout.schema)
    counts_df = written_df.groupBy(
        partition_col, written_df.metadataColumn("_metadata").file_path
    ).count()
    return tuple(sorted(ShardFile(*file) for file in counts_df.collect()))


def _build_file_lookup(
    spark: SparkSession, entries: Sequence[tuple], *int_cols: str
) -> DataFrame:
    """Build a lookup table with columns ``uri`` and ``int_cols``, broadcast if it is small."""
    schema = pa.schema({"uri": pa.string(), **dict.fromkeys(int_cols, pa.int64())})
    table = pa.table(
        [[entry[i] for entry in entries] for i in range(len(schema))], schema=schema
    )
    return broadcast_if_small(spark.createDataFrame(table), len(entries))


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a URI and escape wildcards, since Spark reports URIs but reads paths as globs."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in unquote(uri))
