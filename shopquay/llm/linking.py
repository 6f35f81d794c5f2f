"""Exact similarity linking within groups, without materialising all matching pairs.

Members are partitioned into tiles of bounded size. A task compares all sets in a tile at once and
emits only a spanning forest. Groups too large for one tile are processed in two passes:

1. Hash-partition the group into blocks and replicate a few probe members to every block. Members
   connected to the best-connected probe are marked ``settled``. In a group of near-duplicates,
   this covers almost all members.
2. Compare each block of unsettled members with every other block, so that no link is missed.

The cost is therefore linear for near-duplicate groups of any size. It is quadratic only in the
number of unsettled members, and that work is parallelised across tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.llm.arrays import lengths_to_offsets, lengths_to_run_ids, run_starts
from shopquay.llm.tasks import Batches, map_batches
from shopquay.llm.texts import iter_slabs
from shopquay.operators.joins import salted_join
from shopquay.session import get_parallelism
from shopquay.workspace import ScratchDir

# A group's probes total about 1 / _PROBE_FRACTION of a block's capacity.
_PROBE_FRACTION = 16
_MAX_MATRIX_CELLS = 1 << 22
_OUTPUT_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Similarity:
    """Settings for linking members whose payload sets have Jaccard similarity >= ``least``.

    ``sets`` converts payloads to a flattened array of set elements and an array of set sizes.
    A block holds about ``block_rows`` members or ``block_bytes`` of payload, whichever is less.
    """

    sets: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    least: float
    block_rows: int = 1_024
    block_bytes: int = 1 << 21


def build_similarity_edges(
    members_df: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all within-group links.

    ``members_df`` must be materialised, with columns ``group``, ``node``, ``payload`` and ``size``
    (the payload size).
    """
    load = F.greatest(
        F.col("size") / similarity.block_bytes, F.lit(1 / similarity.block_rows)
    )
    members_df = members_df.withColumns(
        {"load": load, "probe": F.lit(False), "settled": F.lit(False)}
    )
    groups_df = members_df.groupBy("group").agg(
        F.count("*").alias("rows"),
        F.ceil(F.sum("load")).alias("blocks"),
        F.min("node").alias("least"),
    )
    large_groups = scratch.save_counted(groups_df.where(F.col("blocks") > 1))
    if not large_groups.size:
        return _forests_to_edges(
            _build_spanning_forests(members_df.withColumn("tile", F.lit(0)), similarity)
        )

    num_blocks = F.coalesce("blocks", F.lit(1))
    is_sampled = _assign_block("probe", num_blocks * _PROBE_FRACTION) == 0
    is_probe = F.col("least").isNotNull() & (
        is_sampled | (F.col("node") == F.col("least"))
    )
    assigned_block = F.array(_assign_block("own", num_blocks))
    tiles = F.when(is_probe, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        assigned_block
    )
    tiles_df = salted_join(members_df, large_groups.rows, "group", "left", size="rows")
    tiles_df = tiles_df.withColumns({"probe": is_probe, "tile": F.explode(tiles)})
    forests_df = scratch.save(_build_spanning_forests(tiles_df, similarity))
    remaining_tiles_df = _tile_large_groups(
        members_df, forests_df, large_groups.rows, scratch
    )
    return _forests_to_edges(
        forests_df.unionByName(_build_spanning_forests(remaining_tiles_df, similarity))
    )


def _tile_large_groups(
    members_df: DataFrame,
    forests_df: DataFrame,
    large_groups_df: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Replicate each member of a large group once per block pair it must be compared in."""
    probed_df = forests_df.where(F.col("probe").isNotNull())
    probe_counts_df = probed_df.groupBy("group", "probe").count()
    top_probes_df = probe_counts_df.groupBy("group").agg(
        F.max(F.struct("count", "probe"))["probe"].alias("widest")
    )
    groups_df = scratch.save(
        large_groups_df.join(top_probes_df, "group").select("group", "rows", "widest")
    )
    probe_links_df = probed_df.groupBy(
        "group", "node", F.col("probe").alias("widest")
    ).count()
    flagged_df = scratch.save(
        salted_join(members_df, groups_df, "group", size="rows")
        .join(probe_links_df, ["group", "node", "widest"], "left")
        .withColumn("settled", F.col("count").isNotNull())
        .select(*members_df.columns)
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)))

    is_settled = F.col("settled")
    unsettled_blocks = F.col("opened")
    settled_blocks = F.col("closed")
    block_counts_df = flagged_df.groupBy("group").agg(
        F.count("*").alias("rows"),
        count_blocks(~is_settled).alias("opened"),
        count_blocks(is_settled).alias("closed"),
    )
    block = F.when(
        is_settled, unsettled_blocks + _assign_block("own", settled_blocks)
    ).otherwise(_assign_block("own", unsettled_blocks))
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_settled, unsettled_blocks).otherwise(
            unsettled_blocks + settled_blocks
        )
        - 1,
    )
    tile = F.least("block", "partner") * (
        unsettled_blocks + settled_blocks
    ) + F.greatest("block", "partner")
    return (
        salted_join(
            flagged_df,
            scratch.save(block_counts_df.where(unsettled_blocks > 0)),
            "group",
            size="rows",
        )
        .withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.array_remove(partner_blocks, F.col("block")))
        )
        .withColumn("tile", tile)
    )


def _assign_block(salt: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), F.greatest(num_blocks, F.lit(1)))


def _forests_to_edges(forests_df: DataFrame) -> DataFrame:
    non_roots_df = forests_df.where(F.col("node") != F.col("root"))
    return non_roots_df.select(
        F.col("root").alias("a"), F.col("node").alias("b")
    ).distinct()


def _build_spanning_forests(tiles_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``root`` and first ``probe``, if any, of each member's component within its tile.

    Settled members sort first so that they become the roots, and are not emitted again.
    """
    schema = pa.schema(dict.fromkeys(("group", "node", "root", "probe"), pa.int64()))
    member_cols = ("group", "tile", "node", "probe", "settled")

    def iter_members(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in member_cols)
            yield from zip(
                *columns, _iter_sets(batch["payload"], similarity), strict=True
            )

    def iter_forest_rows(batches: Batches) -> Iterator[tuple]:
        for (group, _tile), rows in groupby(iter_members(batches), itemgetter(0, 1)):
            _groups, _tiles, nodes, probe_flags, settled_flags, sets = zip(
                *rows, strict=True
            )
            roots = [
                nodes[root_idx]
                for root_idx in _find_component_roots(_linked(sets, similarity.least))
            ]
            probe_by_root = {
                roots[i]: nodes[i]
                for i in reversed(range(len(nodes)))
                if probe_flags[i]
            }
            for node, root, is_settled in zip(nodes, roots, settled_flags, strict=True):
                if not is_settled and (node != root or root in probe_by_root):
                    yield group, node, root, probe_by_root.get(root)

    def iter_forest_batches(batches: Batches) -> Batches:
        forest_rows = iter_forest_rows(batches)
        while rows := list(islice(forest_rows, _OUTPUT_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    sorted_df = (
        tiles_df.select(*member_cols, "payload")
        .repartition(get_parallelism(tiles_df.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile", F.desc("settled"), "node")
    )
    return map_batches(
        sorted_df,
        iter_forest_batches,
        "group bigint, node bigint, root bigint, probe bigint",
    )


def _iter_sets(payloads: pa.Array, similarity: Similarity) -> Iterator[np.ndarray]:
    for slab in iter_slabs(payloads):
        elements, sizes = similarity.sets(slab.strings)
        yield from (
            elements[start:end]
            for start, end in pairwise(lengths_to_offsets(sizes).tolist())
        )


def _linked(sets: tuple[np.ndarray, ...], min_jaccard: float) -> np.ndarray:
    """Return the adjacency matrix of sets with Jaccard similarity of at least ``min_jaccard``.

    Intersection sizes come from a matrix product over the elements that occur in multiple sets.
    """
    sizes = np.array([len(element_set) for element_set in sets])
    elements = np.concatenate(sets)
    order = elements.argsort()
    is_first = run_starts(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = lengths_to_run_ids(sizes)[order[is_shared]]
    columns = is_first[is_shared].cumsum() - 1
    intersection_sizes = np.zeros((len(sets), len(sets)))
    column_count = np.count_nonzero(is_first[is_shared])
    chunk_width = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, column_count, chunk_width):
        low, high = columns.searchsorted([start, start + chunk_width])
        incidence = np.zeros(
            (len(sets), min(chunk_width, column_count - start)), np.float32
        )
        incidence[set_indices[low:high], columns[low:high] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return (
        intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
        >= min_jaccard
    )


def _find_component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the lowest row index in each row's connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(1)
    for start in np.flatnonzero(unvisited).tolist():
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(0) & unvisited)
    return roots.tolist()
