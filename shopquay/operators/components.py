"""Connected components of an undirected graph, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.functions.structs import record
from shopquay.workspace import CountedDataFrame, ScratchDir, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration reseeds a hash and maps every node to the lowest-hashed of itself and its
    neighbours. Self-loops are dropped, so the graph shrinks by a constant factor per iteration and a
    path of ``n`` edges takes about ``log2(n)`` iterations. The first iteration ranks by node id
    instead, which immediately contracts a star centred on its smallest node.

    Each iteration is checkpointed, so losing an executor recomputes at most one. The node mapping is
    broadcast if it is small; otherwise Spark splits the partitions of a hub node (adaptive skew join).
    """
    with ScratchDir(edges.sparkSession, "contraction") as scratch:
        mappings: list[CountedDataFrame] = []
        remaining = scratch.save_counted(edges.select("a", "b"))
        while remaining.size or not mappings:
            mapping = scratch.save_counted(
                _find_min_neighbours(remaining.rows, seed=len(mappings))
            )
            remaining = scratch.save_counted(
                _contract_edges(remaining.rows, mapping.lookup())
            )
            mappings.append(mapping)
        return materialize(_compose_mappings(mappings), "components")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return record(
            rank=F.xxhash64(F.lit(seed), node_col) if seed else F.lit(0),
            node=F.col(node_col),
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _compose_mappings(mappings: list[CountedDataFrame]) -> DataFrame:
    """Compose the node mappings of all iterations, starting with the later, smaller ones."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = mapping.rows.join(
            composed.lookup().toDF("component", "final"), "component", "left"
        )
        relabelled = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
        composed = CountedDataFrame(relabelled, mapping.size)
    return composed.rows
