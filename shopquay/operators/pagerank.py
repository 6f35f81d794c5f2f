"""Weighted PageRank."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.functions.structs import explode_records
from shopquay.session import get_parallelism
from shopquay.sources.literals import from_rows
from shopquay.workspace import CountedDataFrame, ScratchDir, cached, materialize

DEFAULT_ITERATIONS = 20
DEFAULT_DAMPING = 0.85

_POOL_NODE_ID = -1
_BUNDLE_JOIN_KEYS = ("sender", "bundle")
_CHECKPOINT_INTERVAL = 7


def page_rank(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DEFAULT_DAMPING,
) -> DataFrame:
    """Compute a ``score`` per ``node`` of the edges ``(source, target, weight)``; scores sum to 1.

    Scores start uniform. Each node propagates a ``damping`` fraction of its score in proportion to
    its outgoing edge weights. The rest, or all of it for a dangling node, is distributed uniformly.

    That teleport share is the score of a virtual pool node, so an iteration is one join and one
    aggregation, with no global sum to wait for. Links are partitioned once, with a hub's links split
    into several bundles; only scores are shuffled. Lineage is truncated every few iterations.
    """
    spark = edges.sparkSession
    num_partitions = get_parallelism(edges.sparkSession)
    with ScratchDir(spark, "pagerank") as scratch:
        edges, edge_count = scratch.save_counted(edges)
        bundle_size = edge_count // (4 * num_partitions) + 1
        nodes = scratch.save_counted(_index_nodes(edges, bundle_size))
        if nodes.size == 0:
            return from_rows(
                spark, [], nodes.rows.select("node").schema.add("score", "double")
            )
        pool_bundles = math.ceil(nodes.size / bundle_size)
        links = _links(edges, nodes, pool_bundles, damping)

        # The first step only distributes the initial scores from the pool node.
        initial_scores = [(_POOL_NODE_ID, pool_bundles, 1 / nodes.size)]
        scores = from_rows(
            spark, initial_scores, "number bigint, bundles bigint, score double"
        )
        with cached(
            links.repartition(num_partitions, *_BUNDLE_JOIN_KEYS).sortWithinPartitions(
                *_BUNDLE_JOIN_KEYS
            )
        ) as links:
            for step in range(iterations + 1):
                if step and step % _CHECKPOINT_INTERVAL == 0:
                    scores = scratch.save(scores)
                scores = _propagate_scores(scores, links)
            return materialize(
                nodes.rows.join(scores, "number").select("node", "score"), "scores"
            )


def _index_nodes(edges: DataFrame, bundle_size: int) -> DataFrame:
    """Return each node's id (``number``), outgoing weight (``outflow``) and count of edge ``bundles``."""
    endpoints = explode_records(
        [
            {"node": F.col("source"), "weight": F.col("weight")},
            {"node": F.col("target"), "weight": None},
        ]
    )
    bundle_count = F.greatest(F.ceil(F.count("weight") / bundle_size), F.lit(1))
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"), bundle_count.alias("bundles"))
        .withColumn("number", F.monotonically_increasing_id())
    )


def _links(
    edges: DataFrame, nodes: CountedDataFrame, pool_bundles: int, damping: float
) -> DataFrame:
    """Build transition weights (``factor``) from ``sender`` to node ``number``, including the pool."""
    senders = nodes.lookup().toDF(
        "source", "sender_outflow", "sender_bundles", "sender"
    )
    edge_links = edges.join(senders, "source").select(
        "sender",
        "sender_bundles",
        F.col("target").alias("node"),
        (damping * F.col("weight") / F.col("sender_outflow")).alias("factor"),
    )
    pool_links = nodes.rows.withColumns(
        {
            "sender": F.lit(_POOL_NODE_ID),
            "sender_bundles": F.lit(pool_bundles),
            "factor": F.lit(1.0),
        }
    )
    # Credit the pool immediately with the part of a node's incoming score that it will not propagate.
    teleport_share = (
        F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping) / nodes.size
    )
    receivers = explode_records(
        [
            {
                "number": F.col("number"),
                "bundles": F.col("bundles"),
                "factor": F.col("factor"),
            },
            {
                "number": _POOL_NODE_ID,
                "bundles": pool_bundles,
                "factor": F.col("factor") * teleport_share,
            },
        ]
    )
    return (
        edge_links.join(nodes.lookup(), "node")
        .unionByName(pool_links)
        .select(
            "sender",
            F.pmod(F.xxhash64("node"), "sender_bundles").alias("bundle"),
            receivers,
        )
        .groupBy(*_BUNDLE_JOIN_KEYS, "number", "bundles")
        .agg(F.sum("factor").alias("factor"))
    )


def _propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
    senders = scores.selectExpr(
        "number AS sender", "explode(sequence(0, bundles - 1)) AS bundle", "score"
    )
    return (
        links.join(senders.hint("merge"), list(_BUNDLE_JOIN_KEYS))
        .groupBy("number", "bundles")
        .agg(F.expr("sum(score * factor) AS score"))
    )
