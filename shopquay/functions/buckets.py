"""Bucketing of numeric values and ordinal encoding of labels."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(
    value: Column, edges: Sequence[float], labels: Sequence[str | int]
) -> Column:
    """Return the label of the bucket containing ``value``; lower edges are inclusive.

    The first and last buckets are unbounded, and a null value gets a null label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Edges must rise: {list(edges)}")

    def binary_search(left: int, right: int) -> Column:
        if left == right:
            return F.lit(labels[left])
        mid = (left + right) // 2
        is_below = value < edges[mid]
        return F.when(is_below, binary_search(left, mid)).otherwise(
            binary_search(mid + 1, right)
        )

    return F.when(value.isNotNull(), binary_search(0, len(edges)))


def bucket_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bucket index of ``value``; see :func:`bucketize`."""
    return bucketize(value, edges, range(len(edges) + 1))


def label_ordinal(label: Column, labels: Sequence[str]) -> Column:
    """Return the one-based index of ``label`` in ``labels``. Null and unknown labels sort last."""
    position = F.array_position(F.lit(list(labels)), label).cast("int")
    return F.coalesce(F.nullifzero(position), F.lit(len(labels) + 1))
