"""K-means clustering of customers by age and income."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.customers.ages import AGE_EDGES
from shopquay.functions.buckets import bucket_index
from shopquay.sources.files import read_parquet, write_parquet
from shopquay.sources.literals import from_rows
from shopquay.workspace import ScratchDir

AGE_RANGE = (20, 75)
INCOME_RANGE = (40_000, 400_000)
NUM_CLUSTERS = len(AGE_EDGES) + 1

_RANDOM_STARTS = 3
_CONVERGENCE_TOLERANCE = 0.005
_CENTROID_SCHEMA = "cluster_no int, centre_x double, centre_y double"

Point = tuple[float, float]


class _ClusterStats(NamedTuple):
    """Customer count and mean scaled features of one cluster."""

    size: int
    mean: Point


def fit_centroids(customers: DataFrame, seed: int = 0) -> list[Point]:
    """Fit four centroids with Lloyd's algorithm, or fewer if there are fewer distinct points.

    Several initialisations share each pass until the one with the lowest inertia converges. One
    starts from the means of the fixed age buckets, so the result is never worse than that baseline.
    Customers are first aggregated into a bounded number of distinct points. All sums are over
    integers, so the centroids depend only on the seed and the data, not on the partitioning.
    """
    with ScratchDir(customers.sparkSession, "clusters") as scratch:
        point_counts = (
            _clip_features(customers)
            .groupBy("age", "income")
            .agg(F.count("*").alias("n"))
        )
        points = scratch.save(point_counts.withColumns(_scaled_features()))
        candidates = _initialize_centroids(points, seed)
        while candidates:
            clusterings = _compute_cluster_stats(
                points, [_nearest_centroid_index(centres) for centres in candidates]
            )
            inertias = list(map(_relative_inertia, candidates, clusterings))
            best = inertias.index(min(inertias))
            updated = [
                _fill_missing_centroids(points, _cluster_means(stats))
                for stats in clusterings
            ]
            is_complete = (
                len(clusterings[best]) == len(candidates[best]) == len(updated[best])
            )
            max_shift = max(map(math.dist, candidates[best], updated[best]))
            if is_complete and max_shift <= _CONVERGENCE_TOLERANCE:
                return candidates[best]
            candidates = updated
    return []


def assign_clusters(customers: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Return each customer's ``id``, scaled ``x`` and ``y``, nearest ``cluster_no`` and centroid."""
    centroid_array = F.lit([list(centroid) for centroid in centres]).cast(
        "array<array<double>>"
    )
    centroid = F.element_at(centroid_array, F.col("cluster_no"))
    scaled = _clip_features(customers).withColumns(_scaled_features())
    return scaled.withColumn("cluster_no", _nearest_centroid_index(centres) + 1).select(
        "id",
        "x",
        "y",
        "cluster_no",
        centroid[0].alias("centre_x"),
        centroid[1].alias("centre_y"),
    )


def save_centroids(spark: SparkSession, centres: Sequence[Point], path: str) -> None:
    """Write the centroids to Parquet so that new customers can be assigned later."""
    rows = [
        (cluster_no, *centroid) for cluster_no, centroid in enumerate(centres, start=1)
    ]
    write_parquet(from_rows(spark, rows, _CENTROID_SCHEMA).coalesce(1), path)


def load_centroids(spark: SparkSession, path: str) -> list[Point]:
    """Load the centroids written by :func:`save_centroids`."""
    return [
        (x, y)
        for _cluster_no, x, y in sorted(
            read_parquet(spark, path, _CENTROID_SCHEMA).collect()
        )
    ]


def _clip_features(customers: DataFrame) -> DataFrame:
    def clip(name: str, low: int, high: int) -> Column:
        return F.least(F.greatest(name, F.lit(low)), F.lit(high)).alias(name)

    return customers.select(
        "id", clip("age", *AGE_RANGE), clip("income", *INCOME_RANGE)
    )


def _min_max_scale(value: Column | float, bounds: tuple[int, int]) -> Column | float:
    low, high = bounds
    return (value - low) / (high - low)


def _scaled_features() -> dict[str, Column]:
    return {
        "x": _min_max_scale(F.col("age"), AGE_RANGE),
        "y": _min_max_scale(F.col("income"), INCOME_RANGE),
    }


def _distances(centres: Sequence[Point]) -> str:
    """Build SQL for the array of squared distances from a row's point to each centroid.

    It is rebuilt on every pass, and parsing one string is far cheaper than dozens of Column calls.
    """
    squared_distances = ", ".join(
        f"pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2)" for x, y in centres
    )
    return f"CAST(array({squared_distances}) AS ARRAY<DOUBLE>)"


def _nearest_centroid_index(centres: Sequence[Point]) -> Column:
    """Return the zero-based index of the centroid nearest to a row's point."""
    distances = _distances(centres)
    return F.expr(
        f"CAST(array_position({distances}, array_min({distances})) - 1 AS INT)"
    )


def _initialize_centroids(points: DataFrame, seed: int) -> list[list[Point]]:
    shuffled = points.orderBy(F.xxhash64(F.lit(seed), "age", "income"), "age", "income")
    sample = [
        tuple(row)
        for row in shuffled.select("x", "y").take(_RANDOM_STARTS * NUM_CLUSTERS)
    ]
    if not sample:
        return []
    [age_bucket_stats] = _compute_cluster_stats(
        points, [bucket_index(F.col("age"), AGE_EDGES)]
    )
    random_starts = [
        sample[offset : offset + NUM_CLUSTERS]
        for offset in range(0, len(sample), NUM_CLUSTERS)
    ]
    return [_cluster_means(age_bucket_stats), *random_starts]


def _compute_cluster_stats(
    points: DataFrame, assignments: Sequence[Column]
) -> list[dict[int, _ClusterStats]]:
    """Compute statistics for the non-empty clusters of every assignment in a single pass."""
    totals = (
        points.select(F.posexplode(F.array(*assignments)).alias("way", "cluster"), "*")
        .groupBy("way", "cluster")
        .agg(F.expr("sum(n)"), F.expr("sum(n * age)"), F.expr("sum(n * income)"))
    )
    stats: list[dict[int, _ClusterStats]] = [{} for _ in assignments]
    for assignment_index, cluster, size, age_sum, income_sum in totals.collect():
        mean = (
            _min_max_scale(age_sum / size, AGE_RANGE),
            _min_max_scale(income_sum / size, INCOME_RANGE),
        )
        stats[assignment_index][cluster] = _ClusterStats(size, mean)
    return stats


def _cluster_means(members: dict[int, _ClusterStats]) -> list[Point]:
    return [members[cluster].mean for cluster in sorted(members)]


def _fill_missing_centroids(points: DataFrame, centres: list[Point]) -> list[Point]:
    """Fill in missing centroids with the points farthest from their nearest centroid."""
    while len(centres) < NUM_CLUSTERS:
        farthest_point_sql = f"max(struct(array_min({_distances(centres)}), x, y))"
        distance, x, y = points.selectExpr(farthest_point_sql).first()[0]
        if distance == 0:
            break
        centres = [*centres, (x, y)]
    return centres


def _relative_inertia(
    centres: Sequence[Point], members: dict[int, _ClusterStats]
) -> float:
    """Return the sum of squared distances to ``centres``, minus a constant independent of them."""
    return math.fsum(
        size * (math.dist(mean, centres[cluster]) ** 2 - math.hypot(*mean) ** 2)
        for cluster, (size, mean) in members.items()
    )
