"""Per-group operators that avoid shuffling a large group into a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopquay.operators.skew import measure_skew
from shopquay.session import get_parallelism

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the greatest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Using an aggregation reduces hot keys on the map side. Any additional
    ``aggregates`` are computed per key and added as columns.
    """
    return _extreme_per_key(F.max, df, keys, order_by, aggregates)


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the least row per key by ``order_by``; see :func:`greatest_per_key`."""
    return _extreme_per_key(F.min, df, keys, order_by, aggregates)


def _extreme_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row"), *agg_exprs
    )
    return deduplicated.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, numbered from 1 in column ``rank``.

    Spark applies a small limit before the shuffle, so each task shuffles at most ``limit`` rows per
    group. Above Spark's threshold, groups are salted and the limit is first applied per salt.
    """

    def limit_per_group(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return input_df.withColumn(rank, row_number).where(F.col(rank) <= limit)

    spark = df.sparkSession
    if limit > int(spark.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_parallelism(spark)))
        df = limit_per_group(df, [*keys, salt])
    return limit_per_group(df, keys)


def collect_small_groups(
    df: DataFrame, key: str, member_col: str, max_size: int
) -> DataFrame:
    """Return ``key`` and a sorted ``members`` array for each group of at most ``max_size`` rows.

    Groups are capped at ``max_size + 1`` rows, enough to detect oversized ones, to limit the shuffle.
    """
    return (
        top_per_group(df, [key], [member_col], max_size + 1)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(member_col)).alias("members"))
        .where(F.size("members") <= max_size)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level ``aggregates`` to each row. Null keys form groups too.

    Non-hot keys use a window. Rows with hot keys are not shuffled: their aggregates, which are
    bounded in number, are added with a broadcast join. The input is read several times, so it
    should be a narrow scan or a materialised table.
    """
    is_hot = measure_skew(df, keys).is_hot
    group_window = Window.partitionBy(*keys)
    non_hot_df = df.where(~is_hot).withColumns(
        {name: expr.over(group_window) for name, expr in aggregates.items()}
    )
    hot_df = df.where(is_hot)
    group_key = F.struct(*keys)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    hot_aggs = F.broadcast(hot_df.groupBy(group_key.alias("_group")).agg(*agg_exprs))
    return non_hot_df.unionByName(
        hot_df.join(hot_aggs, group_key == F.col("_group")).drop("_group")
    )
