"""Size-checked broadcast joins, and a salted join for tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.session import get_parallelism

BROADCAST_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 32


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow ``df`` if ``row_count`` allows, else a sort-merge join.

    Either hint stops Spark from broadcasting the other side based only on a size estimate.
    """
    return df.hint("broadcast" if row_count <= BROADCAST_ROWS else "merge")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Prefilter ``df`` before a shuffle, keeping at least the rows whose keys are in ``keys_df``.

    The key hashes are broadcast if ``key_count`` allows; otherwise all rows are kept.
    """
    if key_count > BROADCAST_ROWS:
        return df
    hashes = F.broadcast(keys_df.select(F.xxhash64(*keys).alias("_wanted")))
    return df.join(hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    size: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``table`` that has one row per ``key``, salting hot keys to reduce skew.

    The ``MAX_HOT_KEYS`` most frequent keys are broadcast as hashes. Their rows are salted and their
    ``table`` row is replicated for each salt; no other key can hold more than 0.01% of the rows.

    Finding hot keys takes a pass over ``df``, or over ``counted``, a cheaper table with the same
    keys. That pass is skipped if ``size`` names a column of ``table`` with each key's row count.
    """
    # Cast to a common type: equal keys of different types, such as int and bigint, hash differently.
    key_hash = F.xxhash64(
        F.col(key).cast(df.select(key).union(table.select(key)).dtypes[0][1])
    )
    key_counts = (df if counted is None else counted).groupBy(key).count()
    key_counts = table.select(key, F.col(size).alias("count")) if size else key_counts
    salts_per_key = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(get_parallelism(df.sparkSession))
    )
    hot_keys = F.broadcast(
        key_counts.where(F.col("count") > ROWS_PER_SALT)
        .select(key_hash.alias("_hot"), "count")
        .orderBy(F.desc("count"), "_hot")
        .limit(MAX_HOT_KEYS)
        .groupBy("_hot")
        .agg(F.max(salts_per_key).alias("_salts"))
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(hot_keys, key_hash == F.col("_hot"), "left")
        return joined.select(*input_df.columns, salt.alias("_salt"))

    salt_count = F.coalesce("_salts", F.lit(1))
    salted = with_salt(df, F.pmod(F.xxhash64(*df.columns), salt_count))
    replicated = with_salt(table, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")
