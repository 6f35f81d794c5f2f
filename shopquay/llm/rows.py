"""Row sampling, hashing and filtering that do not depend on unique ids or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.llm.tasks import sanitize_text
from shopquay.workspace import CountedDataFrame

_UNIFORM_RESOLUTION = 1 << 52


def fingerprint(column: Column | str) -> Column:
    """Return a 128-bit hash of a text column. Null and empty strings have the same hash."""
    return F.unhex(F.md5(sanitize_text(column)))


def row_key(*fingerprints: Column) -> Column:
    """Combine fingerprints into a 128-bit row key, usable even when ids are null or duplicated."""
    return F.unhex(F.md5(F.concat(*fingerprints)))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom value in [0, 1)."""
    return (
        F.pmod(F.xxhash64(*columns), F.lit(_UNIFORM_RESOLUTION)) / _UNIFORM_RESOLUTION
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct rows, regardless of partitioning.

    Tasks pre-filter their rows, so only about twice the limit is shuffled at any input size.
    """
    sample_key = hash_to_uniform(*df.columns)
    return (
        df.where(sample_key < 2 * limit / max(df.count(), 1))
        .distinct()
        .orderBy(sample_key)
        .limit(limit)
    )


def anti_join_keys(
    df: DataFrame, key: Column, excluded_keys: CountedDataFrame
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not in ``excluded_keys``, keeping all columns.

    A small key table is broadcast to avoid shuffling the text.
    """
    keys_df = excluded_keys.lookup()
    return df.join(keys_df, key == keys_df["key"], "left_anti")
