"""Audit a landed table against its source, whose ``key`` must be unique and non-null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopquay.operators.scans import with_previous_value
from shopquay.schemas import require_columns
from shopquay.session import get_parallelism
from shopquay.workspace import materialize

DEFAULT_BLOCK_BITS = 8


def compare_blocks(
    source: DataFrame,
    landed: DataFrame,
    key: str = "id",
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Check whether the landed rows match the source for each block of ``2**block_bits`` keys.

    Returns ``block_start``, ``source_rows``, ``landed_rows`` and ``matches``. Only a count and a
    64-bit checksum per block are shuffled, which makes this a cheap way to find the key ranges
    that need a :func:`reconcile` or a reload.
    """
    require_columns(landed, source.columns)
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*source.columns, *[F.isnull(name) for name in source.columns])
    block_start = F.shiftleft(F.shiftright(key, block_bits), block_bits).alias(
        "block_start"
    )

    def summarize_blocks(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.where(F.col(key).isNotNull())
            .groupBy(block_start)
            .agg(
                F.count("*").alias(f"{prefix}_rows"),
                F.bit_xor(row_hash).alias(f"{prefix}_sum"),
            )
        )

    matches = F.expr("source_rows <=> landed_rows AND source_sum <=> landed_sum")
    return (
        summarize_blocks(source, "source")
        .join(summarize_blocks(landed, "landed"), "block_start", "full")
        .select("block_start", "source_rows", "landed_rows", matches.alias("matches"))
        .fillna(0, ["source_rows", "landed_rows"])
    )


def reconstruct_load_history(landed: DataFrame, key: str = "id") -> DataFrame:
    """Reconstruct ingestion runs from ``loaded_at`` to reveal outages and retries.

    Returns each load's ``row_count``, ``first_id`` and ``last_id``, the ``idle_seconds`` since the
    previous load (rounded down), and whether it starts at or below that load's last key
    (``overlaps``).
    """
    loads = landed.groupBy("loaded_at").agg(
        F.count("*").alias("row_count"),
        F.min(key).alias("first_id"),
        F.max(key).alias("last_id"),
    )
    load_end = F.struct("loaded_at", "last_id")
    idle_micros = F.unix_micros("loaded_at") - F.unix_micros("before.loaded_at")
    return with_previous_value(
        materialize(loads, "loads"), [], ["loaded_at"], load_end, "before"
    ).select(
        *loads.columns,
        F.floor(idle_micros / 1_000_000).alias("idle_seconds"),
        (F.col("first_id") <= F.col("before.last_id"))
        .eqNullSafe(True)
        .alias("overlaps"),
    )


def reconcile(source: DataFrame, landed: DataFrame, key: str = "id") -> DataFrame:
    """Return every key with a discrepancy in ``landed``, with its ``status`` and ``landed_copies``.

    The status is the first that applies: ``pending`` (not landed, and above the largest landed
    key), ``missed`` (not landed), ``deleted`` (absent from the source), ``changed`` (some copy
    differs in a source column) or ``repeated`` (duplicated). Landed rows with a null key are ignored.

    A key's landed copies are aggregated map-side to their min and max: all copies equal the
    source row if and only if those two do.
    """
    require_columns(landed, source.columns)
    values = F.struct(*[name for name in source.columns if name != key])
    landed_stats = (
        landed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("copies"),
            F.min(values).alias("least"),
            F.max(values).alias("most"),
        )
    )
    high_water_mark = landed.agg(F.max(key)).scalar()
    not_landed = F.col("copies").isNull()
    source_values = F.col("original")
    status = (
        F.when(not_landed & (F.col(key) <= high_water_mark), "missed")
        .when(not_landed, "pending")
        .when(source_values.isNull(), "deleted")
        .when(
            (F.col("least") != source_values) | (F.col("most") != source_values),
            "changed",
        )
        .when(F.col("copies") > 1, "repeated")
    )
    return (
        source.select(key, values.alias("original"))
        .join(landed_stats, key, "full")
        .select(
            key,
            status.alias("status"),
            F.coalesce("copies", F.lit(0)).alias("landed_copies"),
        )
        .where(F.col("status").isNotNull())
    )


def find_key_gaps(source: DataFrame, landed: DataFrame, key: str = "id") -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``source_rows`` for each gap between landed keys.

    A gap with no source rows is harmless. Keys in and around gaps are sorted globally and each is
    paired with the previous landed key. Gaps are never enumerated, so cost is independent of width.
    """
    keys = _unpack_keys_near_gaps(
        materialize(_build_key_bitmaps(source, landed, key), "key-bitmaps")
    )
    landed_key = F.when(F.col("is_landed"), F.col("key"))
    follows_gap = ~F.col("follows_landed") & (F.col("before") + 1 < F.col("key"))
    return (
        with_previous_value(keys, [], ["key"], landed_key, "before")
        .where(F.col("before").isNotNull() & (~F.col("is_landed") | follows_gap))
        .groupBy("before")
        .agg(
            F.max(landed_key).alias("after"),
            F.count_if(~F.col("is_landed")).alias("source_rows"),
        )
        .where(F.col("after").isNotNull())
        .select(
            (F.col("before") + 1).alias("gap_start"),
            (F.col("after") - 1).alias("gap_end"),
            "source_rows",
        )
    )


def _build_key_bitmaps(source: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """Build ``present`` and ``landed`` bitmaps for each ``word`` of 64 consecutive keys."""

    def to_bitmasks(df: DataFrame) -> DataFrame:
        keys = df.select(F.col(key).cast("long").alias("key")).dropna()
        return keys.selectExpr("key >> 6 AS word", "1L << int(key & 63) AS present")

    return (
        to_bitmasks(landed)
        .withColumn("landed", F.col("present"))
        .unionByName(to_bitmasks(source).withColumn("landed", F.lit(0)))
        .groupBy("word")
        .agg(F.bit_or("present").alias("present"), F.bit_or("landed").alias("landed"))
        # Bitmaps are small relative to the work of unpacking them, so Spark would use too few tasks.
        .repartition(get_parallelism(source.sparkSession))
    )


def _unpack_keys_near_gaps(bitmaps: DataFrame) -> DataFrame:
    """Explode bitmaps into keys, skipping landed keys with two landed neighbours in their word."""
    return (
        bitmaps.withColumn("inside", F.expr("landed & (landed << 1) & (landed >>> 1)"))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where("getbit(present & ~inside, place) = 1")
        .selectExpr(
            "(word << 6) + place AS key",
            "getbit(landed, place) = 1 AS is_landed",
            "getbit(landed << 1, place) = 1 AS follows_landed",
        )
    )
