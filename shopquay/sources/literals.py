"""Build small DataFrames from Python literals and replicate rows on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopquay.session import get_parallelism

_COPIES_PER_BLOCK = 10_000


def from_rows(
    spark: SparkSession,
    rows: Iterable[Sequence[object]],
    schema: StructType | str,
    repeat: int = 1,
) -> DataFrame:
    """Create a DataFrame with ``repeat`` copies of each row. Reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return repeat_rows(df, repeat)


def repeat_rows(df: DataFrame, num_copies: int) -> DataFrame:
    """Repeat each row ``num_copies`` times, in blocks repartitioned across all executors."""
    if num_copies < 1:
        raise ValueError(f"The number of copies must be at least 1, not {num_copies}")
    if num_copies == 1:
        return df
    offsets = F.sequence(
        F.lit(0).cast("long"), F.lit(num_copies - 1), F.lit(_COPIES_PER_BLOCK)
    )
    block_size = F.least(num_copies - F.col("_start"), F.lit(_COPIES_PER_BLOCK))
    return (
        df.withColumn("_start", F.explode(offsets))
        .repartition(get_parallelism(df.sparkSession))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), block_size)))
        .drop("_start", "_copy")
    )
