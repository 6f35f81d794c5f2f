"""Skew detection: find hot keys that are too large for one task, using a bounded sample.

Operators use the profile only to distribute work. It never affects their results.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shopquay.session import get_parallelism

_SLICES_PER_TASK = 4
_MAX_SLICES = 8_192
_SAMPLED_ROWS_PER_SLICE = 30


class SkewProfile(NamedTuple):
    """The distribution of a table's rows across its groups.

    ``position`` is a sort key that orders rows by group and then within it. ``cuts`` is a sorted
    array of ``cut_count`` range boundaries that split the table into roughly equal slices.
    ``is_hot`` flags groups that span a whole slice, so there are at most a few thousand hot keys.
    """

    is_hot: Column
    position: Column
    cuts: Column
    cut_count: int


def measure_skew(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> SkewProfile:
    """Estimate skew from a row count and a sample of the ``keys`` and ``order_by`` columns.

    If ``keys`` is empty, all rows form one group.
    """
    key_hash = F.xxhash64(*keys) if keys else F.lit(0)
    sort_key = F.struct(key_hash.alias("_group"), *order_by)
    sort_keys_df = df.select(sort_key.alias("position"))

    num_slices = min(_SLICES_PER_TASK * get_parallelism(df.sparkSession), _MAX_SLICES)
    fraction = min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / max(df.count(), 1))
    bounds_agg = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _sort_key, index: index % _SAMPLED_ROWS_PER_SLICE == 0,
    )
    # Serialise to JSON so that thousands of boundaries enter the query plan as a single literal.
    bounds_json = (
        sort_keys_df.sample(fraction, seed=0).agg(F.to_json(bounds_agg)).first()[0]
    )
    bounds = F.from_json(
        F.lit(bounds_json), ArrayType(sort_keys_df.schema["position"].dataType)
    )

    bounds_per_key = Counter(bound["_group"] for bound in json.loads(bounds_json))
    hot_keys = [key for key, count in bounds_per_key.items() if count > 1]
    return SkewProfile(
        key_hash.isin(hot_keys) if hot_keys else F.lit(False),
        sort_key,
        bounds,
        bounds_per_key.total(),
    )
