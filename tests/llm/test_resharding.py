"""Test transfer planning against brute force, and the rows and files produced by resharding."""

from collections import Counter
from itertools import permutations

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopquay.llm.flow import CROSS_ZONE_COST, plan_transfers
from shopquay.llm.queries import balanced_shards
from shopquay.llm.resharding import ShardLayout, reshard, stored_size
from tests.helpers import get_file_mtimes, collect_sorted

SIZES = st.lists(st.integers(0, 2), min_size=1, max_size=4)


def shard_sizes(layout):
    return dict(
        layout.read().groupBy("shard").agg(F.sum(stored_size(F.col("text")))).collect()
    )


@settings(max_examples=60)
@given(SIZES, SIZES, st.text("abc", min_size=4, max_size=4))
def test_transfer_plan_has_minimum_cost(sizes, capacities, zones):
    def unit_cost(source, target):
        return (source != target) * (
            1 if zones[source] == zones[target] else CROSS_ZONE_COST
        )

    assume(sum(sizes) <= sum(capacities))
    plan = plan_transfers(dict(enumerate(sizes)), capacities, dict(enumerate(zones)))
    supply, capacity = (
        Counter(dict(enumerate(amounts))) for amounts in (sizes, capacities)
    )
    placements = set(permutations(capacity.elements(), supply.total()))
    min_cost = min(
        sum(map(unit_cost, supply.elements(), targets)) for targets in placements
    )
    assert (
        sum(unit_cost(source, target) * size for source, target, size in plan)
        == min_cost
    )
    assert (
        Counter(transfer.source for transfer in plan for _ in range(transfer.size))
        == supply
    )
    assert (
        Counter(transfer.target for transfer in plan for _ in range(transfer.size))
        <= capacity
    )


def test_transfer_count_is_bounded_for_thousands_of_shards():
    plan = plan_transfers(dict.fromkeys(range(4_000), 5 * 10**9), [4 * 10**9] * 5_000)
    assert len(plan) <= 9_000
    assert (
        sum(transfer.size for transfer in plan if transfer.source != transfer.target)
        == 4_000 * 10**9
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        plan_transfers({0: 3}, [1, 1])


def test_rewrites_only_affected_files(spark, tmp_path):
    source = tmp_path / "old shards %41"
    df = spark.range(0, 1_800, 1, 3).selectExpr(
        "id AS doc_id", "repeat('é', id % 4) AS text"
    )
    df.write.parquet(str(source))
    old_layout = ShardLayout.of_dataset(spark, str(source))
    original_mtimes = get_file_mtimes(source)

    expanded_layout = reshard(old_layout, [2, 2, 1, 1], f"{tmp_path}/new").layout
    assert expanded_layout.files[:2] == old_layout.files[:2]
    assert shard_sizes(expanded_layout) == {0: 11_400, 1: 11_400, 2: 5_700, 3: 5_700}
    expanded_layout.save(f"{tmp_path}/manifest.json")

    loaded_layout = ShardLayout.load(spark, f"{tmp_path}/manifest.json")
    result = reshard(loaded_layout, [1, 1], f"{tmp_path}/new")
    assert (
        sum(
            transfer.size
            for transfer in result.transfers
            if transfer.source != transfer.target
        )
        == 11_400
    )
    assert shard_sizes(result.layout) == {0: 17_100, 1: 17_100}
    assert collect_sorted(result.layout.read().select(*df.columns)) == collect_sorted(
        df
    )
    assert get_file_mtimes(source) == original_mtimes


def test_rejects_hive_partitioned_dataset(spark, tmp_path):
    spark.range(2).selectExpr("id", "'a' AS text").write.parquet(
        f"{tmp_path}/d", partitionBy="id"
    )
    with pytest.raises(ValueError, match="do not hold the columns"):
        ShardLayout.of_dataset(spark, f"{tmp_path}/d")


def test_shards_are_balanced_with_contiguous_slots(spark, sample_dir):
    rows = balanced_shards(spark, sample_dir).toArrow().to_pandas()
    shards = rows.groupby("shard")
    assert rows.doc_id.is_unique
    assert list(shards.groups) == list(range(40))
    assert (
        abs(shards["size"].sum() - rows["size"].sum() / 40) <= rows["size"].max()
    ).all()
    assert all(
        sorted(slots) == list(range(len(slots))) for _shard, slots in shards.slot
    )


def test_resharding_preserves_edge_case_rows(spark, corpus, tmp_path):
    old_layout = ShardLayout.of_dataset(spark, f"{corpus.folder}/documents.parquet")
    new_layout = reshard(old_layout, [1] * 40, str(tmp_path)).layout
    assert collect_sorted(new_layout.records().select("record.*")) == collect_sorted(
        corpus.documents
    )
    assert len(set(collect_sorted(new_layout.read().select("shard", "slot")))) == len(
        corpus.texts
    )
