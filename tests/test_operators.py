"""Test the generic operators against reference results on data with hot keys, ties and nulls."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopquay.operators import counting, groups, joins, scans
from shopquay.operators.components import connected_components
from shopquay.operators.pagerank import page_rank
from shopquay.operators.sessions import merge_sessions
from shopquay.sources.literals import from_rows
from tests.helpers import (
    brute_force_page_rank,
    get_physical_plan,
    spark_settings,
    collect_sorted,
    values,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share a key and half of those also share a time."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(
                ["hot"] * 6 + [None, None, "warm", *(f"k{rng.randrange(300)}",) * 3]
            ),
            rng.choice([2**62, 2**62 + rng.randrange(-50, 50)]),
            row_id,
            rng.choice([None] * 30 + [rng.randrange(100)]),
        )
        for row_id in range(6_000)
    ]
    return from_rows(
        spark, rng.sample(rows, len(rows)), "key string, time long, id long, v long"
    )


def test_counting_basics(spark):
    df = from_rows(
        spark, [(3, "b"), (None, "a"), (1, None), (2, "a")], "id int, label string"
    )
    assert collect_sorted(counting.count_by(df, "label", "n")) == [
        (None, 1),
        ("a", 2),
        ("b", 1),
    ]
    assert collect_sorted(counting.row_count(df.limit(0))) == [(0,)]
    assert counting.max_key(df, "id") == 3
    assert counting.max_key(df.where("id IS NULL"), "id") is None
    ordered = counting.order_by_labels(df, "label", ["b", "a"])
    assert [row.label for row in ordered.collect()] == ["b", "a", "a", None]
    assert values(counting.preview(df.dropna(subset="id"), 2, order_by="id")) == [1, 2]
    assert counting.preview(df, 3).count() == 3


@pytest.mark.parametrize("keys", [["key"], []])
def test_prefix_scans_match_window_functions(skewed, keys):
    order_by, value = ["time", "id"], F.col("v")
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_last = skewed.withColumn("x", F.last(value, ignorenulls=True).over(window))
    expected_total = skewed.withColumn(
        "x", F.coalesce(F.sum(value).over(window), F.lit(0))
    )
    assert collect_sorted(
        scans.with_previous_value(skewed, keys, order_by, value, "x")
    ) == collect_sorted(expected_last)
    assert collect_sorted(
        scans.with_previous_total(skewed, keys, order_by, value, "x")
    ) == collect_sorted(expected_total)


def test_prefix_scan_spreads_hot_key_across_partitions(spark, skewed):
    settings = {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    with spark_settings(spark, settings):
        scanned = scans.with_previous_total(
            skewed, ["key"], ["time", "id"], F.col("v"), "x"
        )
        rows = scanned.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 8


def test_group_aggregates_match_unbounded_window(skewed):
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {"n": F.count("*").over(window), "top": F.max("v").over(window)}
    )
    actual = groups.with_group_aggregates(
        skewed, ["key"], n=F.count("*"), top=F.max("v")
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_group_aggregates_spread_hot_key_across_partitions(spark, skewed):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with spark_settings(spark, settings | {"spark.sql.shuffle.partitions": 32}):
        joined = groups.with_group_aggregates(skewed, ["key"], n=F.count("*"))
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 8


def test_broadcasts_only_within_row_limit(spark, skewed):
    lookup = skewed.where("key = 'warm'")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for size, is_broadcast in (
            (joins.BROADCAST_ROWS, True),
            (joins.BROADCAST_ROWS + 1, False),
        ):
            filtered = joins.prefilter_by_keys(skewed, lookup, ["key"], size)
            joined = skewed.join(joins.broadcast_if_small(lookup, size), "id")
            assert ("BroadcastExchange" in get_physical_plan(filtered)) == is_broadcast
            assert ("BroadcastExchange" in get_physical_plan(joined)) == is_broadcast
            assert collect_sorted(filtered) == collect_sorted(
                lookup if is_broadcast else skewed
            )


def test_greatest_and_least_per_key_return_full_rows_with_nulls_lowest(spark):
    df = from_rows(
        spark, [("z", 1, 1), (None, 1, 2), ("a", 1, 2)], "v string, id int, at int"
    )
    assert collect_sorted(
        groups.greatest_per_key(df, ["id"], ["at"], n=F.count("*"))
    ) == [("a", 1, 2, 3)]
    assert collect_sorted(groups.least_per_key(df, ["id"], ["at"])) == [("z", 1, 1)]


@pytest.mark.parametrize("size", [3, 1_200])
def test_top_per_group_matches_row_number(skewed, size):
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    expected = [
        row
        for row in collect_sorted(skewed.withColumn("rank_no", rank))
        if row[-1] <= size
    ]
    assert (
        collect_sorted(groups.top_per_group(skewed, ["key"], [F.desc("id")], size))
        == expected
    )


def test_collect_small_groups_max_size_is_inclusive(spark):
    df = from_rows(
        spark, [(n, m) for n in (1, 3, 4, 50) for m in range(n)], "n int, m int"
    )
    small_groups = groups.collect_small_groups(df, "n", "m", max_size=3)
    assert "Partial" in get_physical_plan(small_groups)
    assert collect_sorted(small_groups) == [(1, [0]), (3, [0, 1, 2])]


@given(st.lists(st.lists(st.integers(-60, 60), max_size=15), min_size=2, max_size=3))
def test_merge_sessions_is_independent_of_batching(spark, batches):
    def sessionize(df):
        return merge_sessions(df, "key", timedelta(microseconds=5), n=F.sum)

    def make_events(times):
        time = F.timestamp_micros("time")
        df = from_rows(
            spark, [("k", time, 1) for time in times], "key string, time long, n long"
        )
        return df.withColumns({"session_start": time, "session_end": time})

    sessions = sessionize(make_events(batches[0]))
    for batch in batches[1:]:
        sessions = sessionize(sessions.unionByName(sessionize(make_events(batch))))

    expected = []
    for time in sorted(sum(batches, [])):
        if expected and time - expected[-1][1] <= 5:
            expected[-1] = (expected[-1][0], time, expected[-1][2] + 1)
        else:
            expected.append((time, time, 1))
    actual = sessions.select(
        F.unix_micros("session_start"), F.unix_micros("session_end"), "n"
    )
    assert collect_sorted(actual) == expected


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1_000, n) for n in range(1_001, 1_400)]
    edges = from_rows(
        spark, [*chain, *star, *chain[:9], (-1, -1), (-3, -2)], "a long, b long"
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges).collect():
        nodes_by_component[component].add(node)
    expected = [{-3, -2}, {-1}, set(range(301)), set(range(1_000, 1_400))]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("iterations", [0, 1, 20])
def test_page_rank_with_hub_dangling_and_unreachable_nodes(spark, iterations):
    rng = random.Random(2)
    edges = [("hub", f"n{n}", rng.randint(1, 9)) for n in range(150)]
    edges += [
        (f"n{rng.randrange(60)}", rng.choice(["hub", f"n{n}"]), 2) for n in range(100)
    ]
    edges += [
        ("entry", "hub", 1),
        ("ping", "pong", 1),
        ("pong", "ping", 5),
        ("n1", "ping", 1),
    ]
    edges_df = from_rows(spark, edges, "source string, target string, weight long")
    scores = dict(page_rank(edges_df, iterations).collect())
    assert scores == pytest.approx(brute_force_page_rank(edges, iterations), rel=1e-11)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_mixed_key_types(spark, how):
    facts = spark.range(900).selectExpr(
        "id", "int(CASE WHEN id < 600 THEN id % 2 * id END) AS key"
    )
    dimension = spark.range(300).selectExpr("id AS key", "-id AS value")
    salted = joins.salted_join(facts, dimension, "key", how)
    assert collect_sorted(salted) == collect_sorted(facts.join(dimension, "key", how))
