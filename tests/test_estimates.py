"""Check the error bounds of approximate and sampling queries against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopquay import text
from shopquay.customers import ages
from shopquay.customers.queries import (
    approx_income_quantiles,
    stratified_customer_preview,
)
from shopquay.events import activity
from shopquay.events.queries import approx_active_users, page_importance
from shopquay.operators import sketches
from shopquay.sources.files import read_table
from shopquay.text.queries import approx_frequent_words
from shopquay.text.words import count_words, find_frequent_words
from tests.comparison import run_sql
from tests.helpers import brute_force_page_rank, collect_sorted, values


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def expected_age_group(age):
    return None if age is None else ages.AGE_GROUPS[bisect_right((30, 45, 60), age)]


def users_by_day(data_dir):
    users = defaultdict(list)
    for event in table(data_dir, "clickstream"):
        users[event["event_time"].date()].append(event["user_id"])
    return dict(users)


def approx_user_count(users, start_date, end_date):
    distinct_users = {
        user
        for day, user_ids in users.items()
        if start_date <= day <= end_date
        for user in user_ids
    }
    return pytest.approx(len(distinct_users), rel=0.03, abs=0.5)


def test_active_users(spark, data_dir):
    users = users_by_day(data_dir)
    assert collect_sorted(approx_active_users(spark, data_dir)) == [
        (
            day,
            len(users[day]),
            approx_user_count(users, day, day),
            approx_user_count(users, day - timedelta(6), day),
        )
        for day in sorted(users)
    ]


def test_daily_sketches_estimate_users_for_any_date_range(spark, sample_dir):
    users = users_by_day(sample_dir)
    summaries = activity.build_daily_summaries(
        read_table(spark, sample_dir, "clickstream")
    )
    for start_offset, end_offset in ((3, 20), (-9, -1)):
        date_range = min(users) + timedelta(start_offset), min(users) + timedelta(
            end_offset
        )
        assert activity.estimate_users_between(
            summaries, *date_range
        ) == approx_user_count(users, *date_range)


def test_income_quantiles(spark, data_dir):
    incomes = defaultdict(list)
    for row in table(data_dir, "ecommerce_landed"):
        if row["income"] is not None:
            incomes[expected_age_group(row["age"])].append(row["income"])
    actual = collect_sorted(approx_income_quantiles(spark, data_dir))
    assert len(actual) == 6 * len(incomes)
    for group, pct, count, income in actual:
        sorted_incomes = sorted(incomes[group])
        tolerance = count / 1000 + 1
        min_rank = bisect_left(sorted_incomes, income) + 1
        max_rank = bisect_right(sorted_incomes, income)
        assert count == len(sorted_incomes)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_income_quantiles_for_group_much_larger_than_sketch(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_FAN_IN", 4)
    size = 2_000_000
    customers_df = spark.range(1, size + 1, numPartitions=20).selectExpr(
        "40 AS age", "id AS income"
    )
    actual = {
        row.pct: row.income for row in ages.income_quantiles(customers_df).collect()
    }
    expected = {pct: size * pct / 100 for pct in ages.INCOME_PERCENTILES}
    assert actual == pytest.approx(expected, abs=size / 2_000)


def assert_frequency_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {word for word, n in exact_counts.items() if n * 1000 >= total} <= {
        row[0] for row in estimates
    }
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert (
            total / 2000
            <= exact_counts[word]
            <= estimate
            <= exact_counts[word] + total / 2000
        )


def test_frequent_words(spark, data_dir):
    counts = run_sql(
        Path(text.__file__).with_name("word_count.sql").read_text(), data_dir
    )
    exact_counts = {row["word"]: row["n"] for row in counts.to_pylist()}
    assert_frequency_bounds(
        collect_sorted(approx_frequent_words(spark, data_dir)), exact_counts
    )


def test_frequent_words_at_threshold_with_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_FAN_IN", 3)
    word = (
        F.when(F.col("id") % 1000 < 200, F.col("id") % 1000)
        .when(F.col("id") % 1000 < 500, -(F.col("id") % 3000))
        .otherwise(F.col("id") + 1000)
    )
    texts_df = spark.range(0, 600_000, numPartitions=10).select(
        word.cast("string").alias("text")
    )
    estimates = collect_sorted(find_frequent_words(texts_df))
    assert len(estimates) == 200
    assert_frequency_bounds(estimates, dict(count_words(texts_df).collect()))


def test_preview_samples_up_to_20_source_customers_per_group(spark, data_dir):
    group_by_customer = {
        tuple(row.values()): expected_age_group(row["age"])
        for row in table(data_dir, "ecommerce")
    }
    sample = collect_sorted(stratified_customer_preview(spark, data_dir))
    assert [row[:3] for row in sample] == [
        (group, index + 1, size)
        for group, size in sorted(Counter(group_by_customer.values()).items())
        for index in range(min(size, 20))
    ]
    assert len(
        {row[3:] for row in sample if group_by_customer[row[3:]] == row[0]}
    ) == len(sample)


def test_sample_is_unbiased_and_independent_of_partitioning(spark, sample_dir):
    customers_df = read_table(spark, sample_dir, "ecommerce")
    samples = [
        values(ages.sample_by_age_group(customers_df, seed=seed)) for seed in range(8)
    ]
    assert (
        values(ages.sample_by_age_group(customers_df.repartition(5), seed=0))
        == samples[0]
        != samples[1]
    )
    ids = values(customers_df)
    relative_ranks = [
        bisect_left(ids, key) / len(ids) for sample in samples for key in sample
    ]
    assert mean(relative_ranks) == pytest.approx(0.5, abs=0.04)


def test_page_importance_matches_brute_force(spark, data_dir):
    def normalize_url(url):
        return url.replace("#", "?").split("?")[0].lower()

    transitions = [
        (normalize_url(e["referrer"]), normalize_url(e["page_url"]))
        for e in table(data_dir, "clickstream")
    ]
    edges = [
        (src, dst, n)
        for (src, dst), n in Counter(transitions).items()
        if src and dst and src != dst
    ]
    expected = brute_force_page_rank(edges, 20) if edges else {}
    assert dict(page_importance(spark, data_dir).collect()) == pytest.approx(
        expected, rel=1e-11
    )
