"""Tests for batched text splitting and hashing, and for executor-side helpers."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopquay.llm import tasks
from shopquay.llm.rows import bounded_sample
from shopquay.llm.tasks import BATCH_BYTES, aggregate_array, map_arrays, map_texts
from shopquay.llm.texts import TextBatch, iter_slabs
from tests.helpers import spark_settings, values

BATCHES = st.lists(st.text("ab é\0\n\t 😀", max_size=40), max_size=6)


@settings(max_examples=200)
@given(BATCHES)
def test_word_counts_and_hashes_match_regex_split(batch):
    actual = TextBatch.of(batch).words
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in batch]
    all_words = [word for words in expected for word in words]
    assert actual.counts.tolist() == [len(words) for words in expected]
    assert (
        len({*zip(all_words, actual.hashes, strict=True)})
        == len({*all_words})
        == len({*actual.hashes})
    )


@settings(max_examples=100)
@given(BATCHES, BATCHES)
def test_sliced_batch_matches_standalone_batch(prefix, batch):
    def get_views(texts):
        even_mask = np.arange(len(texts)) % 2 == 0
        return (
            texts.raw,
            texts.offsets.tolist(),
            texts.lower().raw,
            texts.where(even_mask).raw,
        )

    sliced = TextBatch(TextBatch.of(prefix + batch).strings.slice(len(prefix)))
    assert get_views(sliced) == get_views(TextBatch.of(batch))


def test_terms_split_on_unicode_punctuation():
    plain = TextBatch.of(["dé 2 b 字"]).terms
    punctuated = TextBatch.of(["“Dé”—2, B。字"]).lower().terms
    assert plain.hashes.tolist() == punctuated.hashes.tolist()


def test_slabs_preserve_text_boundaries_and_order():
    texts = ["a" * size for size in (0, 5_000, 1, 1, 900, 0)]
    slabs = [
        list(slab) for slab in iter_slabs(pa.array(["skipped", *texts]).slice(1), 2_000)
    ]
    assert [text for slab in slabs for text in slab] == texts
    assert len(slabs) > 2


def test_map_texts_replaces_invalid_utf8(spark):
    # The bytes are intentionally invalid UTF-8.
    df = spark.sql("SELECT string(X'61FF62') AS text")
    assert df.select(map_texts(list, "text", pa.string())).first()[0] == "a�b"


def test_map_arrays_limits_batch_size(spark):
    df = spark.range(0, 300, 1, 1).selectExpr("repeat(string(id % 10), 100000) AS text")
    sizes = map_arrays(
        lambda batch: pa.repeat(batch.nbytes, len(batch)), df.text, pa.int64()
    )
    assert max(values(df.select(sizes.alias("size")), "size")) < 1.1 * BATCH_BYTES


@pytest.mark.parametrize("tasks_per_sum", [1, 2, tasks.TASKS_PER_SUM])
def test_arrays_are_summed_over_all_tasks(spark, monkeypatch, tasks_per_sum):
    def add_batch(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() % 70_000, 1)

    monkeypatch.setattr(tasks, "TASKS_PER_SUM", tasks_per_sum)
    with spark_settings(spark, {"spark.sql.adaptive.enabled": tasks_per_sum > 2}):
        total = aggregate_array(
            spark.range(0, 150_000, numPartitions=3), add_batch, (70_000,)
        )
    assert total.tolist() == [3] * 10_000 + [2] * 60_000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample, repartitioned_sample = (
        values(bounded_sample(spark.range(0, 999, 1, partitions), 20))
        for partitions in (1, 5)
    )
    assert sample == repartitioned_sample
    assert len(set(sample)) == 20
