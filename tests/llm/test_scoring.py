"""Tests for the unigram baseline formula and the context-mixing probability model."""

import math
import pickle
import re
import tracemalloc
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest

from shopquay.llm import bit_models, context_counts, mixer_training, queries
from shopquay.llm.bit_models import ByteCode, ContextTable, Mixer
from shopquay.llm.context_mixing import (
    MixingModel,
    mixing_score,
    score_documents,
    train_mixing_model,
)
from shopquay.llm.queries import language_model_scores
from shopquay.llm.texts import TextBatch
from shopquay.llm.unigrams import count_tokens, score_unigrams
from tests.helpers import collect_sorted
from tests.llm.corpora import LONG_TEXT, make_documents, prose, words


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


def reference_score(text, counts):
    text_tokens = tokens(text)
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    score = sum(
        math.log10((counts[token] + 0.1) / smoothed_total) for token in text_tokens
    )
    return (
        len(text_tokens),
        sum(token in counts for token in text_tokens),
        pytest.approx(score),
    )


def build_count_model(texts):
    train_batch = TextBatch.of(texts)
    code = ByteCode.fit(train_batch)
    counts = bit_models.count_events(train_batch, code)
    table = ContextTable.of(code, counts.events, counts.sizes(), counts.logits(code))
    return MixingModel(code, table, Mixer())


def reference_decisions(text, code):
    """Yield (byte position, counter keys, outcome, match prediction, gate) for each decision."""

    def get_code_path(byte):
        return list(
            zip(*code.decisions(np.array([history[-1] << 8 | byte]))[2:], strict=True)
        )

    history, next_bytes, match_length = bytes(8), {}, 0
    for position, byte in enumerate([*text.encode(), bit_models.END_OF_TEXT]):
        contexts = (
            history[-2:],
            history[-4:],
            re.search(rb"[\0- ]?[^\0- ]*\Z", history)[0],
        )
        actual = get_code_path(byte)
        predicted = get_code_path(next_bytes[history]) if history in next_bytes else []
        gate = (
            bit_models.GATE_BY_MATCH_LENGTH[: match_length + 1][-1] if predicted else 0
        )
        for depth, (node, sign) in enumerate(actual):
            match_sign = (
                predicted[depth][1]
                if predicted and predicted[:depth] == actual[:depth]
                else 0
            )
            yield position, [
                (*context, node) for context in enumerate(contexts)
            ], sign, match_sign, gate
        match_length = match_length + 1 if predicted == actual else 0
        next_bytes[history] = byte
        history = history[1:] + bytes([byte])


def reference_bit_cost(text, train_text, code):
    """Compute a text's bit cost one decision at a time, using dictionary-based counts.

    Only supports texts that span at most three mixer update steps.
    """

    def logit(key):
        negatives, positives = (
            counts[key, outcome] + bit_models.BIT_PSEUDO_COUNT for outcome in (-1, 1)
        )
        return round(12 * math.log(positives / negatives)) / 12

    counts = Counter(
        (key, d[2]) for d in reference_decisions(train_text, code) for key in d[1]
    )
    weights = np.array(bit_models.INITIAL_WEIGHTS)
    corrections = Counter()
    bits, updates, damping = 0, [], bit_models.DAMPING_BITS
    step_ends = [bit_models.FIRST_STEP_BYTES, 5 * bit_models.FIRST_STEP_BYTES]
    for position, counter_keys, sign, match_sign, gate in reference_decisions(
        text, code
    ):
        if position in step_ends:
            gate_counts = Counter(gate_id for gate_id, *_ in updates)
            for gate_id, bucket, logits, error in updates:
                weights[gate_id] += (
                    bit_models.MIXER_RATE
                    * error
                    * logits
                    / (gate_counts[gate_id] + damping)
                )
                corrections[bucket] += (
                    bit_models.REFINER_RATE * error / (len(updates) + damping)
                )
            updates, step_ends = [], step_ends[1:]
        logits = np.array([*map(logit, counter_keys), 2 * match_sign])
        mixed_logit = np.clip(
            weights[gate] @ logits, -bit_models.LOGIT_LIMIT, bit_models.LOGIT_LIMIT
        )
        probability = 1 / (
            1 + math.exp(-sign * (mixed_logit + corrections[math.floor(mixed_logit)]))
        )
        updates.append(
            (gate, math.floor(mixed_logit), logits, sign * (1 - probability))
        )
        bits -= math.log2(probability)
    return bits


@pytest.fixture(scope="module")
def model():
    return build_count_model([prose(seed, 200) for seed in range(60)])


@pytest.mark.parametrize("common_tokens", [1, 100, 10**6])
def test_unigram_scores_are_independent_of_broadcast_size(spark, common_tokens):
    texts = [*map(prose, range(20)), "TH É é x", None]
    counts = Counter(token for text in texts[5:] for token in tokens(text))
    token_counts = count_tokens(make_documents(spark, texts[5:]))
    scored_df = score_unigrams(
        make_documents(spark, texts), token_counts, common_tokens=common_tokens
    )
    assert collect_sorted(scored_df) == [
        (key, *reference_score(text, counts)) for key, text in enumerate(texts)
    ]


@pytest.mark.parametrize("length", [0, 7, bit_models.FIRST_STEP_BYTES + 40])
def test_next_byte_probabilities_sum_to_one(model, length):
    def bit_cost(data):
        chunk = bit_models.TextChunk(
            np.frombuffer(data, np.uint8), np.array([0, len(data)])
        )
        return model.read(chunk, Mixer.side_by_side([model.mixer]))[0]

    prefix = (prose("start", 8).encode() * 9)[:length]
    prefix_bits = bit_cost(prefix) if prefix else 0
    probabilities = [
        2 ** (prefix_bits - bit_cost(prefix + bytes([byte]))) for byte in range(256)
    ]
    assert sum(probabilities) == pytest.approx(1, 1e-3)


def test_batched_bit_costs_match_reference():
    train_text = prose("training", 300)
    repeated = prose("chorus", 20)
    texts = [
        "",
        prose(1, 10),
        prose(2, 200),
        f"{repeated} {prose(3, 30, 'fr')} {repeated}" * 3,
    ]
    trained = build_count_model([train_text])
    expected = [reference_bit_cost(text, train_text, trained.code) for text in texts]
    assert trained.bits(TextBatch.of(texts)) == pytest.approx(expected, 2e-3)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = ["", prose(100), prose(100), "TH", "th", LONG_TEXT, prose(101)]
    batch_bits = model.bits(TextBatch.of(texts))
    assert batch_bits == pytest.approx(
        [model.bits(TextBatch.of([text]))[0] for text in texts], 1e-5
    )
    assert batch_bits[3] == pytest.approx(batch_bits[4])


def test_scores_are_independent_of_chunk_boundaries(model):
    lengths = [
        0,
        1,
        700,
        *(bit_models.PART_BYTES + offset for offset in (-2, -1, 0, 900)),
    ]
    texts = [LONG_TEXT[:length] for length in lengths]
    forward_bits, reverse_bits = (
        model.bits(TextBatch.of(texts + texts[::-1])).reshape(2, -1).tolist()
    )
    assert forward_bits == reverse_bits[::-1]


def test_chunking_preserves_contexts_and_matches(model):
    chunks = list(bit_models.iter_text_chunks(TextBatch.of([LONG_TEXT * 2])))
    symbols = np.concatenate([chunk.symbols for chunk in chunks])
    single_chunk = bit_models.TextChunk(symbols, np.array([0, len(symbols)]))
    events = np.hstack([chunk.events(model.code) for chunk in chunks])
    assert len(chunks) > 4 and np.array_equal(events, single_chunk.events(model.code))
    matched, predicted, gates = single_chunk._matches()
    chunked_matches = np.hstack([chunk._matches() for chunk in chunks])
    assert np.array_equal(
        chunked_matches, [matched % bit_models.PART_BYTES, predicted, gates]
    )


def test_online_learning_reduces_bit_cost(model, monkeypatch):
    foreign_text = prose("foreign", 60, "fr")
    single_bits, repeated_bits = model.bits(
        TextBatch.of([foreign_text, foreign_text * 10])
    )
    assert repeated_bits < 6 * single_bits
    monkeypatch.setattr(bit_models, "MIXER_RATE", 0)
    monkeypatch.setattr(bit_models, "REFINER_RATE", 0)
    assert repeated_bits < 0.9 * model.bits(TextBatch.of([foreign_text * 10]))[0]


def test_held_out_prose_costs_less_than_scrambled_or_foreign_text(spark):
    trained = train_mixing_model(
        make_documents(spark, [prose(seed, 200) for seed in range(60)])
    )
    scrambled_text = " ".join(word[::-1] for word in words("held out", 200))
    texts = [prose("held out", 200), scrambled_text, prose("held out", 200, "fr")]
    prose_cost, *other_costs = (
        row[-1]
        for row in collect_sorted(
            score_documents(make_documents(spark, texts), trained)
        )
    )
    assert prose_cost < 2 < 3 < min(other_costs)


def test_score_is_unaffected_by_millions_of_unrelated_contexts(spark):
    # Synthetic noise that shares no bytes with the prose, apart from the start of each text.
    noise = np.random.default_rng(0).integers(
        ord("!"), ord("A"), (20, 60_000), np.uint8
    )
    prefix, code = "#" * 9, ByteCode.fit(TextBatch.of([]))

    def bit_cost(extra_texts):
        train_df = make_documents(
            spark, [prose("training", 300), *extra_texts]
        ).repartition(3)
        table = context_counts.build_context_table(
            context_counts.count_contexts(train_df, code), code
        )
        return MixingModel(code, table, Mixer()).bits(
            TextBatch.of([prose("held out", 200)])
        )[0]

    assert bit_cost(prefix + row.tobytes().decode() for row in noise) == bit_cost(
        [prefix] * len(noise)
    )


def test_loaded_context_table_is_bounded_for_large_models(spark):
    # Synthetic noise in which most four-byte and word contexts occur only once.
    noise = np.random.default_rng(0).integers(
        ord("!"), ord("~"), (100, 50_000), np.uint8
    )
    texts = [row.tobytes().decode() for row in noise]
    code = ByteCode.fit(TextBatch.of([]))
    counts = context_counts.count_contexts(
        make_documents(spark, texts).repartition(4), code
    )
    loaded_table = pickle.loads(
        pickle.dumps(context_counts.build_context_table(counts, code))
    )
    num_events = len(bit_models.count_events(TextBatch.of(texts), code).events)
    assert 0 < len(loaded_table.logits) // 8 <= 1 << 23 < num_events


@pytest.mark.parametrize("common_events", [0, 1_500])
def test_scores_are_independent_of_in_memory_context_limit(spark, common_events):
    texts = [
        *(prose(seed, 200) for seed in range(12)),
        prose(0, 200),
        prose(1, 9, "fr"),
        None,
    ]
    train_df = make_documents(spark, texts).repartition(3)
    full_model = train_mixing_model(train_df)
    split_model = train_mixing_model(train_df, common_events)
    counts = bit_models.count_events(
        TextBatch.of(text or "" for text in texts), full_model.code
    )
    sizes = counts.context_sizes()
    expected_size = max(
        n for size in range(64) if (n := (sizes >= size).sum()) <= common_events
    )
    assert (
        split_model.table._table.edges[-1]
        == expected_size
        < len(sizes)
        == full_model.table._table.edges[-1]
    )
    assert np.array_equal(split_model.mixer.weights, full_model.mixer.weights)
    assert np.array_equal(split_model.mixer.corrections, full_model.mixer.corrections)
    eval_df = make_documents(
        spark, [*texts, "", "中文 Ü", prose("held out", 50, "fr"), LONG_TEXT]
    )
    eval_df = eval_df.union(eval_df).union(eval_df.selectExpr("NULL", "text"))
    actual, expected = (
        Counter(score_documents(eval_df, trained).collect())
        for trained in (split_model, full_model)
    )
    assert actual == expected and actual.total() == eval_df.count()


def test_scoring_without_rare_contexts_raises(spark):
    split_model = train_mixing_model(
        make_documents(spark, [prose(1)]), common_events=10
    )
    with pytest.raises(ValueError, match="with_mixing_score"):
        mixing_score("text", split_model)
    with pytest.raises(ValueError, match="with_mixing_score"):
        pickle.loads(pickle.dumps(split_model)).bits(TextBatch.of([prose(1)]))


def test_rare_context_join_preserves_edge_case_scores(spark, corpus, monkeypatch):
    expected = Counter(language_model_scores(spark, corpus.folder).collect())
    train = partial(train_mixing_model, common_events=500)
    monkeypatch.setattr(queries, "train_mixing_model", train)
    assert Counter(language_model_scores(spark, corpus.folder).collect()) == expected


def test_summing_event_counts_has_bounded_peak_memory():
    events = np.unique(
        np.random.default_rng(0).integers(0, 1 << 64, 1_000_000, np.uint64)
    )
    counts = np.arange(len(events))
    tracemalloc.start()
    total = bit_models.EventCounts.sum([bit_models.EventCounts(events, counts)] * 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(total.events, events) and np.array_equal(
        total.counts, 3 * counts
    )
    assert peak_bytes < 2.5 * (events.nbytes + counts.nbytes)


def test_leaving_texts_out_matches_training_without_them(spark, monkeypatch):
    monkeypatch.setattr(context_counts, "_EVENTS_HELD", 100)
    texts = [prose(seed, 100) for seed in range(12)]
    held_out = TextBatch.of(texts[:3])
    reference = build_count_model(texts[3:])
    counts = context_counts.count_contexts(
        make_documents(spark, texts).repartition(3), reference.code
    )
    table = context_counts.build_context_table(
        counts, reference.code, left_out=held_out
    )
    assert (
        MixingModel(reference.code, table, Mixer()).bits(held_out).tolist()
        == reference.bits(held_out).tolist()
    )


def test_byte_code_is_fitted_on_all_texts_regardless_of_length(spark):
    texts = [*map(prose, range(10)), prose("long", 5_000, "fr")]
    trained = train_mixing_model(make_documents(spark, texts))
    assert np.array_equal(trained.code.words, ByteCode.fit(TextBatch.of(texts)).words)


def test_mixer_learns_from_long_texts_regardless_of_partitioning(spark):
    documents = make_documents(spark, [prose(seed, 5_000) for seed in range(4)])
    trained, retrained = (
        train_mixing_model(documents.repartition(num_partitions))
        for num_partitions in (1, 3)
    )
    held_out = TextBatch.of([prose("held out", 200)])
    untrained = MixingModel(trained.code, trained.table, Mixer())
    assert trained.bits(held_out)[0] < untrained.bits(held_out)[0]
    assert retrained.bits(held_out)[0] == trained.bits(held_out)[0]


def test_count_decisions_includes_every_decision_of_every_text(spark, model):
    texts = ["", LONG_TEXT, *(prose(seed % 400, 12) for seed in range(500))]
    expected = np.zeros(mixer_training.DECISION_COUNTS_SHAPE, int)
    for chunk in bit_models.iter_text_chunks(TextBatch.of(texts)):
        for logits, signs, sizes, _texts, gates in chunk.predictions(
            model.code, model.table
        ):
            levels = (
                np.rint(logits[:3] / mixer_training.LEVEL_STEPS)
                + expected.shape[1] // 2
            )
            indices = np.array(
                [gates.repeat(sizes), *levels, np.sign(logits[3]) + 1, signs > 0], int
            )
            np.add.at(expected, tuple(indices), 1)
    actual = mixer_training.count_decisions(
        make_documents(spark, texts), model.code, model.table
    )
    assert np.array_equal(actual, expected)


def test_training_reads_each_text_twice(spark):
    texts = [prose(seed, 50) for seed in range(9)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents = make_documents(spark, texts)
    train_mixing_model(documents.mapInArrow(count_reads, documents.schema))
    assert rows_read.value == 2 * len(texts)


def test_bit_costs_match_reference_for_long_codewords():
    counts = np.zeros((256, 256), int)
    counts[:, ord("a") : ord("a") + 29] = 1 << np.arange(29)
    code = ByteCode.of(counts)
    train_text = prose("training", 60)
    repeated = prose("chorus", 8)
    event_counts = bit_models.count_events(TextBatch.of([train_text]), code)
    table = ContextTable.of(
        code, event_counts.events, event_counts.sizes(), event_counts.logits(code)
    )
    texts = ["", prose(1, 20), f"{repeated} a {repeated} b {repeated} 1 {repeated} 2"]
    expected = [reference_bit_cost(text, train_text, code) for text in texts]
    assert code.lengths.max() > 32
    assert MixingModel(code, table, Mixer()).bits(TextBatch.of(texts)) == pytest.approx(
        expected, 2e-3
    )


def test_leave_one_out_logits_match_decremented_counts(spark, model):
    texts, code = [prose(1, 20)], model.code
    train_counts = context_counts.count_contexts(make_documents(spark, texts), code)
    actual = (
        context_counts.build_context_table(train_counts, code).leaving_one_out().logits
    )
    events, counts = bit_models.count_events(TextBatch.of(texts), code)
    event_indices = code.decisions(code.pairs_of(events))[1]
    for index, event in enumerate(events):
        expected = bit_models.EventCounts(events, counts - (events == event)).logits(
            code
        )
        assert np.array_equal(
            actual[event_indices == index], expected[event_indices == index]
        )


def test_untrained_model_costs_eight_bits_per_byte(spark):
    untrained = train_mixing_model(make_documents(spark, []))
    assert untrained.bits(TextBatch.of(["", "abc"])) == pytest.approx([8, 32])


def test_edge_case_scores_match_reference_formula(spark, corpus):
    def is_held_out(key):
        return key is not None and zlib.crc32(str(key).encode()) % 10 == 0

    counts = Counter(
        t for key, text in corpus.texts if not is_held_out(key) for t in tokens(text)
    )
    rows = language_model_scores(spark, corpus.folder).collect()
    unmatched = [
        (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.base_score)
        for row in rows
    ]
    for key, text in corpus.texts:
        unmatched.remove((key, is_held_out(key), *reference_score(text, counts)))
    assert not unmatched
    assert all(
        row.train_tokens == counts.total() and -math.inf < row.score < 0 for row in rows
    )
