"""Compare tree-concatenation BPE with the ``tokenizers`` library at arbitrary split points."""

import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopquay.llm.bpe import Encoder, Vocabulary
from shopquay.llm.queries import token_round_trip
from shopquay.llm.tokenization import (
    STANDARD_VOCABULARY,
    encode_documents,
    load_standard_vocabulary,
)
from tests.helpers import collect_sorted
from tests.llm.corpora import make_documents, prose

FRAGMENTS = [
    *"'sl1!é😀字 \n\t\x1c\x85 \0",
    "'re",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|end",
    "aaa",
]
RUNS = st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 70]))


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return [Encoder(vocabulary, leaf_chars) for leaf_chars in (7, 101, 4_096)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], STANDARD_VOCABULARY))
    )


@settings(max_examples=60)
@given(st.lists(RUNS, min_size=20, max_size=80))
def test_encode_matches_reference_tokenizer(vocabulary, encoders, library, runs):
    text = "".join(fragment * count for fragment, count in runs)
    expected = library.encode(text, add_special_tokens=False).ids
    assert all(encoder.encode([text])[0].tolist() == expected for encoder in encoders)
    assert vocabulary.decode(pa.array([expected])) == [text]


@pytest.mark.parametrize(
    "unit", [*"a =0字", "'s", "<|endoftext|>", prose(0).replace(" ", "")]
)
def test_window_expansion_converges_on_long_unsplit_text(encoders, library, unit):
    text = "x" + unit * (9_000 // len(unit))
    assert encoders[1].encode([text])[0].tolist() == library.encode(text).ids


@settings(max_examples=200)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=8))
def test_decode_matches_reference_tokenizer(vocabulary, library, ids):
    sequences = pa.array([[1], ids, None], pa.list_(pa.int32())).slice(1)
    assert vocabulary.decode(sequences) == [
        library.decode(ids, skip_special_tokens=False),
        None,
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_distributed_encoding_of_long_texts_matches_reference(
    spark, vocabulary, library
):
    texts = [prose(0, 900, "fr")] * 40 + ["😀" * 700, "a" * 3_001, "short", None]
    encoded_df = encode_documents(
        make_documents(spark, texts), vocabulary, leaf_chars=100, branch_bytes=333
    )
    assert collect_sorted(encoded_df) == [
        *enumerate(library.encode(text or "").ids for text in texts)
    ]


def test_edge_case_rows_round_trip(spark, corpus, library):
    def build_expected_row(key, text):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            key,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    rows = collect_sorted(token_round_trip(spark, corpus.folder))
    assert Counter(rows) == Counter(
        build_expected_row(key, text or "") for key, text in corpus.texts
    )
