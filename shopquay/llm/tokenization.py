"""Encode documents as BPE token ids and decode them back to text."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopquay.llm.arrays import iter_chunk_ranges
from shopquay.llm.bpe import LEAF_CHARS, Encoder, Vocabulary
from shopquay.llm.rows import fingerprint
from shopquay.llm.tasks import Batches, map_arrays, map_batches, sanitize_text
from shopquay.llm.texts import iter_slabs
from shopquay.operators.joins import salted_join
from shopquay.session import get_parallelism
from shopquay.workspace import materialize

BRANCH_BYTES = 1 << 16
STANDARD_VOCABULARY = "byte_bpe_50k.json"
_ENCODE_BATCH_SIZE = 1 << 17
_IDS_TYPE = pa.list_(pa.int32())
_DIGESTS_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)


def load_standard_vocabulary(vocab_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary from ``vocab_dir`` (default ``$TOKENIZER_DIR``)."""
    return Vocabulary.load(
        str(Path(vocab_dir or os.environ["TOKENIZER_DIR"], STANDARD_VOCABULARY))
    )


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    leaf_chars: int = LEAF_CHARS,
    branch_bytes: int = BRANCH_BYTES,
) -> DataFrame:
    """Tokenize each document's full text, returning its ``doc_id`` and token ``ids``.

    Each text is encoded as a tree with leaves of ``leaf_chars`` characters. Texts larger than
    ``branch_bytes`` are deduplicated and split into branches, which are encoded in separate tasks
    and then merged in the same way. The ids are independent of both sizes and match those of the
    ``tokenizers`` library. No special tokens are added, but any that appear literally in a text
    are encoded as their ids.

    Null or empty text yields no ids. Duplicate rows and rows with a null ``doc_id`` are preserved,
    empty input gives an empty result, and other columns are ignored.
    """
    encoder_bc = documents.sparkSession.sparkContext.broadcast(
        _CachedEncoder(vocabulary, leaf_chars)
    )
    token_ids = map_arrays(
        lambda texts: encoder_bc.value.encode(texts), F.col("text"), _IDS_TYPE
    ).alias("ids")
    merged_ids = map_arrays(
        lambda trees: encoder_bc.value.join(trees), F.col("parts"), _IDS_TYPE
    ).alias("ids")

    texts_df = documents.select("doc_id", sanitize_text("text").alias("text"))
    is_long = F.octet_length("text") > branch_bytes
    long_df = materialize(
        texts_df.where(is_long).withColumn("key", fingerprint("text")), "long-texts"
    )
    trees_df = (
        _split_into_branches(long_df, branch_bytes)
        .select("key", "at", token_ids)
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(F.struct("at", "ids")))["ids"].alias("parts"))
    )
    encoded_long_df = salted_join(
        long_df.select("key", "doc_id"), trees_df.select("key", merged_ids), "key"
    )
    return (
        texts_df.where(~is_long)
        .select("doc_id", token_ids)
        .unionByName(encoded_long_df.drop("key"))
    )


def decode_token_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode ``ids`` to text, including special tokens. A null list decodes to null."""

    def decode(sequences: pa.Array) -> pa.Array:
        return pa.array(_decode_sequences(sequences, vocabulary), pa.string())

    return map_arrays(decode, ids, pa.string())


def token_digests(ids: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` to compare encodings.

    The ids are hashed as little-endian unsigned 32-bit integers, and their decoded text as UTF-8.
    """

    def hash_sequence(sequence: pa.ListScalar, text: str) -> tuple[int, str, str]:
        payloads = (sequence.values.to_numpy().astype("<u4"), text.encode())
        return len(sequence), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    def hash_batch(sequences: pa.Array) -> pa.Array:
        return pa.array(
            [*map(hash_sequence, sequences, _decode_sequences(sequences, vocabulary))],
            _DIGESTS_TYPE,
        )

    return map_arrays(hash_batch, ids, _DIGESTS_TYPE)


@dataclass
class _CachedEncoder:
    """Lazily builds one encoder per Python worker and reuses it across tasks."""

    vocabulary: Vocabulary
    leaf_chars: int

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder(self.vocabulary, self.leaf_chars)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = map(
            self._encoder.encode, iter_slabs(texts, _ENCODE_BATCH_SIZE)
        )
        return pa.array([ids for batch in encoded_batches for ids in batch], _IDS_TYPE)

    def join(self, trees: pa.Array) -> pa.ListArray:
        branches = ([part.values.to_numpy() for part in parts] for parts in trees)
        return pa.array([*map(self._encoder.concatenate, branches)], _IDS_TYPE)


def _decode_sequences(
    sequences: pa.Array, vocabulary: Vocabulary
) -> Iterator[str | None]:
    for start, end in iter_chunk_ranges(
        sequences.offsets.to_numpy(), _ENCODE_BATCH_SIZE
    ):
        yield from vocabulary.decode(sequences[start:end])


def _split_into_branches(long_df: DataFrame, branch_bytes: int) -> DataFrame:
    """Deduplicate texts, split them about every ``branch_bytes`` (offset ``at``) and repartition."""

    def split_texts(batches: Batches) -> Batches:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                starts = np.arange(0, len(data), branch_bytes, dtype=np.int32)
                while (is_continuation_byte := data[starts] & 0xC0 == 0x80).any():
                    starts -= is_continuation_byte
                parts = [part.tobytes().decode() for part in np.split(data, starts[1:])]
                yield pa.record_batch(
                    {"key": [key] * len(parts), "at": starts, "text": parts}
                )

    distinct_df = long_df.select("key", "text").dropDuplicates(["key"])
    branches_df = map_batches(
        distinct_df, split_texts, "key binary, at int, text string"
    )
    return branches_df.repartition(get_parallelism(long_df.sparkSession), "key", "at")
