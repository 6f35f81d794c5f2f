"""Score texts in bits per byte using online logistic context mixing.

Hashed contexts predict each bit from counts over the full training corpus. While a text is scored,
the mixer and the refiner adapt to it, and the match context uses its earlier bytes. Every text
starts from the same trained state, so its score is independent of the other scored texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.llm.bit_models import (
    END_OF_TEXT,
    ByteCode,
    ContextTable,
    Mixer,
    TextChunk,
    count_byte_pairs,
    iter_text_chunks,
)
from shopquay.llm.byte_counts import count_bytes
from shopquay.llm.context_counts import (
    MAX_COMMON_EVENTS,
    RARE_CONTEXTS_COLUMN,
    StoredContextTable,
    merge_rare_contexts,
    build_context_table,
    count_contexts,
    empty_rare_contexts,
    with_rare_contexts,
)
from shopquay.llm.mixer_training import fit_mixer, count_decisions
from shopquay.llm.tasks import aggregate_array, map_arrays, sanitize_text
from shopquay.llm.texts import TextBatch, iter_slabs
from shopquay.workspace import ScratchDir

_SCORE_TYPE = pa.struct(
    {"log10_probability": pa.float64(), "bits_per_byte": pa.float64()}
)


@dataclass(frozen=True)
class MixingModel:
    """A trained model: the context ``table`` and the initial ``mixer`` state for each text."""

    code: ByteCode
    table: ContextTable | StoredContextTable
    mixer: Mixer

    def bits(self, texts: TextBatch) -> np.ndarray:
        """Return the cost in bits of each text, including its end-of-text marker."""
        costs = np.zeros(len(texts))
        start = 0
        carryover = self.mixer
        for chunk in iter_text_chunks(texts):
            num_texts = len(chunk.lengths)
            mixer = Mixer.side_by_side([carryover, *[self.mixer] * (num_texts - 1)])
            costs[start : start + num_texts] += self.read(chunk, mixer)
            if chunk.symbols[-1] == END_OF_TEXT:
                start, carryover = start + num_texts, self.mixer
            else:
                start = start + num_texts - 1
                carryover = mixer.last_row()
        return costs

    def read(self, chunk: TextChunk, mixer: Mixer) -> np.ndarray:
        """Return the cost in bits of each text in ``chunk``, updating its ``mixer`` row online."""
        return mixer.read(chunk.predictions(self.code, self.table))


def train_mixing_model(
    documents: DataFrame, common_events: int = MAX_COMMON_EVENTS
) -> MixingModel:
    """Train on every ``text`` in full. Model size grows with the number of distinct contexts.

    One full pass fits the byte code, and a second counts the bytes. These counts give the context
    logits, then the mixer's initial weights and refiner. That last step uses leave-one-out counts;
    otherwise the mixer would overfit to rare contexts. Null texts are treated as empty. With no
    training texts, an unseen byte costs 8 bits.

    Each process loads at most ``common_events`` model entries. This limit does not affect scores.
    """
    texts = documents.select(sanitize_text("text").alias("text"))

    def update_pair_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for slab in iter_slabs(batch["text"]):
            acc += count_byte_pairs(slab)

    code = ByteCode.of(aggregate_array(texts, update_pair_counts, (256, 256)))
    with ScratchDir(documents.sparkSession, "byte-counts") as scratch:
        blocks_df = count_bytes(texts, code, scratch)
        table = build_context_table(
            count_contexts(blocks_df, code), code, common_events=common_events
        )
        decision_counts = count_decisions(blocks_df, code, table.leaving_one_out())
    return MixingModel(code, table, fit_mixer(decision_counts))


def mixing_score(
    text: Column | str, model: MixingModel, rare_contexts: Column | None = None
) -> Column:
    """Return a struct column with the full text's ``log10_probability`` and ``bits_per_byte``.

    ASCII letters are lowercased and the end-of-text marker counts as one extra byte, so a null or
    empty text costs only that marker. Identical texts get identical scores. A model too large for
    one process raises ``ValueError`` without ``rare_contexts``, which :func:`with_mixing_score`
    supplies.
    """
    rare_contexts = (
        empty_rare_contexts(model.table) if rare_contexts is None else rare_contexts
    )
    model_bc = SparkSession.active().sparkContext.broadcast(model)

    def score_batch(strings: pa.Array, contexts: pa.Array) -> pa.Array:
        batch_model = replace(
            model_bc.value, table=merge_rare_contexts(model_bc.value.table, contexts)
        )
        bits = np.concatenate(
            [np.zeros(0), *map(batch_model.bits, iter_slabs(strings))]
        )
        fields = [-math.log10(2) * bits, bits / np.diff(TextBatch(strings).offsets)]
        return pa.StructArray.from_arrays(fields, type=_SCORE_TYPE)

    return map_arrays(score_batch, sanitize_text(text), _SCORE_TYPE, rare_contexts)


def with_mixing_score(
    documents: DataFrame, model: MixingModel, output_col: str = "score"
) -> DataFrame:
    """Add the :func:`mixing_score` of ``text`` as ``output_col``. Supports models of any size.

    The rows are shuffled only if the model has rare contexts to join.
    """
    df = with_rare_contexts(
        documents, model.table, ScratchDir(documents.sparkSession, "scored")
    )
    return df.withColumn(
        output_col, mixing_score("text", model, F.col(RARE_CONTEXTS_COLUMN))
    ).drop(RARE_CONTEXTS_COLUMN)


def score_documents(documents: DataFrame, model: MixingModel) -> DataFrame:
    """Return ``doc_id`` and the :func:`mixing_score` fields for each input row.

    Duplicate rows and rows with null ids are preserved, empty input gives an empty result, and
    other columns are ignored.
    """
    return with_mixing_score(documents.select("doc_id", "text"), model).select(
        "doc_id", "score.*"
    )
