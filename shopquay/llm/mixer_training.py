"""Fit the mixer's initial state to all binary coding decisions in a corpus.

Tasks count decisions by gate, predictor outputs and outcome. The counts form a fixed-size integer
array, so the fit does not depend on the order of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopquay.llm.arrays import gather
from shopquay.llm.bit_models import (
    LOGIT_LIMIT,
    LOGIT_STEP,
    MATCH_LOGIT,
    PACK_SIZE,
    INITIAL_WEIGHTS,
    ByteCode,
    ContextTable,
    Mixer,
    lookup_logits,
)
from shopquay.llm.byte_counts import BLOCK_COLUMN, ByteCounts, count_bytes, read_blocks
from shopquay.llm.context_counts import (
    RARE_CONTEXTS_COLUMN,
    StoredContextTable,
    merge_rare_contexts,
    with_rare_contexts,
)
from shopquay.llm.tasks import aggregate_array
from shopquay.workspace import ScratchDir

# Context logits are quantized to the nearest multiple of this many steps before counting.
LEVEL_STEPS = 7
_MAX_LEVEL = round(127 / LEVEL_STEPS)
# Axes: gate, quantized logit of each of the three contexts, match prediction, and outcome.
DECISION_COUNTS_SHAPE = (len(INITIAL_WEIGHTS), *[2 * _MAX_LEVEL + 1] * 3, 3, 2)
# Tasks put the match prediction axis before the levels so the common no-match case stays in cache.
_SHAPE_BY_SIDE = (
    DECISION_COUNTS_SHAPE[0],
    DECISION_COUNTS_SHAPE[-2],
    *DECISION_COUNTS_SHAPE[1:-2],
    DECISION_COUNTS_SHAPE[-1],
)
# Strength of the L2 regularization that keeps the fit near the untrained state when data is sparse.
_PRIOR_PRECISION = 100.0
_NEWTON_STEPS = 50
_TOLERANCE = 1e-5


def count_decisions(
    texts: DataFrame, code: ByteCode, table: ContextTable | StoredContextTable
) -> np.ndarray:
    """Count the decisions in each full ``text`` into an array of ``DECISION_COUNTS_SHAPE``.

    ``texts`` may also be the output of :func:`~shopquay.llm.byte_counts.count_bytes`.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast((code, table))

    def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        local_code, local_table = broadcast_model.value
        local_table = merge_rare_contexts(local_table, batch[RARE_CONTEXTS_COLUMN])
        for byte_counts in read_blocks(batch[BLOCK_COLUMN]):
            _accumulate_decisions(acc, byte_counts, local_code, local_table)

    with ScratchDir(texts.sparkSession, "mixer-texts") as scratch:
        blocks = with_rare_contexts(count_bytes(texts, code, scratch), table, scratch)
        decision_counts = aggregate_array(blocks, accumulate_batch, _SHAPE_BY_SIDE)
    broadcast_model.unpersist()
    return np.moveaxis(decision_counts, 1, -2)


def fit_mixer(decision_counts: np.ndarray) -> Mixer:
    """Fit the mixer's weights, then its corrections, to minimize log loss on the decisions."""
    mixer = Mixer()
    nonzero_indices = decision_counts.nonzero()
    (gates, *levels, match_predictions, outcomes), counts = (
        nonzero_indices,
        decision_counts[nonzero_indices].astype(float),
    )
    steps = [
        *(LEVEL_STEPS * (level - _MAX_LEVEL) for level in levels),
        MATCH_LOGIT * (match_predictions - 1),
    ]
    logits = LOGIT_STEP * np.array(steps, float)
    signs = 2.0 * outcomes - 1
    for gate, weights in enumerate(mixer.weights[0]):
        mask = gates == gate
        weights[:] = _fit_logistic_weights(
            weights, signs[mask] * logits[:, mask], 0, counts[mask]
        )
    mixed_logits = np.einsum("ij,ji->i", mixer.weights[0, gates], logits).clip(
        -LOGIT_LIMIT, LOGIT_LIMIT
    )
    bin_ids = (mixed_logits + LOGIT_LIMIT).astype(np.intp)
    for bin_id, correction in enumerate(mixer.corrections.T):
        mask = bin_ids == bin_id
        margins = signs[mask] * mixed_logits[mask]
        correction[:] = _fit_logistic_weights(
            correction, signs[None, mask], margins, counts[mask]
        )
    return mixer


def _accumulate_decisions(
    decision_counts: np.ndarray,
    byte_counts: ByteCounts,
    code: ByteCode,
    table: ContextTable,
) -> None:
    long_code_indices, extra_pack_numbers = code.later_packs(
        byte_counts.surroundings()[0]
    )
    pack_numbers = np.concatenate(
        [np.zeros(len(byte_counts.counts), np.int8), extra_pack_numbers]
    )
    packs = ByteCounts(
        *(np.concatenate([field, field[long_code_indices]]) for field in byte_counts)
    )
    positions, logits, signs = lookup_logits(
        code, table, *packs.surroundings(), packs.foreseen, pack_numbers
    )
    pack_indices = positions // PACK_SIZE
    levels = (
        logits[:-1].astype(np.int16) + LEVEL_STEPS // 2
    ) // LEVEL_STEPS + _MAX_LEVEL
    flat_indices = gather(packs.gates, pack_indices).astype(np.int32)
    match_predictions = logits[-1] // MATCH_LOGIT + 1
    for axis_size, axis_indices in zip(
        _SHAPE_BY_SIDE[1:], (match_predictions, *levels, signs > 0), strict=True
    ):
        flat_indices *= axis_size
        flat_indices += axis_indices
    np.add.at(
        decision_counts.reshape(-1),
        flat_indices.astype(np.intp),
        gather(packs.counts, pack_indices),
    )


def _fit_logistic_weights(
    prior: np.ndarray,
    inputs: np.ndarray,
    margins: np.ndarray | float,
    counts: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression with Newton's method.

    ``margins + weights @ inputs`` is the log-odds of the observed outcome.
    """

    def loss(weights: np.ndarray) -> float:
        log_loss = counts @ np.logaddexp(0, -(margins + weights @ inputs))
        return log_loss + _PRIOR_PRECISION / 2 * ((weights - prior) ** 2).sum()

    weights = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        residuals = (1 - np.tanh((margins + weights @ inputs) / 2)) / 2
        neg_gradient = inputs @ (counts * residuals) - _PRIOR_PRECISION * (
            weights - prior
        )
        hessian = (inputs * (counts * residuals * (1 - residuals))) @ inputs.T
        step = np.linalg.solve(
            hessian + _PRIOR_PRECISION * np.eye(len(prior)), neg_gradient
        )
        if np.abs(step).max() < _TOLERANCE:
            break
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights
