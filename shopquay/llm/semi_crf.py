"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over candidate segments.

A sequence is segmented into bounded-length entities and single non-entity tokens. Entities are
scored on span-level features, non-entity tokens score 0, and adjacent entities add a transition
score. Label 0 is the outside label; entity types are numbered from 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd

from shopquay.llm.arrays import log_sum_exp, lengths_to_run_ids

EPOCHS = 3
BATCH_SIZE = 64
LEARNING_RATE = 0.3
_LOG_ZERO = -500.0


class Segments(NamedTuple):
    """Candidate entities as half-open token spans ``[starts, ends)``, with their feature hashes."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Example(NamedTuple):
    """One sequence's candidate segments and their gold labels (0 for non-entities)."""

    segments: Segments
    labels: np.ndarray


@dataclass(frozen=True)
class SemiCrf:
    """A fitted model. ``weights`` is feature by label, with a final zero row for unknown features."""

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each candidate for each label."""
        return sum(
            self.weights[self.features.get_indexer(column)] for column in features.T
        )

    def decode(self, candidates: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Return ``(start, end, label)`` for each entity in the highest-scoring segmentation.

        Candidates whose score cannot be offset by two transitions are never optimal and are
        pruned, so the Viterbi search visits only the boundaries of the remaining candidates.
        """
        spans_by_start = defaultdict(list)
        for starts, ends, features in candidates:
            scores = self.scores(features)[:, 1:].astype(float)
            for row, kind in np.argwhere(scores > -2 * self.transitions.max()).tolist():
                spans_by_start[int(starts[row])].append(
                    (int(ends[row]), kind + 1, scores[row, kind])
                )
        best_by_end = {
            end: {}
            for entities in spans_by_start.values()
            for end, _label, _score in entities
        }
        best = (0.0, None)
        for pos in sorted({*spans_by_start, *best_by_end}):
            adjacent = best_by_end.get(pos, {})
            for end, label, score in spans_by_start.get(pos, ()):
                transition_scores = self.transitions[:, label]
                extensions = (
                    (prev_score + transition_scores[prev_label], prev_path)
                    for prev_label, (prev_score, prev_path) in adjacent.items()
                )
                path_score, path = max((best, *extensions), key=itemgetter(0))
                if (
                    label not in best_by_end[end]
                    or path_score + score > best_by_end[end][label][0]
                ):
                    best_by_end[end][label] = (
                        path_score + score,
                        (path, (pos, end, label)),
                    )
            best = max((best, *adjacent.values()), key=itemgetter(0))
        entities, path = [], best[1]
        while path:
            path, entity = path
            entities.append(entity)
        return entities[::-1]


def fit_semi_crf(
    examples: Sequence[Example], n_kinds: int, epochs: int = EPOCHS
) -> SemiCrf:
    """Maximise the conditional likelihood with AdaGrad, batching sequences of similar length."""
    examples = sorted(
        (e for e in examples if len(e.labels)), key=lambda e: e.segments.ends.max()
    )
    hashes = [example.segments.features.ravel() for example in examples]
    features = pd.Index(pd.unique(np.concatenate([np.zeros(0, np.uint64), *hashes])))
    weights = np.zeros((len(features) + 1, n_kinds + 1))
    transitions = np.zeros((n_kinds + 1,) * 2)
    weight_grad_sq = np.full_like(weights, 0.1)
    transition_grad_sq = np.ones_like(transitions)
    batch_starts = np.arange(0, len(examples), BATCH_SIZE)
    rng = np.random.default_rng(0)
    for batch_start in (
        start for _ in range(epochs) for start in rng.permutation(batch_starts)
    ):
        batch = examples[batch_start : batch_start + BATCH_SIZE]
        seq_ids = lengths_to_run_ids(
            np.array([len(example.labels) for example in batch])
        )
        starts, ends, batch_hashes, labels = map(
            np.concatenate, zip(*((*e.segments, e.labels) for e in batch), strict=True)
        )
        feature_ids = features.get_indexer(batch_hashes.ravel()).reshape(
            batch_hashes.shape
        )
        score_grad, transition_grad = compute_marginals(
            seq_ids, starts, ends, weights[feature_ids].sum(1), transitions
        )
        score_grad[np.arange(len(labels)), labels] -= 1
        label_by_end = {
            (seq_ids[i], ends[i]): labels[i] for i in np.flatnonzero(labels)
        }
        for i in np.flatnonzero(labels):
            transition_grad[
                label_by_end.get((seq_ids[i], starts[i]), 0), labels[i]
            ] -= 1
        score_grad[:, 0] = transition_grad[0] = transition_grad[:, 0] = 0

        local_ids, active_ids = pd.factorize(feature_ids.ravel())
        weight_grad = np.stack(
            [
                np.bincount(local_ids, g.repeat(feature_ids.shape[1]))
                for g in score_grad.T
            ],
            axis=1,
        )
        weight_grad_sq[active_ids] += weight_grad**2
        weights[active_ids] -= (
            LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[active_ids])
        )
        transition_grad_sq += transition_grad**2
        transitions -= LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
    return SemiCrf(features, weights.astype(np.float32), transitions)


def compute_marginals(
    seq_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-candidate label marginals and expected transition counts by forward-backward."""
    seq_len = ends.max()
    max_span_len = (ends - starts).max()
    shape = (seq_ids.max() + 1, len(transitions))
    span_scores = np.full((seq_len, max_span_len, *shape), _LOG_ZERO)
    span_scores[starts, ends - starts - 1, seq_ids, 1:] = scores[:, 1:]
    span_scores[:, 0, :, 0] = 0
    exp_transitions = np.exp(transitions)

    def apply_transitions(log_scores: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        max_score = log_scores.max(1, keepdims=True)
        return np.log(np.exp(log_scores - max_score) @ matrix) + max_score

    alpha_end, alpha_start, beta_start, beta_end = np.zeros((4, seq_len + 1, *shape))
    alpha_end[0, :, 1:] = _LOG_ZERO
    for pos in range(1, seq_len + 1):
        length_idx = np.arange(min(max_span_len, pos))
        span_starts = pos - 1 - length_idx
        alpha_end[pos] = log_sum_exp(
            alpha_start[span_starts] + span_scores[span_starts, length_idx], 0
        )
        alpha_start[pos] = apply_transitions(alpha_end[pos], exp_transitions)
    for pos in reversed(range(seq_len)):
        next_betas = beta_end[pos + 1 : pos + 1 + max_span_len]
        beta_start[pos] = log_sum_exp(
            span_scores[pos, : len(next_betas)] + next_betas, 0
        )
        beta_end[pos] = apply_transitions(beta_start[pos], exp_transitions.T)
    log_z = log_sum_exp(alpha_end[seq_len], 1)[:, None]
    log_marginals = (
        alpha_start[starts, seq_ids] + scores + beta_end[ends, seq_ids] - log_z[seq_ids]
    )
    max_alpha = alpha_end[:-1].max(2, keepdims=True)
    forward = np.exp(alpha_end[:-1] - max_alpha)
    backward = np.exp(beta_start[:-1] + max_alpha - log_z)
    return np.exp(log_marginals), exp_transitions * np.tensordot(
        forward, backward, ([0, 1], [0, 1])
    )
