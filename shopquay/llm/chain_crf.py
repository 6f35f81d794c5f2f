"""A linear-chain conditional random field (CRF) for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd

from shopquay.llm.arrays import lengths_to_offsets, lengths_to_run_ids

ITERATIONS = 100
LEARNING_RATE = 0.5
REGULARIZATION = 0.2
# Without a much higher penalty, transition scores learned from long runs would suppress short runs.
TRANSITION_REGULARIZATION = 100.0
# Longer sequences are split for training, so all can be processed in a few vectorized steps.
TRAINING_LENGTH = 64

Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """Feature weights for the positive label, and transition scores between adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, items: Features) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to ``False``."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        neg, pos, backpointers = 0.0, -np.inf, []
        for features in items:
            emission = sum(map(self.weights.get, features, repeat(0.0)))
            backpointers.append(
                (
                    pos + pos_to_neg > neg + neg_to_neg,
                    pos + pos_to_pos > neg + neg_to_pos,
                )
            )
            neg, pos = (
                max(neg + neg_to_neg, pos + pos_to_neg),
                max(neg + neg_to_pos, pos + pos_to_pos) + emission,
            )
        labels = [pos > neg]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[-2::-1]


def fit_chain_crf(sequences: Sequence[tuple[Features, Sequence[bool]]]) -> ChainCrf:
    """Fit a CRF to ``sequences`` by maximizing the regularized conditional likelihood with Adam."""
    items = [features for sequence, _labels in sequences for features in sequence]
    if not items:
        return ChainCrf({}, [[0.0, 0.0], [0.0, 0.0]])
    labels = np.array(
        [label for _sequence, labels in sequences for label in labels], int
    )
    lengths = np.array(
        [
            min(len(sequence) - start, TRAINING_LENGTH)
            for sequence, _labels in sequences
            for start in range(0, len(sequence), TRAINING_LENGTH)
        ]
    )
    item_ids = lengths_to_run_ids(np.array([len(features) for features in items]))
    feature_ids, feature_names = pd.factorize(
        np.array([name for row in items for name in row], object)
    )
    prev_labels = np.roll(labels, 1)
    prev_labels[lengths_to_offsets(lengths)[:-1]] = 0
    pair_counts = np.bincount(2 * prev_labels + labels, minlength=4)

    parameters, momentum, avg_sq_grad = np.zeros((3, len(feature_names) + 4))
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    for learning_rate in np.linspace(LEARNING_RATE, 0, ITERATIONS, endpoint=False):
        emissions = np.bincount(item_ids, weights[feature_ids], len(items))
        marginals = compute_pairwise_marginals(emissions, lengths, transitions)
        errors = marginals[:, :, 1].sum(1) - labels
        grad = np.append(
            np.bincount(feature_ids, errors[item_ids]),
            marginals.sum(0).ravel() - pair_counts,
        )
        grad += np.append(
            REGULARIZATION * weights, TRANSITION_REGULARIZATION * transitions
        )
        momentum = 0.8 * momentum + 0.2 * grad
        avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * grad**2
        parameters -= learning_rate * momentum / np.sqrt(avg_sq_grad + 1e-8)
    return ChainCrf(
        dict(zip(feature_names, weights.tolist(), strict=True)), transitions.tolist()
    )


def compute_pairwise_marginals(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the joint probability of each label and its predecessor using forward-backward.

    Items are concatenated sequences of the given ``lengths``, each preceded by an implicit
    ``False`` label.
    """
    potentials = (
        np.exp(transitions) * np.exp(np.outer(emissions, [-0.5, 0.5]))[:, None, :]
    )
    starts = lengths_to_offsets(lengths)[:-1]
    forward = np.tile([1.0, 0.0], (len(emissions), 1))
    backward = np.ones((len(emissions), 2))
    indices_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max())
    ]
    for indices in indices_by_step:
        alpha = np.einsum("ia,iab->ib", forward[indices - 1], potentials[indices - 1])
        forward[indices] = alpha / alpha.sum(1, keepdims=True)
    for indices in reversed(indices_by_step):
        beta = np.einsum("iab,ib->ia", potentials[indices], backward[indices])
        backward[indices - 1] = beta / beta.sum(1, keepdims=True)
    joint = forward[:, :, None] * potentials * backward[:, None, :]
    return joint / joint.sum((1, 2), keepdims=True)
