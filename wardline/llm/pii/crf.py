"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Viterbi and forward-backward are vectorized across sequences. Sequences are sorted by descending
length, so timestep ``t`` is one array operation over those longer than ``t``, with no padding.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardline.llm.arrays import lengths_to_offsets, concat_ranges

_UNKNOWN, _BEYOND_THE_END, _FIRST_KNOWN = range(3)
_MIN_OCCURRENCES = 4
_BATCH_SIZE = 64
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Crf:
    """A trained linear-chain CRF.

    Attributes:
        templates: Feature templates as (attribute, offset) pairs. Each yields one feature per
            token: the value of that attribute for the token at that relative offset.
        known: The vocabulary of each attribute, i.e. the values that have their own weights.
        weights: Emission weights, indexed by template, value and label.
        transitions: Transition weights, indexed by previous label and next label.
    """

    templates: Sequence[tuple[int, int]]
    known: Sequence[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        templates: Sequence[tuple[int, int]],
        attributes: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        epochs: int = 6,
    ) -> "Crf":
        """Maximize the likelihood of ``labels`` with AdaGrad. Training is deterministic."""
        value_counts = (np.unique(values, return_counts=True) for values in attributes)
        vocabs = [values[counts >= _MIN_OCCURRENCES] for values, counts in value_counts]
        vocab_size = max(map(len, vocabs)) + _FIRST_KNOWN
        num_labels = labels.max(initial=0) + 1
        parameters = [
            np.zeros(shape, np.float32)
            for shape in (
                (len(templates), vocab_size, num_labels),
                (num_labels, num_labels),
            )
        ]
        model = cls(templates, vocabs, *parameters)
        accumulators = [p + 0.1 for p in parameters]
        features = model.features(attributes, lengths)
        starts = lengths_to_offsets(lengths)
        shuffled = np.random.default_rng(0).permutation(
            np.tile(np.arange(len(lengths)), epochs)
        )
        for batch_start in range(0, len(shuffled), _BATCH_SIZE):
            batch = shuffled[batch_start : batch_start + _BATCH_SIZE]
            tokens = concat_ranges(starts[batch], lengths[batch])
            gradients = model.gradients(
                features[:, tokens], lengths[batch], labels[tokens]
            )
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def features(self, attributes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the row index into the template's weights for each template and token."""
        indices = (
            pc.index_in(values, pa.array(k))
            for values, k in zip(attributes, self.known)
        )
        rows = [
            i.fill_null(_UNKNOWN - _FIRST_KNOWN).to_numpy() + _FIRST_KNOWN
            for i in indices
        ]
        position = concat_ranges(0, lengths)
        length = np.repeat(lengths, lengths)
        offsets = {offset for _, offset in self.templates}
        in_bounds = {d: (position + d >= 0) & (position + d < length) for d in offsets}
        return np.stack(
            [
                np.where(
                    in_bounds[offset],
                    np.roll(rows[attribute], -offset),
                    _BEYOND_THE_END,
                )
                for attribute, offset in self.templates
            ]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Sum the feature weights into an emission score for each token and label."""
        total = np.zeros((features.shape[1], len(self.transitions)), np.float32)
        for weights, rows in zip(self.weights, features):
            total += weights.take(rows, axis=0)
        return total

    def decode(self, attributes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's label on the most likely path through its sequence."""
        return viterbi(
            self.scores(self.features(attributes, lengths)), self.transitions, lengths
        )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weight and transition log-likelihood gradients: observed minus expected counts."""
        label_probs, transition_counts = marginals(
            self.scores(features), self.transitions, lengths
        )
        residuals = (np.eye(len(self.transitions))[labels] - label_probs).astype(
            np.float32
        )
        weight_grads = np.zeros_like(self.weights)
        np.add.at(
            weight_grads, (np.arange(len(features))[:, None], features), residuals
        )
        non_initial = np.flatnonzero(concat_ranges(0, lengths))
        np.subtract.at(
            transition_counts, (labels[non_initial - 1], labels[non_initial]), 1
        )
        return weight_grads, -transition_counts


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring label path for each sequence."""
    steps, trellis = _timestep_indices(lengths), []
    for tokens in steps:
        step_scores = scores.take(tokens, axis=0).T.copy()
        if trellis:
            step_scores += (
                trellis[-1][:, None, : len(tokens)] + transitions[:, :, None]
            ).max(axis=0)
        # Only score differences matter, so re-center to avoid losing precision on long sequences.
        trellis.append(step_scores - step_scores[0])
    labels = np.zeros(len(scores), np.int64)
    next_labels = np.zeros(0, np.int64)
    for tokens, step_scores in zip(reversed(steps), reversed(trellis)):
        step_scores[:, : len(next_labels)] += transitions[:, next_labels]
        labels[tokens] = next_labels = step_scores.argmax(axis=0)
    return labels


def marginals(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get per-token label probabilities and expected transition counts."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    alpha = _normalize_rows(exp_scores)
    beta = np.ones_like(exp_scores)
    transition_counts = np.zeros_like(exp_trans)
    later_steps = _timestep_indices(lengths)[1:]
    for tokens in later_steps:
        alpha[tokens] = _normalize_rows(
            alpha[tokens - 1] @ exp_trans * exp_scores[tokens]
        )
    for tokens in reversed(later_steps):
        prev_alpha = alpha[tokens - 1]
        weighted_beta = exp_scores[tokens] * beta[tokens]
        weighted_beta /= (prev_alpha @ exp_trans * weighted_beta).sum(
            axis=1, keepdims=True
        )
        beta[tokens - 1] = weighted_beta @ exp_trans.T
        transition_counts += prev_alpha.T @ weighted_beta * exp_trans
    return _normalize_rows(alpha * beta), transition_counts


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """For each ``t``, return the index of token ``t`` in all active sequences, longest first."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts.tolist())]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
