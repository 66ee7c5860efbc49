"""A linear-chain conditional random field with two tags, over hashed token features.

Sequences are concatenated and processed in batches. With two tags, a forward or backward message is a scalar (the odds
of tag 1), which each token updates with a linear fractional transform `r -> (a r + b) / (c r + 1)`. These transforms
are closed under composition, so a log-depth prefix scan computes all messages exactly for sequences of any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 30.0
_LEARNING_RATE = 0.5
_EPOCHS = 3
_MIN_STEPS = 100


class TokenSequences(NamedTuple):
    """Concatenated token sequences: one row of feature indices per template, plus the sequence offsets."""

    features: np.ndarray
    bounds: np.ndarray

    def borders(self) -> np.ndarray:
        """Return a boolean mask of sequence starts, with one entry per token plus one for the end offset."""
        is_boundary = np.zeros(self.features.shape[1] + 1, bool)
        is_boundary[self.bounds] = True
        return is_boundary


@dataclass
class ChainCrf:
    """Binary CRF whose score sums `bias` and feature `weights` per token tagged 1, and `transitions` per tag bigram."""

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, batches: Sequence[tuple[TokenSequences, np.ndarray]], n_features: int
    ) -> ChainCrf:
        """Maximize the conditional likelihood of the tags with AdaGrad, iterating over batches in a fixed order."""
        n_positive = sum(tags.sum() for _, tags in batches)
        n_tokens = sum(len(tags) for _, tags in batches)
        bias = np.log([(n_positive + 1) / (n_tokens - n_positive + 100)])
        model = cls(np.zeros(n_features, np.float32), bias, np.zeros((2, 2)))
        grad_sq_sums = cls(np.ones(n_features, np.float32), np.ones(1), np.ones((2, 2)))
        feature_grad = np.zeros(n_features, np.float32)

        def apply_gradient(
            name: str, indices: np.ndarray | slice, gradient: np.ndarray
        ) -> None:
            getattr(grad_sq_sums, name)[indices] += gradient**2
            getattr(model, name)[indices] += (
                _LEARNING_RATE
                * gradient
                / np.sqrt(getattr(grad_sq_sums, name)[indices])
            )

        for sequences, tags in islice(
            cycle(batches), max(_EPOCHS * len(batches), _MIN_STEPS)
        ):
            token_grad, transition_grad = model.gradient(sequences, tags)
            features = sequences.features.ravel()
            np.add.at(
                feature_grad,
                features,
                np.tile(token_grad.astype(np.float32), len(sequences.features)),
            )
            apply_gradient("weights", features, feature_grad[features])
            apply_gradient("bias", slice(None), token_grad.sum())
            apply_gradient("transitions", slice(None), transition_grad)
            feature_grad[features] = 0
        return model

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full sequence."""
        return self._forward_backward(sequences)[2]

    def gradient(
        self, sequences: TokenSequences, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients for token scores and transitions (observed minus expected counts)."""
        forward, backward, marginals = self._forward_backward(sequences)
        pairs = np.flatnonzero(~sequences.borders()[1:-1])
        left, right = (
            np.stack([np.ones(len(pairs)), odds])
            for odds in (forward[pairs], backward[pairs + 1])
        )
        potentials = np.exp(self.transitions)
        expected = potentials * (
            (left / (left * (potentials @ right)).sum(axis=0)) @ right.T
        )
        observed = np.bincount(2 * tags[pairs] + tags[pairs + 1], minlength=4).reshape(
            2, 2
        )
        return tags - marginals, observed - expected

    def _forward_backward(
        self, sequences: TokenSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's forward odds, backward odds and marginal for tag 1. Both odds include its emission."""
        scores = (
            sum(
                (self.weights[template] for template in sequences.features),
                np.float32(0),
            )
            + self.bias
        )
        emissions = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        is_boundary = sequences.borders()
        potentials = np.exp(self.transitions)
        forward = _messages(emissions, is_boundary[:-1], potentials)
        backward = _messages(emissions[::-1], is_boundary[:0:-1], potentials.T)[::-1]
        odds = forward * backward / emissions
        return forward, backward, odds / (1 + odds)


def _messages(
    emissions: np.ndarray, is_first: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    (_, trans_01), (trans_10, trans_11) = potentials / potentials[0, 0]
    a = emissions * trans_11
    b = emissions * trans_01
    c = np.full(len(emissions), trans_10)
    # Use a constant transform for the first token so messages don't propagate across sequence boundaries.
    a[is_first], b[is_first], c[is_first] = 0, emissions[is_first], 0
    return _prefix_scan(a, b, c)


def _prefix_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the value after each transform, starting from 0. Composing adjacent pairs halves the input per level."""
    if len(b) < 2:
        return b
    (a1, a2), (b1, b2), (c1, c2) = (
        (values[:-1:2], values[1::2]) for values in (a, b, c)
    )
    scale = 1 / (c2 * b1 + 1)
    odds = np.empty_like(b)
    odds[0], odds[1::2] = b[0], _prefix_scan(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    odds[2::2] = (a[2::2] * odds[1:-1:2] + b[2::2]) / (c[2::2] * odds[1:-1:2] + 1)
    return odds
