"""A factorization machine (Rendle, 2010) on binary features, with logistic loss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STEPS = 500
BATCH_ROWS = 1024
LEARNING_RATE = 0.15
# Regularization strengths, relative to the total loss. L1 keeps the weights of spuriously correlated features at zero.
WEIGHT_L1 = 0.5
FACTOR_L2 = 1.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models a row's log-odds as the sum of the bias, its feature weights and its pairwise factor dot products."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict probabilities for `n_rows` rows, given as distinct (row, feature) index pairs."""
        return self._forward(rows, features, n_rows)[0]

    def _forward(
        self, rows: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Compute all pairwise interactions in linear time as (square of the sum - sum of the squares) / 2.
        sums = np.array(
            [np.bincount(rows, factor[features], n_rows) for factor in self.factors]
        ).reshape(-1, n_rows)
        linear_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        log_odds = (
            self.bias
            + np.bincount(rows, linear_terms[features], n_rows)
            + (sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(log_odds / 2)) / 2, sums

    def gradients(
        self,
        examples: Sequence[bytes],
        positives: np.ndarray,
        totals: np.ndarray,
        scales: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the loss gradients for the bias, weights and factors, regularizing each feature relative to its scale."""
        rows, features = _set_bit_indices(examples)
        predicted, sums = self._forward(rows, features, len(examples))
        errors = predicted * totals - positives

        def sum_by_feature(row_values: np.ndarray) -> np.ndarray:
            return np.bincount(features, row_values[rows], len(self.weights))

        weight_grad = sum_by_feature(errors)
        sum_grad = np.array(
            [sum_by_feature(errors * factor_sums) for factor_sums in sums]
        ).reshape(self.factors.shape)
        factor_grad = sum_grad + self.factors * (FACTOR_L2 / scales**2 - weight_grad)
        return [
            errors.sum(keepdims=True),
            weight_grad + WEIGHT_L1 / scales * np.sign(self.weights),
            factor_grad,
        ]


def as_bitmaps(n_features: int, feature_lists: pa.ListArray) -> pa.BinaryArray:
    """Encode each feature list as a bitmap with one bit per feature, so that all examples have the same size."""
    rows = np.repeat(
        np.arange(len(feature_lists)), feature_lists.value_lengths().to_numpy()
    )
    features = feature_lists.flatten().to_numpy()
    bitmaps = np.zeros((len(feature_lists), (n_features + 7) // 8), np.uint8)
    np.bitwise_or.at(
        bitmaps, (rows, features // 8), (1 << features % 8).astype(np.uint8)
    )
    return pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary())


def _set_bit_indices(bitmaps: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(np.frombuffer(b"".join(bitmaps), np.uint8), bitorder="little")
    return np.divmod(np.flatnonzero(bits.view(bool)), 8 * len(bitmaps[0]))


def fit_machine(
    examples: list[bytes],
    positives: np.ndarray,
    totals: np.ndarray,
    n_base: int,
    n_shared: int,
    rank: int,
    seed: int,
) -> FactorizationMachine:
    """Fit with Adam. Each example comes from `as_bitmaps` and aggregates `totals` rows, `positives` of them with label 1.

    The `n_shared` features are indexed after the `n_base` base features. A row has enough shared features to cause
    overfitting, so they are scaled down until an average row's shared features have the L2 norm of one base feature.
    """
    rng = np.random.default_rng(seed)
    n_features = n_base + n_shared
    prior = np.log([(positives.sum() + 0.5) / (totals.sum() - positives.sum() + 1.5)])
    if not 0 < positives.sum() < totals.sum():
        return FactorizationMachine(
            prior, np.zeros(n_features), np.zeros((rank, n_features))
        )
    shared_per_row = sum(
        (int.from_bytes(bits, "little") >> n_base).bit_count() for bits in examples
    ) / len(examples)
    scales = np.repeat([1, max(shared_per_row, 1) ** -0.5], [n_base, n_shared])
    model = FactorizationMachine(
        prior, np.zeros(n_features), rng.normal(0, 0.01, (rank, n_features)) * scales
    )
    params = [model.bias, model.weights, model.factors]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        indices = rng.choice(
            len(examples), min(BATCH_ROWS, len(examples)), replace=False
        )
        batch_weight = len(examples) / len(indices)
        batch = [examples[i] for i in indices]
        grads = model.gradients(
            batch,
            positives[indices] * batch_weight,
            totals[indices] * batch_weight,
            scales,
        )
        lr = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.9**step)
            / (1 - 0.8**step)
        )
        # Factors interact multiplicatively, so they use a lower learning rate.
        for param, grad, m, v, lr_scale in zip(
            params, grads, first_moments, second_moments, (1, scales, scales / 10)
        ):
            m += 0.2 * (grad - m)
            v += 0.1 * (grad**2 - v)
            param -= lr_scale * lr * m / (np.sqrt(v) + 1e-8)
    return model
