"""A second-order factorization machine (Rendle, 2010) for binary classification of feature sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from learnscope.llm.batches import to_list_array, value_lengths, sizes_to_offsets

_BATCH_ROWS = 256
_MIN_STEPS = 600
_WEIGHT_LEARNING_RATE = 1.0
_FACTOR_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds as the sum of a bias, per-feature weights and pairwise factor dot products.

    ``values`` scales each feature's weight, so features with larger values are learned first.
    ``factors`` has one row per latent dimension.
    """

    values: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: pa.ListArray) -> np.ndarray:
        """Return the probability of label 1 for each list of distinct feature indices."""
        return self._forward(*_to_coo_indices(rows), len(rows))[0]

    def gradients(
        self, rows: pa.ListArray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the weighted log loss for the bias, weights and factors."""
        row_idx, feature_idx = _to_coo_indices(rows)
        probs, factors, factor_sums = self._forward(row_idx, feature_idx, len(rows))
        errors = (probs - labels) * sample_weights
        entry_errors = errors[row_idx]
        num_features = len(self.values)
        weight_grads = (
            np.bincount(feature_idx, entry_errors, num_features) * self.values
        )
        factor_grads = [
            np.bincount(feature_idx, entry_errors * other_sums, num_features)
            for other_sums in factor_sums[:, row_idx] - factors
        ]
        return [errors.sum(keepdims=True), weight_grads, np.array(factor_grads)]

    def _forward(
        self, row_idx: np.ndarray, feature_idx: np.ndarray, num_rows: int
    ) -> tuple[np.ndarray, ...]:
        """Return the probabilities, the gathered factors and their per-row sums.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
        """
        factors = self.factors.take(feature_idx, axis=1)
        factor_sums = np.array(
            [np.bincount(row_idx, dimension, num_rows) for dimension in factors]
        )
        feature_terms = (
            self.weights * self.values - 0.5 * (self.factors**2).sum(axis=0)
        )[feature_idx]
        log_odds = (
            self.bias
            + np.bincount(row_idx, feature_terms, num_rows)
            + 0.5 * (factor_sums**2).sum(axis=0)
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2), factors, factor_sums


def fit_factorization_machine(
    rows: pa.ListArray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    feature_values: np.ndarray,
    rank: int = 4,
    epochs: int = 8,
    l1_penalty: float = 0.05,
    l2_penalty: float = 3.0,
    dropout: float = 0.5,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise the log loss with proximal AdaGrad, using L1 on weights and L2 on factors.

    The first half of the epochs drops features at rate ``dropout``, so that features which usually
    co-occur become predictive on their own. The second half calibrates the model without dropout.
    """
    rng = np.random.default_rng(seed)
    prior_odds = (sample_weights @ labels + 0.5) / (sample_weights @ (1 - labels) + 1)
    factors = rng.normal(0, 0.05, (rank, len(feature_values)))
    model = FactorizationMachine(
        feature_values, np.log([prior_odds]), np.zeros(len(feature_values)), factors
    )
    if not len(rows) or not len(feature_values):
        return model
    parameters = (model.bias, model.weights, model.factors)
    update_configs = (
        (_WEIGHT_LEARNING_RATE, 0, 0),
        (_WEIGHT_LEARNING_RATE, l1_penalty, 0),
        (_FACTOR_LEARNING_RATE, 0, l2_penalty),
    )
    accumulators = [np.full_like(parameter, 0.1) for parameter in parameters]
    num_batches = math.ceil(len(rows) / _BATCH_ROWS)
    epochs = max(epochs, _MIN_STEPS // num_batches)
    for epoch in range(epochs):
        for batch_idx in np.array_split(rng.permutation(len(rows)), num_batches):
            batch_rows = _apply_dropout(
                rows.take(batch_idx), dropout if 2 * epoch < epochs else 0, rng
            )
            gradients = model.gradients(
                batch_rows, labels[batch_idx], sample_weights[batch_idx]
            )
            for parameter, gradient, accumulator, config in zip(
                parameters, gradients, accumulators, update_configs
            ):
                accumulator += gradient**2
                step_size = config[0] / np.sqrt(accumulator)
                updated = parameter - step_size * gradient
                thresholded = np.maximum(
                    np.abs(updated) - step_size * config[1] / num_batches, 0
                )
                parameter[...] = (
                    np.sign(updated)
                    * thresholded
                    / (1 + step_size * config[2] / num_batches)
                )
    return model


def _apply_dropout(
    rows: pa.ListArray, rate: float, rng: np.random.Generator
) -> pa.ListArray:
    keep_mask = rng.random(len(rows.values)) >= rate
    return to_list_array(
        sizes_to_offsets(keep_mask)[rows.offsets.to_numpy()],
        rows.values.filter(keep_mask),
    )


def _to_coo_indices(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.repeat(np.arange(len(rows)), value_lengths(rows)),
        rows.flatten().to_numpy(),
    )
