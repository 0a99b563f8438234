"""A factorization machine for binary classification (Rendle, 2010)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.03
MOMENTUM, SMOOTHING = 0.9, 0.999


class SparseRows(NamedTuple):
    """Sparse feature matrix of ``count`` examples in coordinate (COO) format, with no duplicate entries."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one element per column."""
        return np.bincount(
            self.rows, vector.take(self.columns) * self.values, self.count
        )

    def transposed_times(self, vector: np.ndarray, num_features: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one element per example."""
        return np.bincount(
            self.columns, vector.take(self.rows) * self.values, num_features
        )

    def squared(self) -> "SparseRows":
        """Return the element-wise square of the matrix."""
        return self._replace(values=self.values**2)


class FactorizationMachine(NamedTuple):
    """A linear model plus pairwise feature interactions, weighted by inner products of the columns of ``factors``."""

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each example."""
        return self._forward(examples)[0]

    def gradient(self, examples: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean log loss. Row 0 is for the weights, and the rest are for the factors."""
        probabilities, factor_sums = self._forward(examples)
        errors = (probabilities - labels) / examples.count
        num_features = len(self.weights)
        gradient = np.stack(
            [
                examples.transposed_times(upstream_grad, num_features)
                for upstream_grad in (errors, *(errors * factor_sums))
            ]
        )
        gradient[1:] -= self.factors * examples.squared().transposed_times(
            errors, num_features
        )
        return gradient

    def _forward(self, examples: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probabilities and per-factor sums.

        Pairwise interactions are computed in linear time as (square of the sum - sum of squares) / 2.
        """
        factor_sums = np.stack([examples.times(factor) for factor in self.factors])
        interactions = (
            (factor_sums**2).sum(axis=0)
            - examples.squared().times((self.factors**2).sum(axis=0))
        ) / 2
        return (
            1 + np.tanh((examples.times(self.weights) + interactions) / 2)
        ) / 2, factor_sums


def fit_factorization_machine(
    batches: Sequence[tuple[SparseRows, np.ndarray]],
    l2_penalties: np.ndarray,
    rank: int,
    num_steps: int,
    seed: int,
) -> FactorizationMachine:
    """Minimize log loss plus a per-feature L2 penalty using Adam. With no examples, the model always predicts 0.5."""
    parameters = np.zeros((1 + rank, len(l2_penalties)))
    model = FactorizationMachine(parameters[0], parameters[1:])
    if not batches:
        return model
    parameters[1:] = np.random.default_rng(seed).normal(0, 0.01, model.factors.shape)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, num_steps + 1):
        gradient = (
            model.gradient(*batches[step % len(batches)]) + l2_penalties * parameters
        )
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SMOOTHING) * (gradient**2 - second_moment)
        step_size = (
            LEARNING_RATE
            * (1 - step / (num_steps + 1))
            * np.sqrt(1 - SMOOTHING**step)
            / (1 - MOMENTUM**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
