"""A second-order factorisation machine for binary classification (Rendle, 2010).

Each feature has a weight and a latent factor vector, and each pairwise interaction is weighted by
the dot product of the two vectors. Per factor, the sum over all pairs equals
(square of the sum - sum of the squares) / 2, so scoring a row is linear in its number of features.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_ROWS = 64
_MIN_STEPS = 300
_LEARNING_RATE = 0.02
_INIT_STDDEV = 0.01
# Exponential decay rates for Adam's first and second moment estimates.
_ADAM_BETAS = (0.9, 0.999)
# Rare features have tiny gradients; a large epsilon keeps Adam from scaling them up.
_ADAM_EPSILON = 1e-3
# Penalties for the bias, weights and factors. Interaction terms overfit a small sample first.
_L2_PENALTIES = (1e-3, 1e-3, 2e-2)


class SparseRows(NamedTuple):
    """A sparse feature matrix with `size` rows, in COO format (`row`, `feature`, `value`)."""

    size: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def to_sparse_rows(rows: pa.ListArray) -> SparseRows:
    """Convert lists of (feature, value) structs, one list per row, to `SparseRows`."""
    features, values = (field.to_numpy() for field in rows.flatten().flatten())
    row_indices = pc.list_parent_indices(rows).to_numpy()
    return SparseRows(
        len(rows), row_indices, features.astype(np.int64), values.astype(np.float64)
    )


class FactorisationMachine(NamedTuple):
    """Model parameters: a global bias, a weight per feature and a (rank, features) factor matrix."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / rows.size
        weighted_errors = errors[rows.row] * rows.value

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.feature, terms, len(self.weights))

        factor_gradients = np.array(
            [sum_by_feature(weighted_errors * total[rows.row]) for total in factor_sums]
        )
        factor_gradients -= self.factors * sum_by_feature(weighted_errors * rows.value)
        return (
            errors.sum(keepdims=True),
            sum_by_feature(weighted_errors),
            factor_gradients,
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        def dot_by_row(parameters: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.row, parameters[rows.feature] * values, rows.size)

        factor_sums = np.array(
            [dot_by_row(factor, rows.value) for factor in self.factors]
        )
        sum_of_squares = dot_by_row(
            np.square(self.factors).sum(axis=0), np.square(rows.value)
        )
        interactions = (np.square(factor_sums).sum(axis=0) - sum_of_squares) / 2
        logits = self.bias + dot_by_row(self.weights, rows.value) + interactions
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_factorisation_machine(
    get_rows: Callable[[np.ndarray], SparseRows],
    labels: np.ndarray,
    num_features: int,
    rank: int = 8,
    epochs: int = 3,
    seed: int = 0,
) -> FactorisationMachine:
    """Minimise the L2-regularised log loss using mini-batch Adam with learning rate decay.

    `get_rows` returns the rows at the given indices, so only one batch is unpacked at a time. If
    `labels` is empty, all parameters are zero and every predicted probability is 0.5.
    """
    rng = np.random.default_rng(seed)
    factors = rng.normal(0, _INIT_STDDEV if len(labels) else 0, (rank, num_features))
    model = FactorisationMachine(np.zeros(1), np.zeros(num_features), factors)
    num_steps = (
        max(_MIN_STEPS, epochs * len(labels) // _BATCH_ROWS) if len(labels) else 0
    )
    moments = [np.zeros((2, *parameters.shape)) for parameters in model]
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = model.gradients(get_rows(batch_indices), labels[batch_indices])
        step_size = (
            _LEARNING_RATE * (1 - (step - 1) / num_steps) / (1 - _ADAM_BETAS[0] ** step)
        )
        for parameters, gradient, penalty, moment in zip(
            model, gradients, _L2_PENALTIES, moments
        ):
            exp_avg, exp_avg_sq = moment
            gradient += penalty * parameters
            exp_avg += (1 - _ADAM_BETAS[0]) * (gradient - exp_avg)
            exp_avg_sq += (1 - _ADAM_BETAS[1]) * (np.square(gradient) - exp_avg_sq)
            parameters -= (
                step_size
                * exp_avg
                / (np.sqrt(exp_avg_sq / (1 - _ADAM_BETAS[1] ** step)) + _ADAM_EPSILON)
            )
    return model
