"""Cumulative-link ordinal regression on sparse features (McCullagh, JRSS B 1980).

P(grade > k) = sigmoid(x . weights - thresholds[k]), with one weight vector shared by all grades.
"""

from typing import NamedTuple

import numpy as np

N_STEPS = 600


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """Weights shared by all grades, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, n_grades: int, ridge: float
) -> OrdinalModel:
    """Fit grades 0 to `n_grades` - 1 by maximum likelihood with L2 penalty `ridge` / 2 * ||w||^2.

    The parameters are the weights, the first threshold and the log gaps between thresholds, which
    keeps the thresholds ordered. Each parameter has its own step size, which grows while its
    gradient keeps the same sign (Rprop), so rare and common features converge at similar rates.
    """
    n_weights = features.shape[1]
    parameters = np.zeros(n_weights + n_grades - 1)
    step_sizes = np.full_like(parameters, 0.1)
    prev_signs = np.zeros_like(parameters)
    for _ in range(N_STEPS):
        signs = np.sign(_compute_gradient(parameters, features, grades, ridge))
        agreement = signs * prev_signs
        step_sizes = np.clip(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1),
            1e-9,
            1,
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        parameters -= prev_signs * step_sizes
    return _unpack_model(parameters, n_weights)


def _unpack_model(parameters: np.ndarray, n_weights: int) -> OrdinalModel:
    weights, first_threshold, log_gaps = np.split(
        parameters, [n_weights, n_weights + 1]
    )
    return OrdinalModel(
        weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))
    )


def _compute_gradient(
    parameters: np.ndarray, features: SparseRows, grades: np.ndarray, ridge: float
) -> np.ndarray:
    weights, thresholds = _unpack_model(parameters, features.shape[1])
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    p_below = _sigmoid(bounds[grades] - scores)
    p_above = _sigmoid(scores - bounds[grades + 1])
    gaps = np.diff(bounds)
    gap_term = (np.exp(-gaps) / -np.expm1(-gaps))[grades]

    grad_lower = np.bincount(grades, p_below + gap_term, len(bounds))
    neg_grad_upper = np.bincount(grades + 1, p_above + gap_term, len(bounds))
    grad_suffix_sums = np.cumsum((grad_lower - neg_grad_upper)[-2:0:-1])[::-1]
    grad_thresholds = grad_suffix_sums * np.append(1, gaps[1:-1])
    # The L2 penalty also keeps the thresholds finite when a grade has no training examples.
    grad_weights = features.transposed().times(p_above - p_below)
    return np.append(grad_weights, grad_thresholds) + ridge * parameters


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
