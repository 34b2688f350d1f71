"""Logistic regression on a sparse matrix that fits in memory."""

from collections import deque
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix with `n_rows` rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float = 1.0

    @classmethod
    def of_dense(cls, matrix: np.ndarray) -> "SparseRows":
        """Convert a dense matrix, storing every entry, including zeros."""
        rows, columns = np.indices(matrix.shape).reshape(2, -1)
        return cls(len(matrix), rows, columns, matrix.ravel())

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit(
    matrix: SparseRows, labels: np.ndarray, initial_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize log loss with an L2 `penalty`, using L-BFGS.

    The loss is convex. Optimization starts from `initial_weights` and stops once the improvement
    from a step falls within the tolerance.
    """

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = matrix.times(weights)
        loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
        errors = (sigmoid(log_odds) - labels)[matrix.rows] * matrix.values
        gradient = np.bincount(matrix.columns, errors, len(weights))
        return loss + penalty * weights @ weights / 2, gradient + penalty * weights

    weights, (loss, gradient) = initial_weights, loss_and_gradient(initial_weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + gradient @ step / 1e4:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * max(loss, 1):
            return weights + step
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        gradient = gradient + step * (
            alphas.pop() - grad_diff @ gradient / (step @ grad_diff)
        )
    return gradient
