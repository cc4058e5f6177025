"""Logistic regression for the bounded training samples of the corpus classifiers."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200
_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format, with the two products needed for fitting: ``matrix @ v`` and ``v @ matrix``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``array @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        """Return a new matrix with ``values`` appended as the last column."""
        num_rows, num_cols = self.shape
        rows = np.append(self.rows, np.arange(num_rows))
        columns = np.append(self.columns, np.full(num_rows, num_cols))
        return SparseMatrix(
            rows, columns, np.append(self.values, values), (num_rows, num_cols + 1)
        )


@dataclass(frozen=True)
class LinearModel:
    """The weights and intercept of a logistic regression model."""

    weights: np.ndarray
    intercept: float

    def margins(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return the log-odds for each row."""
        return features @ self.weights + self.intercept

    def probabilities(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.margins(features))


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from recent steps and their gradient differences."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    labels: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    l2_penalty: float = 1.0,
) -> LinearModel:
    """Minimise the log loss, weighted by ``sample_weight``, plus ``l2_penalty / 2`` times the squared weights.

    The intercept is lightly regularised too, so the fit stays finite with one class and predicts 0.5 with no rows.
    """
    penalties = np.append(np.full(features.shape[1], l2_penalty), 0.01)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ params[:-1] + params[-1]
        errors = sample_weight * (sigmoid(margins) - labels)
        loss = (
            np.sum(sample_weight * (np.logaddexp(0, margins) - labels * margins))
            + penalties @ params**2 / 2
        )
        return loss, np.append(errors @ features, errors.sum()) + penalties * params

    params, history = np.zeros(len(penalties)), []
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        while -(gradient @ step) > _TOLERANCE * max(loss, 1):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        history = [*history[1 - _HISTORY_SIZE :], (step, new_gradient - gradient)]
        params, loss, gradient = params + step, new_loss, new_gradient
    return LinearModel(params[:-1], float(params[-1]))
