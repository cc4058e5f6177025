"""Fit one-vs-one support vector machines for many class pairs together, in a few dozen passes over the data.

Uses Newton's method on a smoothed hinge loss (Chapelle, 2007), shrinking the smoothing width until its effect is
negligible. Each pass recomputes the RBF kernel against the landmarks, since caching it would take 2 kB per row.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from trialmill.ml.arrays import get_nonzero_entries
from trialmill.ml.passes import build_blocks, total
from trialmill.ml.training_set import TrainingSet

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 1_024
CHUNK_VALUES = 2**21
MAX_PAIRS_PER_PASS = 10

# Wide enough that all rows start in the smoothed region, as each has an initial margin violation of 1.
_INITIAL_SMOOTHING_WIDTH = 4.0
_SMOOTHING_SHRINK_FACTOR = 3
# Line search: each pass also evaluates the loss at these fractions of the step, in case the full step overshoots.
_STEP_SIZES = np.array([1, 0.5, 0.25, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-5, 0])


def _chunk_vectors(
    vectors: pa.StructArray, row_tags: np.ndarray, inputs: int
) -> list[tuple[np.ndarray, ...]]:
    """Split vectors into chunks of (row tags, flat indices, values), indexing a matrix with two extra columns."""
    row_indices, feature_indices, values = get_nonzero_entries(vectors)
    chunk_size = max(min(CHUNK_VALUES // inputs, CHUNK_ROWS), 1)
    flat_indices = (row_indices % chunk_size * (inputs + 2) + feature_indices).astype(
        np.int32
    )
    chunk_starts = np.arange(chunk_size, len(row_tags), chunk_size)
    split_indices = np.searchsorted(row_indices, chunk_starts)
    return list(
        zip(
            np.split(row_tags, chunk_starts),
            np.split(flat_indices, split_indices),
            np.split(values, split_indices),
        )
    )


def _chunk_batch(batch: pa.RecordBatch, inputs: int) -> list[tuple[np.ndarray, ...]]:
    return _chunk_vectors(batch["features"], batch["label"].to_numpy(), inputs)


def _build_exponent_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Build the matrix that maps ``[x, ||x||^2, 1]`` to log RBF kernel values, followed by log(1) for the intercept."""
    factors = np.vstack(
        [-2 * landmarks.T, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
    )
    return np.pad(-gamma * factors, ((0, 0), (0, 1)))


def _compute_rbf_kernel(
    exponent_matrix: np.ndarray,
    num_rows: int,
    flat_indices: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    points = np.zeros((num_rows, len(exponent_matrix)))
    points.put(flat_indices, values)
    points[:, -2], points[:, -1] = np.einsum("ij,ij->i", points, points), 1
    log_kernel = points @ exponent_matrix
    return np.exp(log_kernel, out=log_kernel)


def make_kernel_projector(
    landmarks: np.ndarray, gamma: float, weights: np.ndarray
) -> Callable[[pa.StructArray], np.ndarray]:
    """Return a function that multiplies the RBF kernel between unwrapped vectors and the landmarks by ``weights``."""
    exponent_matrix = _build_exponent_matrix(landmarks, gamma)
    num_features = landmarks.shape[1]

    def project(vectors: pa.StructArray) -> np.ndarray:
        projected = np.empty((len(vectors), weights.shape[1]))
        for row_indices, flat_indices, values in _chunk_vectors(
            vectors, np.arange(len(vectors)), num_features
        ):
            projected[row_indices] = (
                _compute_rbf_kernel(
                    exponent_matrix, len(row_indices), flat_indices, values
                )[:, :-1]
                @ weights
            )
        return projected

    return project


def _compute_loss_statistics(
    exponent_matrix: np.ndarray,
    pairs: np.ndarray,
    coefficients: np.ndarray,
    steps: np.ndarray,
    smoothing_widths: np.ndarray,
    chunks: list,
) -> list[np.ndarray]:
    """Return each pair's line search losses, and its smoothing error, negative gradient and Hessian at the full step."""
    num_pairs, num_coefficients = coefficients.shape
    losses = np.zeros((num_pairs, len(_STEP_SIZES)))
    smoothing_errors = np.zeros(num_pairs)
    neg_gradients = np.zeros((num_pairs, num_coefficients))
    hessians = np.zeros((num_pairs, num_coefficients, num_coefficients))
    width = smoothing_widths[:, None, None]
    for labels, flat_indices, values in chunks:
        kernel = _compute_rbf_kernel(exponent_matrix, len(labels), flat_indices, values)
        signs = (labels == pairs[:, :1]).astype(float) - (labels == pairs[:, 1:])
        scores, score_deltas = np.split(np.vstack([coefficients, steps]) @ kernel.T, 2)
        # Place rows of other classes outside the smoothed region, where they contribute zero loss.
        initial_violations = np.where(
            signs == 0, -smoothing_widths[:, None], 1 - signs * scores
        )
        violations = (
            initial_violations[:, None]
            - _STEP_SIZES[:, None] * (signs * score_deltas)[:, None]
        )
        slopes = np.clip(violations / width + 0.5, 0, 1)
        losses += (slopes * (violations + width / 2 * (1 - slopes))).sum(axis=2)
        violation, slope = violations[:, 0], slopes[:, 0]
        smoothing_errors += (np.maximum(violation, 0) - slope * violation).sum(axis=1)
        neg_gradients += (slope * signs) @ kernel
        for hessian, in_smoothed_region in zip(hessians, (slope > 0) & (slope < 1)):
            active_kernel = kernel[in_smoothed_region]
            hessian += active_kernel.T @ active_kernel
    return [losses, smoothing_errors, neg_gradients, hessians / width]


@dataclass
class _SolverState:
    """Newton solver state for one SVM: its coefficients (intercept last) and the step to evaluate in the next pass."""

    pair: tuple[int, int]
    point: np.ndarray
    step: np.ndarray
    width: float = _INITIAL_SMOOTHING_WIDTH
    converged: bool = False

    def advance(
        self,
        losses: np.ndarray,
        smoothing_error: float,
        neg_gradient: np.ndarray,
        hessian: np.ndarray,
        tolerance: float,
    ) -> None:
        candidates = self.point + _STEP_SIZES[:, None] * self.step
        objectives = losses + (candidates[:, :-1] ** 2).sum(axis=1) / 2
        if objectives[0] > objectives[-1] and self.step.any():
            self.step = self.step * _STEP_SIZES[objectives.argmin()]
            return
        self.point = candidates[0]
        descent_direction = neg_gradient - np.append(self.point[:-1], 0)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        self.step = eigenvectors @ (
            descent_direction @ eigenvectors / (np.abs(eigenvalues) + 1)
        )
        predicted_decrease = descent_direction @ self.step
        self.converged = (
            predicted_decrease + smoothing_error <= tolerance * objectives[0]
        )
        if predicted_decrease <= smoothing_error:
            self.width /= _SMOOTHING_SHRINK_FACTOR


def fit_pairwise_svms(
    training: TrainingSet,
    pairs: list[tuple[int, int]],
    landmarks: np.ndarray,
    gamma: float,
    basis: np.ndarray,
    cost: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one SVM per class pair and return the landmark weights (one column per pair) and the intercepts.

    Each SVM minimizes ``cost`` times the summed hinge loss plus half the squared norm of its coefficients in
    ``basis``. The first class in each pair is the positive class.
    """
    augmented_basis = np.pad(basis, (0, 1))
    augmented_basis[-1, -1] = 1
    exponent_matrix = _build_exponent_matrix(landmarks, gamma)
    zeros = np.zeros(augmented_basis.shape[1])
    solvers = [_SolverState(pair, zeros, zeros) for pair in pairs]
    num_columns = len(training.preparation.modes) + len(training.preparation.medians)
    blocks = build_blocks(
        training,
        partial(_chunk_batch, inputs=landmarks.shape[1]),
        row_bytes=12 * num_columns,
    )
    try:
        for start in range(0, len(solvers), MAX_PAIRS_PER_PASS):
            # Allow one extra pass, since the first only computes the initial step.
            for _ in range(max_iterations + 1):
                if not (
                    active_solvers := [
                        solver
                        for solver in solvers[start : start + MAX_PAIRS_PER_PASS]
                        if not solver.converged
                    ]
                ):
                    break
                states = zip(
                    *(
                        (
                            solver.pair,
                            augmented_basis @ solver.point,
                            augmented_basis @ solver.step,
                            solver.width,
                        )
                        for solver in active_solvers
                    )
                )
                loss_stats = total(
                    blocks,
                    partial(
                        _compute_loss_statistics,
                        exponent_matrix,
                        *map(np.array, states),
                    ),
                )
                for solver, losses, smoothing_error, neg_gradient, hessian in zip(
                    active_solvers, *(cost * stat for stat in loss_stats)
                ):
                    solver.advance(
                        losses,
                        smoothing_error,
                        neg_gradient @ augmented_basis,
                        augmented_basis.T @ hessian @ augmented_basis,
                        tolerance,
                    )
    finally:
        blocks.unpersist()
    solution = augmented_basis @ np.array([solver.point for solver in solvers]).T
    return solution[:-1], solution[-1]
