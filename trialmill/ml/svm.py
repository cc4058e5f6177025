"""An RBF-kernel support vector classifier that scales linearly with the number of rows.

The kernel is approximated from a few landmark rows (the Nystroem method; Williams and Seeger, 2001), which
makes the problem linear. Predictions use one-vs-one voting, and probabilities are calibrated with a
logistic regression on the SVM margins (Platt scaling; Platt, 1999).
"""

from dataclasses import dataclass, fields
from itertools import combinations
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrow_udf,
    col,
    exp,
    lit,
    transform,
    unwrap_udt,
    xxhash64,
)

from trialmill.ml.hinge import make_kernel_projector, fit_pairwise_svms
from trialmill.ml.preparation import Preparation
from trialmill.ml.training_set import TrainingSet
from trialmill.rules import SEED
from trialmill.runtime import cached

NUM_LANDMARKS = 256
HINGE_LOSS_COST = 1.0
MAX_ITERATIONS = 100
TOLERANCE = 1e-3

# Eigenvalues below this fraction of the largest are discarded as numerical noise.
_EIGENVALUE_CUTOFF = 1e-9


def scale_gamma(vectors_df: DataFrame) -> float:
    """Compute the RBF gamma as ``1 / (num_features * variance)``, using the variance of all feature values."""
    summary = Summarizer.metrics("count", "mean", "normL2").summary(col("features"))
    count, means, norms = vectors_df.agg(summary).collect()[0][0]
    variance = np.mean(norms.toArray() ** 2) / count - np.mean(means.toArray()) ** 2
    return float(1 / (len(means) * variance)) if variance > 0 else 1.0


def compute_whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the matrix that maps landmark similarities to features whose dot product approximates the kernel."""
    squared_distances = np.array(
        [((landmarks - landmark) ** 2).sum(axis=1) for landmark in landmarks]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.exp(-gamma * squared_distances))
    above_cutoff = eigenvalues > eigenvalues[-1] * _EIGENVALUE_CUTOFF
    return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])


def kernel_projection(
    landmarks: np.ndarray, gamma: float, weights: np.ndarray
) -> Column:
    """Return each row's kernel similarities to the landmarks, multiplied by the ``weights`` matrix."""
    projector = make_kernel_projector(landmarks, gamma, weights)

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        projections = projector(vectors)
        # Similarities are undefined for infinite inputs; convert the resulting NaNs to null.
        values = pa.array(projections.ravel(), from_pandas=True)
        return pa.ListArray.from_arrays(
            np.arange(0, projections.size + 1, projections.shape[1], dtype=np.int32),
            values,
        )

    return project(unwrap_udt("features"))


def _get_class_pairs(num_classes: int) -> list[tuple[int, int]]:
    return list(combinations(range(num_classes), 2))


def _get_regularization_params(row_count: int) -> dict[str, Any]:
    """Return Spark ML params for the objective ``C * sum(loss) + ||w||^2 / 2`` on unstandardized coefficients."""
    return {
        "regParam": 1 / (HINGE_LOSS_COST * row_count),
        "standardization": False,
        "tol": TOLERANCE,
    }


@dataclass(frozen=True)
class KernelSVM:
    """One-vs-one SVMs, each a weighted sum of kernels centred on the landmarks, with probability calibration."""

    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    calibration: np.ndarray
    calibration_intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        landmark_count: int = NUM_LANDMARKS,
        iterations: int = MAX_ITERATIONS,
    ) -> Self:
        """Fit one SVM per class pair, stopping each at convergence or after ``iterations``, then calibrate."""
        gamma = scale_gamma(training_set.vectors)
        sampled_rows = training_set.vectors.orderBy(
            xxhash64(lit(SEED), "case_key")
        ).take(landmark_count)
        landmarks = np.array([row.features.toArray() for row in sampled_rows])
        basis = compute_whitening_matrix(landmarks, gamma)
        pairs = _get_class_pairs(len(training_set.classes))
        weights, intercepts = fit_pairwise_svms(
            training_set,
            pairs,
            landmarks,
            gamma,
            basis,
            HINGE_LOSS_COST,
            TOLERANCE,
            iterations,
        )

        projected_df = training_set.vectors.select(
            "label", kernel_projection(landmarks, gamma, weights).alias("sums")
        )
        margins = array(
            *(
                col("sums")[index] + intercept
                for index, intercept in enumerate(intercepts.tolist())
            )
        )
        with cached(projected_df):
            margins_df = projected_df.select(
                "label", array_to_vector(margins).alias("features")
            )
            platt_model = LogisticRegression(
                family="multinomial", **_get_regularization_params(training_set.size)
            ).fit(margins_df)

        calibration = (
            platt_model.coefficientMatrix.toArray(),
            platt_model.interceptVector.toArray(),
        )
        return cls(gamma, landmarks, weights, intercepts, *calibration)

    def score(self, df: DataFrame, preparation: Preparation) -> DataFrame:
        projections = kernel_projection(self.landmarks, float(self.gamma), self.weights)
        margins = [
            col("_sums")[index] + intercept
            for index, intercept in enumerate(self.intercepts.tolist())
        ]
        logits = [
            sum(
                (margin * weight for margin, weight in zip(margins, weights)), intercept
            )
            for weights, intercept in zip(
                self.calibration.tolist(), self.calibration_intercepts.tolist()
            )
        ]
        exp_logits = transform(
            "_logits", lambda logit: exp(logit - array_max("_logits"))
        )
        normalizer = aggregate("_odds", lit(0.0), lambda acc, x: acc + x)
        # The probability term is always smaller than one vote, so it only breaks ties.
        scores = [col("probabilities")[index] / 2 for index in range(len(logits))]
        for (positive_class, negative_class), margin in zip(
            _get_class_pairs(len(scores)), margins, strict=True
        ):
            scores[positive_class] += (margin >= 0).cast("int")
            scores[negative_class] += (margin < 0).cast("int")
        return (
            preparation.transform(df)
            .withColumn("_sums", projections)
            .withColumn("_logits", array(*logits))
            .withColumn("_odds", exp_logits)
            .withColumn(
                "probabilities", transform("_odds", lambda value: value / normalizer)
            )
            .select(*df.columns, array(*scores).alias("scores"), "probabilities")
        )

    def save(self, folder: str) -> dict[str, Any]:
        return {
            field.name: np.asarray(getattr(self, field.name)).tolist()
            for field in fields(self)
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        return cls(**{name: np.array(value) for name, value in state.items()})
