"""The interface for candidate classifiers, and helpers for those backed by Spark ML models."""

from collections.abc import Sequence
from typing import Any, Protocol, Self, TypeVar

from pyspark import SparkContext
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from trialmill.ml.preparation import Preparation
from trialmill.ml.training_set import TrainingSet, nominal_label

Model = TypeVar("Model", bound=JavaModel)


class Classifier(Protocol):
    """A fitted candidate classifier."""

    @classmethod
    def fit(cls, training: TrainingSet) -> Self: ...

    def score(self, cases: DataFrame, preparation: Preparation) -> DataFrame:
        """Add per-class ``scores``, highest for the predicted class, and ``probabilities`` if supported."""

    def save(self, folder: str) -> dict[str, Any]:
        """Write large artifacts under ``folder`` and return the remaining state as JSON-serializable values."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self: ...


def with_one_vs_rest_label(features_df: DataFrame, class_index: int) -> DataFrame:
    """Return the feature vectors with a binary label that is 1 for the given class."""
    return features_df.select("features", nominal_label(col("label") == class_index, 2))


def with_raw_outputs(
    features_df: DataFrame, models: Sequence[Transformer]
) -> tuple[DataFrame, list[Column]]:
    """Apply several Spark ML classifiers in one pass, returning the DataFrame and each model's raw score column."""
    for model_index, model in enumerate(models):
        raw_scores = vector_to_array("rawPrediction").alias(f"_raw_{model_index}")
        features_df = model.transform(features_df).select(
            *features_df.columns, raw_scores
        )
    return features_df, [
        col(f"_raw_{model_index}") for model_index in range(len(models))
    ]


def detach_summary(model: Model) -> Model:
    """Detach the training summary from a newly fitted model.

    A binary classification summary references the session, which Spark 4.1 cannot serialize for tasks once the
    session has observed metrics.
    """
    model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    return model
