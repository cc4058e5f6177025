"""A fitted classifier bundled with its preprocessing, for saving, evaluation, registration and serving."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, get

from trialmill.errors import InputError
from trialmill.functions.values import collection_literal
from trialmill.ml import svm, trees
from trialmill.ml.classifier import Classifier
from trialmill.ml.logistic import Logistic
from trialmill.ml.neighbours import KNeighboursClassifier
from trialmill.ml.preparation import Preparation
from trialmill.ml.training_set import TrainingSet
from trialmill.rules import CANDIDATE_MODELS
from trialmill.runtime import run_concurrently
from trialmill.sources import filesystem, folders

CLASSIFIERS: dict[str, type[Classifier]] = {
    "logistic_regression": Logistic,
    "random_forest": trees.Forest,
    "gradient_boosting": trees.Boosting,
    "svm": svm.KernelSVM,
    "knn": KNeighboursClassifier,
}


@dataclass(frozen=True)
class FitSettings:
    """Configurable training settings. If unset, ``partitions`` is derived from the data size."""

    partitions: int | None = None
    forest_trees: int = trees.FOREST_TREES
    forest_depth: int = trees.FOREST_DEPTH
    boosting_steps: int = trees.BOOSTING_STEPS
    svm_landmarks: int = svm.NUM_LANDMARKS
    svm_iterations: int = svm.MAX_ITERATIONS

    def of(self, name: str) -> dict[str, int]:
        """Return the keyword arguments for the named classifier's ``fit``."""
        return {
            "random_forest": {"trees": self.forest_trees, "depth": self.forest_depth},
            "gradient_boosting": {"steps": self.boosting_steps},
            "svm": {
                "landmark_count": self.svm_landmarks,
                "iterations": self.svm_iterations,
            },
        }.get(name, {})


def index_to_label(classes: list[str], index: Column) -> Column:
    """Map a class index to its label."""
    return get(collection_literal(classes, "array<string>"), index.cast("int"))


@dataclass(frozen=True)
class SeverityModel:
    """Predicts the severity of cases that have the model's feature columns."""

    name: str
    classes: list[str]
    preparation: Preparation
    classifier: Classifier

    @classmethod
    def fit(
        cls, name: str, training_set: TrainingSet, **settings: int
    ) -> "SeverityModel":
        """Fit the named classifier from ``CLASSIFIERS``, forwarding ``settings`` to its ``fit``."""
        return cls(
            name,
            training_set.classes,
            training_set.preparation,
            CLASSIFIERS[name].fit(training_set, **settings),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the highest-scoring class, breaking ties alphabetically."""
        predicted = index_to_label(
            self.classes, array_position("scores", array_max("scores")) - 1
        )
        return (
            self.classifier.score(df, self.preparation)
            .withColumn("predicted", predicted)
            .drop("scores")
        )

    def save(self, spark: SparkSession, folder: str) -> str:
        """Save the model as the new current version in ``folder`` and return that version's path."""
        with folders.new_version(spark, folder) as version_path:
            metadata = {
                "name": self.name,
                "classes": self.classes,
                "preparation": asdict(self.preparation),
                "classifier": self.classifier.save(f"{version_path}/classifier"),
            }
            filesystem.write_text(
                spark, f"{version_path}/model.json", json.dumps(metadata)
            )
        return version_path

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SeverityModel":
        """Load a folder's current model, or a specific version given its path, without refitting."""
        version_path = folders.resolve_current_version(spark, folder)
        if not filesystem.exists(spark, f"{version_path}/model.json"):
            raise InputError(f"There is no saved model in {folder}.")
        metadata = json.loads(filesystem.read_text(spark, f"{version_path}/model.json"))
        classifier = CLASSIFIERS[metadata["name"]].load(
            spark, f"{version_path}/classifier", metadata["classifier"]
        )
        return cls(
            metadata["name"],
            metadata["classes"],
            Preparation(**metadata["preparation"]),
            classifier,
        )


def fit_candidates(
    training_set: TrainingSet,
    names: Sequence[str] = CANDIDATE_MODELS,
    settings: FitSettings = FitSettings(),
    on_fitted: Callable[[SeverityModel], None] = lambda model: None,
) -> list[SeverityModel]:
    """Fit classifiers concurrently on the same training set, calling ``on_fitted`` as each one finishes."""
    if not names or not set(names) <= CLASSIFIERS.keys():
        raise InputError(
            f"Candidates must be among {list(CLASSIFIERS)}, not {list(names)}."
        )

    def fit_candidate(name: str) -> SeverityModel:
        model = SeverityModel.fit(name, training_set, **settings.of(name))
        on_fitted(model)
        return model

    return run_concurrently(
        training_set.spark, [partial(fit_candidate, name) for name in names]
    )
