"""Class-balanced multinomial logistic regression, the model that is deployed by default."""

from dataclasses import dataclass
from typing import Any, Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trialmill.ml.classifier import detach_summary
from trialmill.ml.preparation import Preparation
from trialmill.ml.training_set import TrainingSet
from trialmill.rules import LABEL

MAX_ITERATIONS = 1500
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Logistic:
    """Logistic regression minimizing ``objective``: total weighted loss plus half the squared coefficient norm."""

    model: LogisticRegressionModel
    objective: float

    @classmethod
    def fit(cls, training: TrainingSet) -> Self:
        features_df = training.vectors
        # Spark averages the loss, so the L2 penalty is divided by the number of rows too.
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1 / training.size,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        )
        model = estimator.fit(features_df)
        objective = model.summary.objectiveHistory[-1] * training.size
        return cls(detach_summary(model), objective)

    def score(self, cases: DataFrame, preparation: Preparation) -> DataFrame:
        predictions_df = self.model.transform(preparation.transform(cases))
        scores_df = predictions_df.select(
            *cases.columns, vector_to_array("probability").alias("scores")
        )
        return scores_df.withColumn("probabilities", col("scores"))

    def coefficients(self, training: TrainingSet) -> DataFrame:
        """Return the ``coefficient`` for each class and ``term``, along with the final training ``objective``."""
        terms = [*training.preparation.terms, "intercept"]
        class_params = zip(
            training.classes,
            self.model.coefficientMatrix.toArray(),
            self.model.interceptVector.toArray(),
        )
        rows = [
            {LABEL: class_name, "term": term, "coefficient": float(value)}
            for class_name, weights, intercept in class_params
            for term, value in zip(terms, (*weights, intercept), strict=True)
        ]
        coefficients_df = training.spark.createDataFrame(pa.Table.from_pylist(rows))
        return coefficients_df.withColumn("objective", lit(self.objective))

    def save(self, folder: str) -> dict[str, Any]:
        self.model.save(folder)
        return {"objective": self.objective}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        return cls(LogisticRegressionModel.load(folder), **state)
