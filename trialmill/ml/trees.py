"""Tree ensembles: a class-balanced random forest and gradient-boosted trees."""

import operator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any, ClassVar, Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from trialmill.ml.boosting import BoostedTrees
from trialmill.ml.classifier import with_raw_outputs, detach_summary
from trialmill.ml.forest import BinnedForest
from trialmill.ml.preparation import Preparation
from trialmill.ml.training_set import TrainingSet
from trialmill.rules import SEED
from trialmill.runtime import run_concurrently, rebalance_partitions

FOREST_TREES = 300
FOREST_DEPTH = 12
TREES_PER_SUBFOREST = 30
MAX_GROVE_ROWS = 100_000

BOOSTING_STEPS = 100
BOOSTING_LEARNING_RATE = 0.1
BOOSTING_DEPTH = 3


@dataclass(frozen=True)
class _Ensemble:
    """Spark ML models of the same type that are fitted concurrently and whose predictions are combined."""

    member_type: ClassVar[type]
    members: list[Any]

    def combine(self, outputs: list[Column]) -> list[Column]:
        """Combine the members' raw outputs into one score per class."""
        raise NotImplementedError

    def score(self, df: DataFrame, preparation: Preparation) -> DataFrame:
        scored_df, outputs = with_raw_outputs(preparation.transform(df), self.members)
        return scored_df.select(
            *df.columns, array(*self.combine(outputs)).alias("scores")
        )

    def save(self, folder: str) -> dict[str, Any]:
        for index, member in enumerate(self.members):
            member.save(f"{folder}/{index}")
        return {"members": len(self.members)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict[str, Any]) -> Self:
        return cls(
            [
                cls.member_type.load(f"{folder}/{index}")
                for index in range(state["members"])
            ]
        )


class Forest(_Ensemble):
    """A random forest trained as independently seeded subforests.

    The trees are independent, so model quality matches that of a single fit. Fitting subforests concurrently keeps
    the executors busy while one of them does driver-side work between passes. If the data is large enough to
    saturate the cluster, the subforests are fitted sequentially, with the same result.

    Spark ML looks up nodes one row and one tree at a time, which is too slow above ``MAX_GROVE_ROWS``. Larger inputs
    use ``BinnedForest``, which fits the same number of trees by the same rules on all rows, with its own sampling.
    """

    member_type = RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        trees: int = FOREST_TREES,
        depth: int = FOREST_DEPTH,
    ) -> Self | BinnedForest:
        if training_set.size > MAX_GROVE_ROWS and trees > 0 and depth > 0:
            return BinnedForest.fit(training_set, trees, depth)

        def fit_subforest(tree_offset: int) -> RandomForestClassificationModel:
            estimator = RandomForestClassifier(
                numTrees=min(TREES_PER_SUBFOREST, trees - tree_offset),
                maxDepth=depth,
                weightCol="weight",
                # Spark adds the partition index to the seed, so subforest seeds must be spaced far apart.
                seed=SEED + tree_offset * 2**20,
                cacheNodeIds=True,
                checkpointInterval=-1,
            )
            return detach_summary(estimator.fit(training_set.vectors))

        fit_tasks = [
            partial(fit_subforest, offset)
            for offset in range(0, trees, TREES_PER_SUBFOREST)
        ]
        return cls(
            run_concurrently(training_set.spark, fit_tasks, training_set.fits_at_once)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> Self | BinnedForest:
        return (super() if "members" in state else BinnedForest).load(
            spark, folder, state
        )

    def score(self, df: DataFrame, preparation: Preparation) -> DataFrame:
        return super().score(rebalance_partitions(df), preparation)

    def combine(self, outputs: list[Column]) -> list[Column]:
        class_indices = range(self.members[0].numClasses)
        return [
            reduce(operator.add, (votes[index] for votes in outputs))
            for index in class_indices
        ]


class Boosting(_Ensemble):
    """One-vs-rest gradient-boosted trees. Also loads ensembles saved as one Spark ML model per class."""

    member_type = GBTClassificationModel

    @classmethod
    def fit(
        cls, training_set: TrainingSet, steps: int = BOOSTING_STEPS
    ) -> BoostedTrees:
        return BoostedTrees.fit(
            training_set, steps, BOOSTING_LEARNING_RATE, BOOSTING_DEPTH
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, state: dict[str, Any]
    ) -> Self | BoostedTrees:
        return (super() if "members" in state else BoostedTrees).load(
            spark, folder, state
        )

    def combine(self, outputs: list[Column]) -> list[Column]:
        return [margins[1] for margins in outputs]
