"""Feature preprocessing: imputed, one-hot encoded categorical features followed by imputed, unscaled numeric ones."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import CountVectorizerModel, FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit

from trialmill.functions.values import null_if_nan
from trialmill.operators.categories import (
    category_counts,
    infer_column_roles,
    most_frequent_category,
)
from trialmill.operators.medians import exact_medians
from trialmill.rules import LABEL
from trialmill.runtime import run_concurrently
from trialmill.schema import ARRIVAL_COLUMNS, CATEGORICAL_COLUMNS, MEASUREMENTS

# High-cardinality columns with one value per patient rather than a fixed set of categories.
ID_FEATURES = ("patient_id",)
HASH_SLOTS = 4096


@dataclass(frozen=True)
class Features:
    """A model's input columns.

    Categorical columns get one indicator per distinct training value, regardless of cardinality. Only the columns
    named in ``hashed`` use feature hashing, with ``hash_slots`` buckets each.
    """

    categorical: Sequence[str]
    numeric: Sequence[str]
    hashed: Sequence[str] = ()
    hash_slots: int = HASH_SLOTS

    @classmethod
    def declared(cls, df: DataFrame) -> "Features":
        """Select the declared features, including derived ones, that are present in ``df``."""
        columns = set(df.columns)
        categorical = (*CATEGORICAL_COLUMNS, "age_group", "bmi_category")
        numeric = (
            *MEASUREMENTS,
            "enrollment_days",
            "high_biomarker",
            "high_dosage",
            "critical_event",
        )
        return cls(
            [name for name in categorical if name in columns],
            [name for name in numeric if name in columns],
        )

    @classmethod
    def all_columns(
        cls, df: DataFrame, hashed_cols: Sequence[str] = ID_FEATURES
    ) -> "Features":
        """Select every column except the label and the row ID columns."""
        return cls(*infer_column_roles(df.drop(LABEL, *ARRIVAL_COLUMNS)), hashed_cols)


@dataclass(frozen=True)
class Preparation:
    """Imputation values and encodings fitted on the training data. Columns with only missing values are excluded."""

    modes: dict[str, str]
    vocabularies: dict[str, list[str]]
    hash_slots: dict[str, int]
    medians: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Features) -> "Preparation":
        encodings, medians = run_concurrently(
            train_df.sparkSession,
            [
                partial(_fit_category_encodings, train_df, features),
                partial(exact_medians, train_df, features.numeric),
            ],
        )
        return cls(*encodings, medians)

    @property
    def features(self) -> Features:
        return Features(list(self.modes), list(self.medians))

    @property
    def indicators(self) -> list[str]:
        """The one-hot feature names, formatted as ``column=value``."""
        return [
            f"{name}={value}"
            for name, values in self.vocabularies.items()
            for value in values
        ]

    @property
    def terms(self) -> list[str]:
        """The feature names, in feature vector order."""
        hashed_names = [
            f"{name}#{slot}"
            for name, num_slots in self.hash_slots.items()
            for slot in range(num_slots)
        ]
        return [*self.indicators, *hashed_names, *self.medians]

    def filled(self, name: str) -> Column:
        """Impute a feature's missing values with its median (numeric) or mode (categorical)."""
        if name in self.medians:
            return coalesce(null_if_nan(col(name)), lit(self.medians[name]))
        return coalesce(col(name).cast("string"), lit(self.modes[name]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Categories unseen in training are one-hot encoded as all zeros."""
        prepared_df = df.withColumns(
            {f"_{name}": self.filled(name) for name in (*self.modes, *self.medians)}
        )
        input_cols = []
        if self.vocabularies:
            tokens = array(
                *(concat(lit(f"{name}="), f"_{name}") for name in self.vocabularies)
            )
            encoder = CountVectorizerModel.from_vocabulary(
                self.indicators, "_categories", "_indicators"
            )
            prepared_df = encoder.transform(
                prepared_df.withColumn("_categories", tokens)
            )
            input_cols.append("_indicators")
        for name, num_slots in self.hash_slots.items():
            input_cols.append(f"_{name}_slots")
            prepared_df = FeatureHasher(
                numFeatures=num_slots, inputCols=[f"_{name}"], outputCol=input_cols[-1]
            ).transform(prepared_df)
        input_cols += [f"_{name}" for name in self.medians]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(prepared_df)
        # Drop the binary attribute metadata, which would make tree models use their much slower categorical code path.
        metadata = {"ml_attr": {"num_attrs": len(self.terms)}}
        return assembled_df.select(
            *df.columns, col("features").alias("features", metadata=metadata)
        )


def _fit_category_encodings(
    train_df: DataFrame, features: Features
) -> tuple[dict[str, str], dict[str, list[str]], dict[str, int]]:
    """Return each categorical column's mode, and either its vocabulary or its number of hash buckets."""
    hashed_cols = [name for name in features.categorical if name in features.hashed]
    one_hot_cols = [name for name in features.categorical if name not in hashed_cols]
    modes, vocabularies = {}, {}
    if one_hot_cols:
        for name, value, _ in sorted(
            category_counts(train_df, one_hot_cols).collect(),
            key=lambda row: (-row[2], row[1]),
        ):
            modes.setdefault(name, value)
            vocabularies.setdefault(name, []).append(value)
    if hashed_cols:
        modes |= dict(
            category_counts(train_df, hashed_cols)
            .groupBy("feature")
            .agg(most_frequent_category())
            .collect()
        )
    return (
        {name: modes[name] for name in features.categorical if name in modes},
        {name: sorted(vocabularies[name]) for name in one_hot_cols if name in modes},
        {name: features.hash_slots for name in hashed_cols if name in modes},
    )
