"""Queries that profile, impute and encode the features of labelled cases."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from trialmill.functions.values import null_if_nan
from trialmill.ml.preparation import Features, Preparation
from trialmill.operators import categories, labels, medians
from trialmill.operators.split import TEST, TRAIN
from trialmill.queries import tables
from trialmill.rules import LABEL
from trialmill.schema import CATEGORICAL_COLUMNS, MEASUREMENTS


def _read_training_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.filter_labelled(tables.read(spark, data_dir, "train_cases"))


def _read_all_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = (
        tables.read(spark, data_dir, f"{split_name}_cases").withColumn(
            "split", lit(split_name)
        )
        for split_name in (TRAIN, TEST)
    )
    return train_df.union(test_df)


def profile_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training column's role, missing value count and encoded width."""
    return categories.profile_columns(
        _read_training_cases(spark, data_dir).drop("case_id", LABEL)
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training case with its balanced class weight."""
    return labels.with_class_weights(
        tables.read(spark, data_dir, "train_cases").select("case_id", LABEL)
    )


def impute_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in all cases with the training mode."""
    fill_values = categories.modes(
        categories.category_counts(
            _read_training_cases(spark, data_dir), CATEGORICAL_COLUMNS
        )
    )
    return categories.fill_categories(
        _read_all_cases(spark, data_dir), fill_values
    ).select("split", "case_id", *CATEGORICAL_COLUMNS)


def impute_missing_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in all cases with the exact training median."""
    fill_values = medians.exact_medians(
        _read_training_cases(spark, data_dir), MEASUREMENTS
    )
    imputed_columns = (
        coalesce(null_if_nan(col(name)), lit(fill_values.get(name))).alias(name)
        for name in MEASUREMENTS
    )
    return _read_all_cases(spark, data_dir).select("split", "case_id", *imputed_columns)


def one_hot_encode_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the test cases with the training vocabulary and return the non-zero entries."""
    test_df = tables.read(spark, data_dir, "test_cases")
    entries_df = categories.one_hot_entries(
        _read_training_cases(spark, data_dir), test_df, CATEGORICAL_COLUMNS, ["case_id"]
    )
    return entries_df.select(
        "case_id", "feature", "category", col("position").cast("int")
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the model feature vectors for all cases."""
    preprocessor = Preparation.fit(
        _read_training_cases(spark, data_dir),
        Features(CATEGORICAL_COLUMNS, MEASUREMENTS),
    )
    vectors_df = preprocessor.transform(_read_all_cases(spark, data_dir))
    return vectors_df.select(
        "split", "case_id", LABEL, vector_to_array("features").alias("features")
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test categories that are absent from the training data and therefore ignored by the models."""
    return categories.find_unseen_categories(
        _read_training_cases(spark, data_dir),
        tables.read(spark, data_dir, "test_cases"),
        CATEGORICAL_COLUMNS,
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training medians in a single pass."""
    return medians.approximate_medians(
        _read_training_cases(spark, data_dir), MEASUREMENTS
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality (one-hot width) of each categorical column, overall and per study."""
    train_df = _read_training_cases(spark, data_dir)
    categorical_columns, _ = categories.infer_column_roles(
        train_df.drop("study_id", LABEL)
    )
    return categories.estimate_cardinalities(train_df, categorical_columns)
