"""Evaluation metrics and accuracy gate results for models from previous training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trialmill.operators import metrics
from trialmill.plans.evaluation import MODEL_KEYS, publish_metrics
from trialmill.plans.registry import apply_accuracy_gate
from trialmill.queries import tables
from trialmill.rules import MIN_ACCURACY
from trialmill.runtime import scratch_folder
from trialmill.sources.warehouse import Warehouse


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "eval_predictions")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity confusion matrix for each run and model."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), MODEL_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class and aggregate precision, recall, F1 and support for each run and model."""
    return metrics.classification_report(_read_predictions(spark, data_dir), MODEL_KEYS)


def metrics_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's metrics document, read it back and return it with its accuracy and F1 scores."""
    documents_df = publish_metrics(
        _read_predictions(spark, data_dir), scratch_folder(spark, "metrics")
    )
    document = col("document")
    return documents_df.select(
        *MODEL_KEYS,
        document,
        metrics.extract_accuracy(document).alias("accuracy"),
        metrics.extract_f1(document, metrics.MACRO).alias("macro_f1"),
        metrics.extract_f1(document, metrics.WEIGHTED).alias("weighted_f1"),
    )


def accuracy_gate(
    spark: SparkSession, data_dir: str, min_accuracy: float = MIN_ACCURACY
) -> DataFrame:
    """Register models whose published accuracy meets ``min_accuracy`` and return one gate result per model."""
    warehouse = Warehouse.scratch(spark)
    documents_df = publish_metrics(
        _read_predictions(spark, data_dir), warehouse.folder("metrics")
    )
    gate_results_df = apply_accuracy_gate(warehouse, documents_df, min_accuracy)
    return gate_results_df.select(
        *MODEL_KEYS,
        "scored_rows",
        "correct_rows",
        "accuracy",
        "passed",
        "approval_status",
    )


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's most accurate candidate model with its first candidate."""
    return metrics.select_best_candidates(
        _read_predictions(spark, data_dir), ["run_id"]
    )
