"""Jobs that write metrics documents."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, parse_json

from trialmill.errors import InputError
from trialmill.ml.model import SeverityModel
from trialmill.operators.keyed import first_per_key
from trialmill.operators.metrics import metrics_documents
from trialmill.sources import filesystem, folders

log = logging.getLogger(__name__)

DOCUMENT_NAME = "evaluation.json"
MODEL_KEYS = ("run_id", "model_name")


def evaluate(
    spark: SparkSession, model_folder: str, input_folder: str, output_folder: str
) -> str:
    """Evaluate a saved model on the labelled cases in a CSV folder and return the metrics document's path."""
    model = SeverityModel.load(spark, model_folder)
    results = metrics_documents(
        model.predict(folders.read_cases(spark, input_folder))
    ).collect()
    if not results:
        raise InputError(f"There is no labelled case in {input_folder}.")
    log.info(
        "%s is right on %d of %d cases.",
        model.name,
        results[0].correct_rows,
        results[0].scored_rows,
    )
    with folders.replacing(spark, output_folder, DOCUMENT_NAME) as target:
        filesystem.write_text(spark, f"{target}/{DOCUMENT_NAME}", results[0].document)
    return f"{output_folder}/{DOCUMENT_NAME}"


def read_evaluation(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the latest output of ``evaluate`` as one row with the ``document`` and its ``metrics_path``."""
    path = f"{output_folder}/{DOCUMENT_NAME}"
    return spark.read.text(path).select(
        col("value").alias("document"), lit(path).alias("metrics_path")
    )


def publish_metrics(predictions: DataFrame, folder: str) -> DataFrame:
    """Upsert one metrics document per run and model as JSON Lines, and return all documents in the folder.

    Existing documents with the same run and model are replaced; all others are preserved.
    """
    spark = predictions.sparkSession
    documents = metrics_documents(predictions, MODEL_KEYS)
    if filesystem.exists(spark, folder):
        folders.resume_replacement(spark, folder)
        existing = folders.read_json_lines(spark, folder, documents.schema)
        combined = documents.withColumn("age", lit(0)).union(
            existing.withColumn("age", lit(1))
        )
        documents = first_per_key(combined, MODEL_KEYS, ["age"]).drop("age")
    folders.write_json_lines(
        documents.withColumn("document", parse_json("document")), folder
    )
    return folders.read_json_lines(spark, folder, documents.schema).withColumn(
        "metrics_path", lit(folder)
    )
