"""Batch scoring of logged requests, record files and ungraded events in the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_list, size, sort_array, struct

from trialmill.functions.risk import build_risk_features
from trialmill.ml.model import SeverityModel
from trialmill.ml.training_set import TrainingSet
from trialmill.operators.cleaning import FULL, clean_safety, clean_trials
from trialmill.operators.dataset import derive_features, is_labelled, join_enrollments
from trialmill.plans.training import DEPLOYED
from trialmill.runtime import cached, run_concurrently, materialize
from trialmill.schema import ENROLLMENT_KEYS, SAFETY, TRIALS, get_arrival_columns
from trialmill.sources import folders
from trialmill.sources.records import align_file_records, read_records
from trialmill.sources.requests import align_request_records, parse_requests
from trialmill.sources.warehouse import Warehouse

SUGGESTED_GRADES_TABLE = "suggested_grades"


def predict_requests(model: SeverityModel, parsed: DataFrame) -> DataFrame:
    """Return the ``predicted`` class for every record in the accepted requests."""
    features = model.preparation.features
    records = align_request_records(
        parsed, features.categorical, features.numeric, derive=True
    )
    return model.predict(records).select(
        "request_id", "record_no", "received_at", "predicted"
    )


def select_rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the unsupported and malformed requests. Health checks are neither scored nor rejected."""
    return parsed.filter(col("status").isin("unsupported", "malformed")).drop("records")


def build_responses(parsed: DataFrame, predictions: DataFrame) -> DataFrame:
    """Collect each accepted request's ``predictions`` in record order. The request body bounds the array's size."""
    sorted_predictions = sort_array(collect_list(struct("record_no", "predicted")))[
        "predicted"
    ]
    responses = predictions.groupBy("request_id").agg(
        sorted_predictions.alias("predictions")
    )
    empty_responses = parsed.filter(size("records") == 0).select(
        "request_id", array().cast("array<string>")
    )
    return responses.union(empty_responses)


def score_requests(
    requests: DataFrame, model_folder: str, output_folder: str
) -> DataFrame:
    """Score each distinct request with a saved model and return one row per scored record.

    Overwrites the ``responses`` and ``refused`` JSON Lines outputs in the output folder.
    """
    model = SeverityModel.load(requests.sparkSession, model_folder)
    with cached(parse_requests(requests)) as parsed:
        predictions = materialize(predict_requests(model, parsed))
        run_concurrently(
            requests.sparkSession,
            [
                lambda: folders.write_json_lines(
                    build_responses(parsed, predictions), f"{output_folder}/responses"
                ),
                lambda: folders.write_json_lines(
                    select_rejected_requests(parsed), f"{output_folder}/refused"
                ),
            ],
        )
    return predictions


def read_responses(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the latest responses written by ``score_requests``."""
    return folders.read_json_lines(
        spark,
        f"{output_folder}/responses",
        "request_id bigint, predictions array<string>",
    )


def score_files(
    spark: SparkSession,
    model_folder: str,
    path: str,
    file_format: str,
    output_folder: str,
    id_field: str = "case_id",
) -> DataFrame:
    """Score a CSV or JSON file or folder with a saved model and return each record's features and prediction.

    Overwrites the ``predictions`` and ``quarantine`` JSON Lines outputs in the output folder. Each record is
    identified by its source file, its position in that file, and its ``id_field`` if present.
    """
    records = read_records(spark, path, file_format)
    model = SeverityModel.load(spark, model_folder)
    features = model.preparation.features
    with cached(records):
        cases = align_file_records(
            records, features.categorical, features.numeric, id_field
        )
        scored = materialize(model.predict(cases).select(*cases.columns, "predicted"))
        folders.write_json_lines(
            records.dropna(subset="problem").drop("record"),
            f"{output_folder}/quarantine",
        )
    predictions = scored.select("file_id", "record_no", "record_id", "predicted")
    folders.write_json_lines(predictions, f"{output_folder}/predictions")
    return scored


def suggest_grades(warehouse: Warehouse, model_folder: str) -> DataFrame:
    """Train on the store's graded events and predict a severity for enrolled events without a valid one.

    Saves the model and overwrites the ``suggested_grades`` table with the predictions. Stored severities are unchanged.
    """
    spark = warehouse.spark
    trials = warehouse.store(TRIALS).read()
    events = warehouse.store(SAFETY).read()
    joined = materialize(
        join_enrollments(clean_safety(events, FULL), clean_trials(trials, FULL))
    )
    model_path = SeverityModel.fit(
        DEPLOYED, TrainingSet.prepare(derive_features(joined, FULL))
    ).save(spark, model_folder)
    scored = SeverityModel.load(spark, model_path).predict(
        joined.filter(~is_labelled()).withColumns(build_risk_features())
    )
    output_columns = [
        *ENROLLMENT_KEYS,
        "event_type",
        "severity",
        "enrollment_days",
        *FULL.features,
        "predicted",
    ]
    return warehouse.table(SUGGESTED_GRADES_TABLE).replace(
        scored.select(*get_arrival_columns(joined), *output_columns)
    )
