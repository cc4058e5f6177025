"""Queries that train, compare, register and serve severity models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from trialmill.functions.risk import RISK_INPUTS
from trialmill.ml.logistic import Logistic
from trialmill.ml.model import SeverityModel, index_to_label
from trialmill.ml.neighbours import APPROXIMATE_EFFORT, KNeighboursClassifier
from trialmill.ml.preparation import Features
from trialmill.ml.training_set import TrainingSet
from trialmill.operators.labels import filter_labelled
from trialmill.operators.metrics import extract_classification_report
from trialmill.plans import end_to_end, evaluation, scoring, training
from trialmill.plans.inputs import STORE, Source
from trialmill.queries import tables
from trialmill.rules import LABEL
from trialmill.runtime import scratch_folder
from trialmill.schema import ENROLLMENT_KEYS, SAFETY, TRIALS, get_arrival_columns
from trialmill.sources import folders
from trialmill.sources.warehouse import Warehouse


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.prepare(tables.read(spark, data_dir, "train_cases"))


def _predict_test_cases(
    spark: SparkSession, data_dir: str, model_name: str, *columns: str
) -> DataFrame:
    model = SeverityModel.fit(model_name, _load_training_set(spark, data_dir))
    return model.predict(tables.read(spark, data_dir, "test_cases")).select(
        "case_id", LABEL, *columns
    )


def _export_table_to_csv(spark: SparkSession, data_dir: str, table_name: str) -> str:
    output_dir = scratch_folder(spark, table_name)
    folders.write_csv(tables.read(spark, data_dir, table_name), output_dir)
    return output_dir


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the deployed model type on the training cases, save it and return the model directory."""
    model = SeverityModel.fit(training.DEPLOYED, _load_training_set(spark, data_dir))
    return model.save(spark, scratch_folder(spark, "model"))


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and return test predictions with class probabilities."""
    return _predict_test_cases(
        spark, data_dir, "logistic_regression", "predicted", "probabilities"
    )


def logistic_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients per class and term, with the final objective value."""
    training_set = _load_training_set(spark, data_dir)
    return Logistic.fit(training_set).coefficients(training_set)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest and return test predictions."""
    return _predict_test_cases(spark, data_dir, "random_forest", "predicted")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees and return test predictions."""
    return _predict_test_cases(spark, data_dir, "gradient_boosting", "predicted")


def fit_rbf_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an RBF-kernel SVM and return test predictions with class probabilities."""
    return _predict_test_cases(spark, data_dir, "svm", "predicted", "probabilities")


def knn_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test case's exact five nearest training neighbours and their majority-vote prediction."""
    predictions_df = _predict_test_cases(
        spark, data_dir, "knn", "neighbours.case_key", "predicted"
    )
    return predictions_df.withColumnRenamed("case_key", "neighbour_ids")


def approx_nearest_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test case's five approximate nearest training neighbours, pruning unlikely index cells."""
    training_set = _load_training_set(spark, data_dir)
    test_df = tables.read(spark, data_dir, "test_cases")
    neighbours_df = KNeighboursClassifier.fit(training_set).with_neighbours(
        test_df, training_set.preparation, APPROXIMATE_EFFORT
    )
    return neighbours_df.select(
        "case_id", posexplode("neighbours").alias("place", "neighbour")
    ).select(
        "case_id",
        (col("place") + 1).alias("position"),
        col("neighbour.case_key").alias("neighbour_id"),
        index_to_label(training_set.classes, col("neighbour.label")).alias(
            "neighbour_severity"
        ),
        col("neighbour.distance").alias("squared_distance"),
    )


def fit_all_columns_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on all columns, including patient IDs and dates, and return test predictions."""
    train_df = tables.read(spark, data_dir, "train_cases")
    model = SeverityModel.fit(
        "logistic_regression",
        TrainingSet.prepare(train_df, Features.all_columns(train_df)),
    )
    return model.predict(tables.read(spark, data_dir, "test_cases")).select(
        "case_id", LABEL, "predicted"
    )


def train_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all five candidates, reload the saved model and return its predictions on the training cases."""
    train_dir = _export_table_to_csv(spark, data_dir, "train_cases")
    model_dir = scratch_folder(spark, "model")
    training.train(spark, train_dir, model_dir)
    model = SeverityModel.load(spark, model_dir)
    predictions_df = model.predict(
        filter_labelled(tables.read(spark, data_dir, "train_cases"))
    )
    return predictions_df.select(
        "case_id", LABEL, lit(model.name).alias("model_name"), "predicted"
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a saved model on the test cases and return the classification report from its metrics document."""
    output_dir = scratch_folder(spark, "metrics")
    evaluation.evaluate(
        spark,
        train_and_save_model(spark, data_dir),
        _export_table_to_csv(spark, data_dir, "test_cases"),
        output_dir,
    )
    return extract_classification_report(evaluation.read_evaluation(spark, output_dir))


def _get_run_predictions(spark: SparkSession, run: training.Retraining) -> DataFrame:
    cases_df = run.cases(spark)
    gate_columns = lit(run.accuracy).alias("accuracy"), lit(run.registered).alias(
        "registered"
    )
    return cases_df.select(
        *get_arrival_columns(cases_df), LABEL, "split", "predicted", *gate_columns
    )


def train_and_register_from_psa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from the PSA tables and return each case with its split, prediction and the accuracy gate result."""
    warehouse = tables.create_sandbox(
        spark, data_dir, link=("psa_trials", "psa_safety")
    )
    return _get_run_predictions(
        spark, training.retrain_from_store(warehouse, "from_store")
    )


def train_and_register_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from the source files and return each case with its split, prediction and the accuracy gate result."""
    trials, safety = (
        tables.build_file_source(spark, data_dir, feed) for feed in (TRIALS, SAFETY)
    )
    return _get_run_predictions(
        spark,
        training.retrain_from_sources(
            Warehouse.scratch(spark), "from_files", trials, safety
        ),
    )


def run_model_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all five candidates on the full dataset, save the best and return one row per candidate."""
    warehouse = tables.create_sandbox(
        spark, data_dir, link=("psa_trials", "psa_safety")
    )
    sources = Source(STORE, "csv"), Source(STORE, "json")
    return training.run_experiment(warehouse, *sources, warehouse.folder("experiment"))


def score_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the logged requests with a saved model and return one row per scored record."""
    requests_df = tables.read(spark, data_dir, "score_requests")
    scored_df = scoring.score_requests(
        requests_df,
        train_and_save_model(spark, data_dir),
        scratch_folder(spark, "scores"),
    )
    return scored_df.drop("received_at")


def score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run batch scoring and return the response written for each accepted request, with predictions in record order."""
    output_dir = scratch_folder(spark, "scores")
    scoring.score_requests(
        tables.read(spark, data_dir, "score_requests"),
        train_and_save_model(spark, data_dir),
        output_dir,
    )
    return scoring.read_responses(spark, output_dir)


def score_ungraded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the severity of each PSA event that has a matching enrollment but no valid severity label."""
    warehouse = tables.create_sandbox(
        spark, data_dir, link=("psa_trials", "psa_safety")
    )
    event_columns = [
        "event_id",
        *ENROLLMENT_KEYS,
        "event_type",
        LABEL,
        "enrollment_days",
    ]
    return scoring.suggest_grades(warehouse, warehouse.folder("model")).select(
        *event_columns, *RISK_INPUTS, "predicted"
    )


def files_to_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (land, ingest, retrain, gate, score) and return each scored record with the gate result."""
    warehouse = tables.create_sandbox(
        spark, data_dir, copy=("stg_trials", "stg_safety", "psa_trials", "psa_safety")
    )
    trial_files, safety_files = (
        tables.deliveries(spark, data_dir, feed) for feed in (TRIALS, SAFETY)
    )
    requests_df = tables.read(spark, data_dir, "score_requests")
    return end_to_end.run_all(
        warehouse, "all_jobs", trial_files, safety_files, requests_df
    )
