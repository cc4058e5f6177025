"""Tests for training, evaluation, the accuracy gate, scoring, and the jobs that chain them."""

import json
from unittest.mock import patch

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    collect_sorted_column,
    make_df,
    run_sql,
)
from trialmill.errors import InputError
from trialmill.functions.risk import build_risk_features
from trialmill.ml.model import SeverityModel
from trialmill.plans import evaluation, scoring
from trialmill.plans.registry import apply_accuracy_gate, get_registry_table
from trialmill.queries import files, metrics, models, quality_sql, streams, tables
from trialmill.rules import CANDIDATE_MODELS, SEVERITIES
from trialmill.schema import PREDICTION_SCHEMA, REQUEST_SCHEMA
from trialmill.sources import folders
from trialmill.sources.requests import parse_requests


def predictions(spark, correct_counts: dict[str, int]):
    rows = [
        (0, "run", model_name, "Mild", "Mild" if i < num_correct else "Severe")
        for model_name, num_correct in correct_counts.items()
        for i in range(20)
    ]
    return make_df(spark, PREDICTION_SCHEMA, rows)


def accuracy_gain_over_baseline(pdf) -> float:
    return (pdf.severity == pdf.predicted).mean() - pdf.severity.value_counts(
        normalize=True
    ).max()


def test_metrics_documents_contain_classification_report(spark, medium_data):
    report_rows = metrics.classification_report(spark, medium_data).collect()
    documents = metrics.metrics_documents(spark, medium_data).collect()
    assert sorted(row[:2] for row in documents) == sorted(
        {entry[:2] for entry in report_rows}
    )
    for row in documents:
        report = {
            entry.label: pytest.approx(
                dict(zip(("precision", "recall", "f1-score", "support"), entry[4:])),
                rel=1e-12,
            )
            for entry in report_rows
            if entry[:2] == row[:2]
        }
        expected = {
            "accuracy": {"value": row.accuracy},
            "classification_report": report | {"accuracy": row.accuracy},
        }
        assert json.loads(row.document) == {"classification_metrics": expected}
        macro_avg, weighted_avg = (
            report[name].expected for name in ("macro avg", "weighted avg")
        )
        assert row[3:] == pytest.approx(
            (weighted_avg["recall"], macro_avg["f1-score"], weighted_avg["f1-score"])
        )


def test_accuracy_gate_is_inclusive_uses_latest_metrics_and_registers_once(
    spark, warehouse, tmp_path
):
    def run_gate(correct_counts, **options):
        metrics_df = evaluation.publish_metrics(
            predictions(spark, correct_counts), str(tmp_path)
        )
        return sorted(
            apply_accuracy_gate(warehouse, metrics_df, **options)
            .select("model_name", "passed")
            .collect()
        )

    assert run_gate({"knn": 17, "svm": 16}) == [("knn", True), ("svm", False)]
    assert collect_sorted_column(
        get_registry_table(warehouse).read(), "model_name"
    ) == ["knn"]
    assert run_gate({"svm": 18}) == [("knn", True), ("svm", True)]
    assert run_gate({}, min_accuracy=0.9) == [("knn", False), ("svm", True)]
    assert collect_sorted_column(
        get_registry_table(warehouse).read(), "model_name"
    ) == ["knn", "svm"]
    assert set(
        collect_sorted_column(get_registry_table(warehouse).read(), "approval_status")
    ) == {"PendingManualApproval"}


def test_training_fits_all_candidates_and_saves_the_first(spark, small_data):
    with patch.object(SeverityModel, "fit", wraps=SeverityModel.fit) as fit_spy:
        scored_pdf = (
            models.train_severity_model(spark, small_data).toArrow().to_pandas()
        )
    assert sorted(call.args[0] for call in fit_spy.call_args_list) == sorted(
        CANDIDATE_MODELS
    )
    assert set(scored_pdf.model_name) == {"logistic_regression"}
    assert accuracy_gain_over_baseline(scored_pdf) >= 0.15


def test_evaluation_report_matches_saved_model_predictions(spark, medium_data):
    scored_pdf = (
        models.fit_logistic_regression(spark, medium_data)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    report = {
        row.label: row
        for row in models.evaluate_saved_model(spark, medium_data).collect()
    }
    assert {name: row.is_average for name, row in report.items()} == {
        **dict.fromkeys(SEVERITIES, False),
        **dict.fromkeys(("macro avg", "weighted avg"), True),
    }
    for name in SEVERITIES:
        assert report[name].recall_score == pytest.approx(
            (scored_pdf[scored_pdf.severity == name].predicted == name).mean()
        )
        assert report[name].accuracy == pytest.approx(
            (scored_pdf.severity == scored_pdf.predicted).mean()
        )


def test_evaluation_requires_saved_model_and_label_column(
    spark, model_folder, tmp_path
):
    (tmp_path / "test.csv").write_text("age\n1\n")
    with pytest.raises(InputError, match="no saved model"):
        evaluation.evaluate(spark, str(tmp_path), str(tmp_path), str(tmp_path))
    with pytest.raises(InputError, match="no severity column"):
        evaluation.evaluate(spark, model_folder, str(tmp_path), str(tmp_path))


@pytest.mark.parametrize(
    "query", [models.train_and_register_from_psa, models.train_and_register_from_files]
)
def test_retraining_reports_test_set_accuracy(spark, medium_data, query):
    cases_pdf = query(spark, medium_data).toArrow().to_pandas()
    test_pdf = cases_pdf[cases_pdf.split == "test"]
    accuracy = (test_pdf.severity == test_pdf.predicted).mean()
    assert (
        len(test_pdf)
        == test_pdf.predicted.count()
        == cases_pdf.predicted.count()
        == -(-3 * len(cases_pdf) // 10)
    )
    assert (set(cases_pdf.accuracy), set(cases_pdf.registered)) == (
        {accuracy},
        {accuracy >= 0.85},
    )
    assert accuracy_gain_over_baseline(test_pdf) >= 0.15


def test_each_accepted_request_gets_one_response_in_record_order(
    spark, model_folder, tmp_path
):
    # Synthetic requests for a low-risk and a high-risk patient.
    low_risk = {
        "Age": 20,
        "WeightKg": 60,
        "HeightCm": 170,
        "BMI": 21,
        "DosageMg": 25,
        "BiomarkerLevel": 40,
    }
    high_risk = low_risk | {"Age": 95, "DosageMg": 200, "BiomarkerLevel": 500}
    csv_body = "\n".join(
        ",".join(map(str, fields))
        for fields in (low_risk, high_risk.values(), low_risk.values())
    )
    payloads = [
        ("application/json", json.dumps([low_risk, high_risk, low_risk])),
        ("text/csv", csv_body),
        ("application/json", "[]"),
        (None, None),
        ("text/plain", "hello"),
        ("application/json", "{"),
    ]
    requests_df = make_df(
        spark,
        REQUEST_SCHEMA,
        [(i, *payload, NOON) for i, payload in enumerate(payloads)] * 2,
    )
    scoring.score_requests(requests_df, model_folder, str(tmp_path))
    responses_df = scoring.read_responses(spark, str(tmp_path))
    rejected_df = folders.read_json_lines(
        spark, f"{tmp_path}/refused", "request_id bigint, status string"
    )
    assert sorted(responses_df.collect()) == [
        (0, ["Mild", "Severe", "Mild"]),
        (1, ["Severe", "Mild"]),
        (2, []),
    ]
    assert sorted(rejected_df.collect()) == [(4, "unsupported"), (5, "malformed")]


def test_response_has_one_prediction_per_request_record(spark, hostile_data):
    accepted_df = (
        files.validate_score_requests(spark, hostile_data)
        .where("status = 'ok'")
        .drop("status")
    )
    lengths = [
        (row.request_id, len(row.predictions))
        for row in models.score_responses(spark, hostile_data).collect()
    ]
    assert sorted(lengths) == sorted(accepted_df.collect())


@pytest.mark.parametrize(
    "query",
    [
        models.score_request_batch,
        streams.stream_score_requests,
        models.files_to_registered_model,
    ],
)
def test_every_aligned_record_is_scored(spark, hostile_data, query):
    scored_rows = query(spark, hostile_data).collect()
    aligned_rows = files.align_score_records(spark, hostile_data).collect()
    assert sorted(row[:2] for row in scored_rows) == sorted(
        row[:2] for row in aligned_rows
    )
    assert {row.predicted for row in scored_rows} == set(SEVERITIES)


def test_predicts_severity_for_all_ungraded_events_of_enrolled_patients(
    spark, hostile_data
):
    predictions_df = models.score_ungraded_events(spark, hostile_data)
    ungraded_sql = f"""
        SELECT event_id, severity, enrollment_days
        FROM ({quality_sql.STRICTLY_CLEANED_EVENTS})
        JOIN ({quality_sql.STRICTLY_CLEANED_TRIALS}) USING (study_id, patient_id, drug_name)
        WHERE coalesce(severity NOT IN {SEVERITIES}, true)"""
    assert_same_rows(
        predictions_df.select("event_id", "severity", "enrollment_days"),
        run_sql(hostile_data, ungraded_sql),
    )
    assert set(collect_sorted_column(predictions_df, "predicted")) == set(SEVERITIES)
