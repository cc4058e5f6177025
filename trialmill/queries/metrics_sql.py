"""DuckDB SQL equivalents of the queries in ``metrics``."""

from trialmill.rules import CANDIDATE_MODELS

_SCORED_CTES = """
scored AS (SELECT * FROM eval_predictions WHERE severity IS NOT NULL),
model_labels AS (SELECT DISTINCT run_id, model_name, unnest([severity, predicted]) AS label FROM scored)"""

CONFUSION_MATRIX = f"""
WITH {_SCORED_CTES},
cells AS (
    SELECT run_id, model_name, t.label AS severity, p.label AS predicted
    FROM model_labels t JOIN model_labels p USING (run_id, model_name))
SELECT run_id, model_name, severity, predicted, count(prediction_id) AS row_count
FROM cells LEFT JOIN scored USING (run_id, model_name, severity, predicted)
GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""
WITH {_SCORED_CTES},
rates AS (
    SELECT run_id, model_name, label, count(*) FILTER (severity = label) AS support,
        coalesce(avg((severity = label)::INT) FILTER (predicted = label), 0) AS p,
        coalesce(avg((predicted = label)::INT) FILTER (severity = label), 0) AS r
    FROM model_labels JOIN scored USING (run_id, model_name) GROUP BY ALL),
scores AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM rates)
SELECT run_id, model_name, false AS is_average, label,
    p AS precision_score, r AS recall_score, f AS f1_score, support
FROM scores
UNION ALL
SELECT run_id, model_name, true, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM scores GROUP BY run_id, model_name
UNION ALL
SELECT run_id, model_name, true, 'weighted avg',
    weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support), sum(support)::BIGINT
FROM scores GROUP BY run_id, model_name"""

GATE_RESULTS = """
SELECT run_id, model_name, count(*) AS scored_rows, count(*) FILTER (predicted = severity) AS correct_rows,
    correct_rows / scored_rows AS accuracy, correct_rows * 100 >= scored_rows * 85 AS passed,
    CASE WHEN passed THEN 'PendingManualApproval' END AS approval_status
FROM eval_predictions WHERE severity IS NOT NULL GROUP BY run_id, model_name"""

BEST_MODELS = f"""
SELECT run_id, first(model_name ORDER BY accuracy DESC, place NULLS LAST, model_name) AS best_model,
    max(accuracy) AS best_accuracy, first(model_name ORDER BY place NULLS LAST, model_name) AS first_model,
    first(accuracy ORDER BY place NULLS LAST, model_name) AS first_accuracy, count(*)::INT AS candidate_count
FROM (SELECT *, list_position({list(CANDIDATE_MODELS)}, model_name) AS place FROM ({GATE_RESULTS}))
GROUP BY run_id"""
