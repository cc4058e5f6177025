"""Helpers for model training tests: synthetic cases and Spark job counting."""

import numpy as np
import pyarrow as pa

from trialmill.rules import SEVERITIES
from trialmill.runtime import unique_name


def make_synthetic_cases(spark, num_rows, drugs=8, seed=0):
    """Generate cases whose severity depends on age, biomarker and drug, with noise, nulls, zeros and negatives."""
    rng = np.random.default_rng(seed)
    age = rng.integers(0, 90, num_rows).astype(float)
    biomarker_level = rng.normal(0, 30, num_rows).round(1)
    drug_ids = rng.integers(0, drugs, num_rows)
    risk = (
        age / 45
        - 1
        + np.abs(biomarker_level) / 25
        + (drug_ids % 3 == 0)
        + rng.normal(0, 0.5, num_rows)
    )
    columns = {
        "case_id": np.arange(num_rows),
        "drug_name": pa.array(
            [f"drug {drug_id}" for drug_id in drug_ids],
            mask=rng.random(num_rows) < 0.05,
        ),
        "gender": rng.choice(["Female", "Male", "Other"], num_rows),
        "age": pa.array(age, mask=rng.random(num_rows) < 0.05),
        "bmi": np.full(num_rows, 24.0),
        "biomarker_level": biomarker_level,
        "adverse_event_flag": rng.integers(0, 2, num_rows).astype(float),
        "severity": np.array(SEVERITIES)[np.digitize(risk, [1, 2])],
    }
    return spark.createDataFrame(pa.table(columns))


def run_with_job_count(spark, func):
    """Call ``func`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    tag = unique_name("counted")
    sc.addJobTag(tag)
    try:
        result = func()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


def collect_scores(model, cases):
    rows = (
        model.classifier.score(cases, model.preparation)
        .select("case_id", "scores")
        .collect()
    )
    return np.array([row.scores for row in sorted(rows)])
