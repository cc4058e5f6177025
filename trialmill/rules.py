"""Clinical and modelling rules shared by all jobs."""

from fractions import Fraction
from typing import NamedTuple


class Bins(NamedTuple):
    """Labelled intervals with an exclusive lower bound and an inclusive upper bound."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]


# Cleaning limits, all inclusive.
PLAUSIBLE_BMI = (15, 50)
MAX_EVENT_DAYS = 365

# The label column and its classes.
LABEL = "severity"
SEVERITIES = ("Mild", "Moderate", "Severe")

# Risk features. A value is flagged as high only if it is strictly greater than the threshold.
AGE_GROUPS = Bins((0, 45, 60, 75, 100), ("Young", "Middle", "Senior", "Elderly"))
BMI_CATEGORIES = Bins(
    (0, 18.5, 25, 30, 100), ("Underweight", "Normal", "Overweight", "Obese")
)
HIGH_BIOMARKER_LEVEL = 220
HIGH_DOSAGE_MG = 130
CRITICAL_EVENTS = ("Cardiac Arrest", "Respiratory Failure", "Seizure")

# Strings treated as null in CSV input.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Hold-out split and the minimum accuracy required to register a model.
TEST_FRACTION = Fraction(3, 10)
SEED = 42
MIN_ACCURACY = 0.85
PENDING_APPROVAL = "PendingManualApproval"

# Candidate classifiers; accuracy ties go to the one listed first.
CANDIDATE_MODELS = (
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "svm",
    "knn",
)

# Time zone for dataset snapshot timestamps.
SNAPSHOT_ZONE = "Asia/Kolkata"
