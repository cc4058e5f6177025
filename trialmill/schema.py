"""Schemas for the two feeds, their pipeline tables and the model inputs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64


def build_string_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"`{name}` string" for name in names)


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a source data feed.

    ``fields`` maps each column to its name in files and requests. ``merge_keys`` determine whether a
    record already exists in the persistent store.
    """

    name: str
    file_format: str
    fields: Mapping[str, str]
    merge_keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def raw_column(self) -> str:
        return f"raw_{self.file_format}"

    @property
    def raw_schema(self) -> str:
        """Schema for raw staging, with one unparsed line or document per row."""
        return f"id bigint, {self.raw_column} string, created_at timestamp_ntz"

    @property
    def record_schema(self) -> str:
        """Schema for parsed but uncleaned records. Feed columns stay strings to preserve leading zeros."""
        return (
            f"row_id bigint, {build_string_ddl(self.fields)}, created_at timestamp_ntz"
        )

    @property
    def table_schema(self) -> str:
        """Schema for structured staging and the persistent store: records plus lineage columns.

        ``batch_no`` identifies the staged batch and ``row_id`` the raw row or source file. ``record_no`` is
        the position in that file, or 0.
        """
        return f"{self.record_schema}, batch_no int, record_no bigint"


TRIALS = Feed(
    name="trials",
    file_format="csv",
    fields={
        "study_id": "StudyID",
        "patient_id": "PatientID",
        "drug_name": "DrugName",
        "age": "Age",
        "gender": "Gender",
        "weight_kg": "WeightKg",
        "height_cm": "HeightCm",
        "bmi": "BMI",
        "dosage_mg": "DosageMg",
        "biomarker_level": "BiomarkerLevel",
        "adverse_event_flag": "AdverseEventFlag",
        "enrolled_date": "EnrolledDate",
    },
    merge_keys=("study_id", "patient_id"),
)

SAFETY = Feed(
    name="safety",
    file_format="json",
    fields={
        "study_id": "StudyID",
        "patient_id": "PatientID",
        "drug_name": "DrugName",
        "event_type": "EventType",
        "severity": "Severity",
        "event_duration_days": "EventDurationDays",
        "hospitalized": "Hospitalized",
    },
    merge_keys=("study_id", "patient_id", "event_type"),
)

FEEDS = {feed.name: feed for feed in (TRIALS, SAFETY)}

# Name of the EnrolledDate field in older trial exports.
LEGACY_DATE_FIELD = "EventDate"

# Names of the derived features in files and requests.
DERIVED_FIELDS = {
    "enrollment_days": "EnrollmentDays",
    "age_group": "AgeGroup",
    "high_biomarker": "HighBiomarker",
    "high_dosage": "HighDosage",
    "critical_event": "CriticalEvent",
    "bmi_category": "BMI_Category",
}
FIELD_NAMES = {**TRIALS.fields, **SAFETY.fields, **DERIVED_FIELDS}

ENROLLMENT_KEYS = ("study_id", "patient_id", "drug_name")
CATEGORICAL_COLUMNS = ("study_id", "drug_name", "gender", "event_type")
MEASUREMENTS = (
    "age",
    "weight_kg",
    "height_cm",
    "bmi",
    "dosage_mg",
    "biomarker_level",
    "adverse_event_flag",
)

# Columns that define arrival order, most significant first.
ARRIVAL_COLUMNS = (
    "load_no",
    "event_load_no",
    "batch_no",
    "row_id",
    "id",
    "event_id",
    "case_id",
    "file_id",
    "record_no",
    "line_no",
)

# Column types for a labelled case; unlisted columns are strings.
CASE_TYPES = {
    **dict.fromkeys((*ARRIVAL_COLUMNS, "enrollment_days"), "bigint"),
    **dict.fromkeys((*MEASUREMENTS, "event_duration_days"), "double"),
    **dict.fromkeys(("high_biomarker", "high_dosage", "critical_event"), "int"),
}
CASE_SCHEMA = ", ".join(
    f"{name} {CASE_TYPES.get(name, 'string')}"
    for name in ("case_id", *{**TRIALS.fields, **SAFETY.fields})
)
DELIVERY_SCHEMA = (
    "file_id bigint, dataset string, file_format string, file_name string, file_text string, "
    "landed_at timestamp_ntz"
)
REQUEST_SCHEMA = "request_id bigint, content_type string, request_body string, received_at timestamp_ntz"
PREDICTION_SCHEMA = "prediction_id bigint, run_id string, model_name string, severity string, predicted string"


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that together identify a row and define arrival order."""
    existing_columns = set(df.columns)
    return [name for name in ARRIVAL_COLUMNS if name in existing_columns]


def with_column_names(df: DataFrame) -> DataFrame:
    """Rename source fields to their canonical column names.

    Falls back to the legacy date column only when the current one is absent.
    """
    existing_columns = set(df.columns)
    source_names = dict(FIELD_NAMES)
    if source_names["enrolled_date"] not in existing_columns:
        source_names["enrolled_date"] = LEGACY_DATE_FIELD
    renames = {
        field: column
        for column, field in source_names.items()
        if field in existing_columns and column not in existing_columns
    }
    return df.withColumnsRenamed(renames) if renames else df


def with_source_names(df: DataFrame) -> DataFrame:
    """Rename columns to their source field names, for outputs consumed by other tools."""
    return df.withColumnsRenamed(FIELD_NAMES)


def conform_to_feed_schema(df: DataFrame, feed: Feed, pad: bool = True) -> DataFrame:
    """Select a structured table's arrival columns, plus the feed's columns cast to string.

    Missing columns are filled with null, or omitted if ``pad`` is false. A table with no arrival columns
    gets a content hash as its sort key, so that "the first row" is deterministic across runs.
    """
    df = with_column_names(df)
    existing_columns = [name for name in feed.columns if name in df.columns]
    order_columns = get_arrival_columns(df) or [
        xxhash64(to_json(struct(*existing_columns))).alias("row_id")
    ]
    value_columns = [
        (col(name) if name in existing_columns else lit(None))
        .cast("string")
        .alias(name)
        for name in (feed.columns if pad else existing_columns)
    ]
    return df.select(*order_columns, *value_columns)
