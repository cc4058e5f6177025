"""Severity labels and the risk features derived from typed measurements."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lower, when

from trialmill import rules
from trialmill.functions.text import title_case
from trialmill.functions.values import map_lookup, null_if_nan

# Source column for each row-level feature.
RISK_INPUTS = {
    "age_group": "age",
    "bmi_category": "bmi",
    "high_biomarker": "biomarker_level",
    "high_dosage": "dosage_mg",
    "critical_event": "event_type",
}


def bucketize(value: Column, bins: rules.Bins) -> Column:
    """Return the label of the bin containing the value, or null if it is out of range."""
    label = when(value <= bins.edges[0], None)
    for upper_edge, name in zip(bins.edges[1:], bins.labels, strict=True):
        label = label.when(value <= upper_edge, name)
    return label


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def normalize_severity(text: Column) -> Column:
    """Map text to Mild, Moderate or Severe, ignoring case. Other values become null."""
    return map_lookup(
        lower(text), {name.lower(): name for name in rules.SEVERITIES}, "string"
    )


def titled_severity(text: Column) -> Column:
    """Convert a severity to title case. Nearly all values are known labels, which need only a lookup."""
    return coalesce(normalize_severity(text), title_case(text))


def build_risk_features() -> dict[str, Column]:
    """Return row-level features over typed columns, keyed by name. Null and NaN give a null bin or a 0 flag."""
    return {
        "age_group": bucketize(col("age"), rules.AGE_GROUPS),
        "high_biomarker": to_indicator(
            null_if_nan(col("biomarker_level")) > rules.HIGH_BIOMARKER_LEVEL
        ),
        "high_dosage": to_indicator(
            null_if_nan(col("dosage_mg")) > rules.HIGH_DOSAGE_MG
        ),
        "critical_event": to_indicator(col("event_type").isin(*rules.CRITICAL_EVENTS)),
        "bmi_category": bucketize(col("bmi"), rules.BMI_CATEGORIES),
    }
