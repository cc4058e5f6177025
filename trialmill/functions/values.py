"""Parse raw strings into typed values. Invalid input becomes null instead of raising an error."""

import json
import sys
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    find_in_set,
    from_json,
    lit,
    nanvl,
    try_element_at,
    when,
    xxhash64,
)

from trialmill.rules import MISSING_MARKERS, SEED

# Spark's casts are more lenient than the feeds' formats: they accept "12d", "NaN" and a bare year.
_DECIMAL = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from a list or mapping. ``lit`` would send each element to Spark separately."""
    return from_json(lit(json.dumps(value)), data_type)


def to_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, allowing a sign, an exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) <= sys.float_info.max), number)


def to_day(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def null_if_marker(text: Column) -> Column:
    """Replace empty strings and missing-value markers such as ``N/A`` with null."""
    return when(find_in_set(text, lit(",".join(MISSING_MARKERS))) == 0, text)


def null_if_nan(number: Column) -> Column:
    """Cast to double and replace NaN with null so that aggregates skip it."""
    return nanvl(number.cast("double"), lit(None))


def map_lookup(key: Column, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up the key in a small mapping, returning null if it is missing."""
    return try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def deterministic_random(id_columns: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudo-random number from 0 to 1 that depends only on the ID columns and the seed."""
    return xxhash64(lit(seed), *id_columns) / float(2**64) + 0.5


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would interpret a naive datetime in the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def current_timestamp_literal(time_zone: str) -> Column:
    """Return the current time in ``time_zone`` as a literal, so retried tasks write the same timestamp."""
    return timestamp_ntz_literal(datetime.now(ZoneInfo(time_zone)).replace(tzinfo=None))
