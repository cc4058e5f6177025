"""DuckDB SQL equivalents of the queries in ``features``."""

from trialmill.queries import common_sql as sql
from trialmill.schema import (
    CASE_TYPES,
    CATEGORICAL_COLUMNS,
    MEASUREMENTS,
    SAFETY,
    TRIALS,
)

_ALL_CASES = "(SELECT 'train' AS split, * FROM train_cases UNION ALL SELECT 'test', * FROM test_cases)"


def _nan_to_null_sql(name: str) -> str:
    return f"nullif({name}, 'NaN'::DOUBLE)" if name in CASE_TYPES else name


def _impute_sql(name: str) -> str:
    if name in MEASUREMENTS:
        fill_value_sql = (
            f"SELECT median({_nan_to_null_sql(name)}) FROM {sql.LABELLED_TRAIN_CASES}"
        )
    else:
        fill_value_sql = f"SELECT {name} FROM {sql.LABELLED_TRAIN_CASES} GROUP BY 1 ORDER BY count({name}) DESC, 1 LIMIT 1"
    return f"coalesce({_nan_to_null_sql(name)}, ({fill_value_sql})) AS {name}"


def _column_profile_sql(name: str) -> str:
    role, width_sql = (
        ("numeric", "least(distinct_values, 1)")
        if name in CASE_TYPES
        else ("categorical", "distinct_values")
    )
    return f"""
    SELECT '{name}' AS column_name, '{role}' AS column_role, count(*) - count({_nan_to_null_sql(name)}) AS missing_rows,
        count(DISTINCT {_nan_to_null_sql(name)}) AS distinct_values, {width_sql} AS encoded_width
    FROM {sql.LABELLED_TRAIN_CASES}"""


def _unpivot_categories_sql(table: str) -> str:
    select_template = "SELECT case_id, '{0}' AS feature, {0} AS category FROM {1} WHERE {0} IS NOT NULL"
    return f"({sql.union(CATEGORICAL_COLUMNS, lambda name: select_template.format(name, table))})"


def _one_hot_sql(name: str) -> str:
    return f"[(category = {name})::DOUBLE FOR category IN {name}_values]"


def _vocabulary(name: str) -> str:
    return f"(SELECT list_sort(list_distinct(list({name}))) FROM {sql.LABELLED_TRAIN_CASES}) AS {name}_values"


COLUMN_PROFILE = sql.union(
    (name for name in {**TRIALS.fields, **SAFETY.fields} if name != "severity"),
    _column_profile_sql,
)

CLASS_WEIGHTS = f"""
SELECT case_id, severity, count(*) OVER (PARTITION BY severity) AS class_rows,
    count(*) OVER () / (count(DISTINCT severity) OVER () * class_rows) AS weight
FROM {sql.LABELLED_TRAIN_CASES}"""

IMPUTED_CATEGORIES = f"SELECT split, case_id, {sql.join_fragments(CATEGORICAL_COLUMNS, _impute_sql)} FROM {_ALL_CASES}"

IMPUTED_NUMBERS = f"SELECT split, case_id, {sql.join_fragments(MEASUREMENTS, _impute_sql)} FROM {_ALL_CASES}"

ONE_HOT_ENTRIES = f"""
WITH filled AS (SELECT case_id, {sql.join_fragments(CATEGORICAL_COLUMNS, _impute_sql)} FROM test_cases),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, feature), category) - 1)::INT AS position
    FROM (SELECT DISTINCT feature, category FROM {_unpivot_categories_sql(sql.LABELLED_TRAIN_CASES)}))
SELECT * FROM {_unpivot_categories_sql("filled")} JOIN vocabulary USING (feature, category)"""

FEATURE_VECTORS = f"""
SELECT split, case_id, severity,
    flatten([
        {sql.join_fragments(CATEGORICAL_COLUMNS, _one_hot_sql)}, [n FOR n IN [{sql.join_fragments(MEASUREMENTS)}] IF n IS NOT NULL]
    ]) AS features
FROM (
    SELECT split, case_id, severity, {sql.join_fragments((*CATEGORICAL_COLUMNS, *MEASUREMENTS), _impute_sql)},
        {sql.join_fragments(CATEGORICAL_COLUMNS, _vocabulary)}
    FROM {_ALL_CASES})"""

UNSEEN_CATEGORIES = f"""
SELECT feature, category, count(*) AS test_rows, count(*) / (SELECT count(*) FROM test_cases) AS share
FROM {_unpivot_categories_sql("test_cases")} ANTI JOIN {_unpivot_categories_sql(sql.LABELLED_TRAIN_CASES)} USING (feature, category)
GROUP BY feature, category"""
