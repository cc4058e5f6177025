"""Read and write the CSV, TSV and JSON Lines output folders that pass data between jobs.

An output's current files are stored directly in its folder, where any tool can read them. A new output is fully
staged before it replaces them, and the old files are backed up under ``_earlier``, which readers skip. Models
are stored as numbered versions instead, because the registry refers to each one by its path.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, raise_error, size, when
from pyspark.sql.types import StructType

from trialmill.errors import InputError
from trialmill.functions.csv_text import split_record
from trialmill.functions.values import null_if_marker, null_if_nan
from trialmill.operators.labels import filter_labelled
from trialmill.schema import CASE_TYPES, build_string_ddl, with_column_names
from trialmill.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"
BACKUP_FOLDER = "_earlier"
_INCOMING = "_output"
_ALL_KEPT = "_ALL_KEPT"
_PARTS = "part-*"
_CORRUPT_RECORD_COLUMN = "_misfit_record"
_VERSION_GLOB = "v" + "[0-9]" * 6

# Files with multiline values are not splittable across tasks, so cap their size.
MAX_ROWS_PER_FILE = 1_000_000
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def list_committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of an output's committed versions, oldest first."""
    return [
        path.removesuffix(f"/{SUCCESS_MARKER}")
        for path in filesystem.glob_paths(
            spark, folder, f"{_VERSION_GLOB}/{SUCCESS_MARKER}"
        )
    ]


def resolve_current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or the folder itself if there is none."""
    return [folder, *list_committed_versions(spark, folder)][-1]


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for an output's next version, and commit it as the current one when the block succeeds."""
    existing_versions = [
        int(path[-6:]) for path in filesystem.glob_paths(spark, folder, _VERSION_GLOB)
    ]
    version_path = f"{folder}/v{max(existing_versions, default=0) + 1:06d}"
    yield version_path
    if not filesystem.exists(spark, f"{version_path}/{SUCCESS_MARKER}"):
        filesystem.write_text(spark, f"{version_path}/{SUCCESS_MARKER}", "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker."""
    return filesystem.exists(spark, f"{folder}/{SUCCESS_MARKER}")


def _is_partially_replaced(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, f"{folder}/{BACKUP_FOLDER}") and not is_committed(
        spark, folder
    )


def _get_backup_path(folder: str, staging_path: str) -> str:
    """Return the backup path for the files that a staged output replaces."""
    return f"{folder}/{BACKUP_FOLDER}/before{staging_path.rsplit('/', 1)[1]}"


def _swap_output(
    spark: SparkSession, folder: str, staging_path: str, pattern: str
) -> None:
    """Back up the current files and move a fully staged output into place. Safe to retry if interrupted."""
    backup_path = filesystem.make_folder(spark, _get_backup_path(folder, staging_path))
    if not filesystem.exists(spark, f"{backup_path}/{_ALL_KEPT}"):
        for path in filesystem.glob_paths(
            spark, folder, SUCCESS_MARKER
        ) + filesystem.glob_paths(spark, folder, pattern):
            filesystem.move(spark, path, backup_path)
        filesystem.write_text(spark, f"{backup_path}/{_ALL_KEPT}", "")
    for path in filesystem.glob_paths(spark, staging_path, pattern):
        filesystem.move(spark, path, folder)


def resume_replacement(spark: SparkSession, folder: str, pattern: str = _PARTS) -> None:
    """Complete any replacement that was interrupted during the file swap."""
    if _is_partially_replaced(spark, folder):
        for staging_path in filesystem.glob_paths(spark, folder, f"{_INCOMING}_*"):
            if filesystem.glob_paths(
                spark, _get_backup_path(folder, staging_path), "*"
            ):
                _swap_output(spark, folder, staging_path, pattern)
        filesystem.write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


@contextmanager
def replacing(spark: SparkSession, folder: str, pattern: str = _PARTS) -> Iterator[str]:
    """Yield a path to write to. When the block succeeds, its files matching ``pattern`` replace those in the folder.

    The folder has no ``_SUCCESS`` marker during the swap. Files that do not match are left untouched.
    """
    if not filesystem.exists(spark, folder):
        yield folder
    else:
        yield (
            staging_path := filesystem.allocate_owned_folder(spark, folder, _INCOMING)
        )
        resume_replacement(spark, folder, pattern)
        _swap_output(spark, folder, staging_path, pattern)
        filesystem.remove_if_owned(spark, staging_path)
    if not is_committed(spark, folder):
        filesystem.write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def _require_consistent_output(spark: SparkSession, folder: str) -> str:
    if _is_partially_replaced(spark, folder):
        raise InputError(
            f"The job that was replacing {folder} has stopped; run it again."
        )
    return folder


def write_csv(df: DataFrame, folder: str, separator: str = ",") -> None:
    """Write delimited files with headers, replacing any existing output."""
    with replacing(df.sparkSession, folder) as output_path:
        df.write.options(
            **_LOSSLESS_CSV_OPTIONS, sep=separator, maxRecordsPerFile=MAX_ROWS_PER_FILE
        ).csv(output_path)


def _has_record_per_line(lines_df: DataFrame, separator: str) -> bool:
    """Return whether every line is empty or a complete record, making the files splittable at any line boundary.

    Whitespace-only lines fail the check, because Spark preserves them only in ``multiLine`` mode.
    """
    line = col("value")
    escaped_separator = "".join(f"\\x{{{ord(character):x}}}" for character in separator)
    field_pattern = f'(?:(?:"[^"]*+")++|[^"{escaped_separator}]*+)'
    is_complete_record = ~line.contains('"') | line.rlike(
        f"\\A{field_pattern}(?:{escaped_separator}{field_pattern})*+\\z"
    )
    return (
        lines_df.filter(~is_complete_record | line.rlike(r"\A[\x00-\x20]++\z")).count()
        == 0
    )


def read_csv(
    spark: SparkSession,
    folder: str,
    column_types: Mapping[str, str],
    separator: str = ",",
) -> DataFrame:
    """Read all ``*.csv`` files in an output folder. The files must share the same header.

    The schema is not inferred: columns are strings unless declared in ``column_types``. Missing-value markers
    become null. A record with more fields than the header fails the job. Large files are split across tasks,
    unless an initial scan detects possible multiline values.
    """

    def create_reader() -> DataFrameReader:
        return spark.read.options(
            **_LOSSLESS_CSV_OPTIONS,
            sep=separator,
            pathGlobFilter="*.csv",
            enforceSchema=False,
        )

    if (
        not filesystem.exists(spark, _require_consistent_output(spark, folder))
        or not create_reader().text(folder).inputFiles()
    ):
        raise InputError(f"There is no CSV file in {folder}.")
    header = create_reader().csv(folder).columns
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    is_splittable = _has_record_per_line(create_reader().text(folder), separator)
    reader = create_reader().options(
        multiLine=not is_splittable,
        columnPruning=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    raw_df = reader.csv(folder, build_string_ddl([*header, _CORRUPT_RECORD_COLUMN]))
    error_message = concat_ws(
        " ",
        lit(f"A record in {folder} is wider than its header; it begins with"),
        raw_df[0],
    )
    field_count_check = when(
        size(split_record(corrupt_record)) > len(header), raise_error(error_message)
    ).otherwise(True)
    raw_df = with_column_names(
        raw_df.filter(field_count_check).drop(_CORRUPT_RECORD_COLUMN)
    )
    column_exprs = {
        name: null_if_marker(col(name))
        for name in raw_df.columns
        if name not in column_types
    }
    for name in column_types.keys() & raw_df.columns:
        cast_value = col(name).try_cast(column_types[name])
        column_exprs[name] = (
            null_if_nan(cast_value) if column_types[name] == "double" else cast_value
        )
    return raw_df.withColumns(column_exprs)


def read_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled cases from a CSV folder, failing if there is no CSV file or no label column."""
    return filter_labelled(read_csv(spark, folder, CASE_TYPES))


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write JSON Lines with explicit null fields, replacing any existing output."""
    with replacing(df.sparkSession, folder) as output_path:
        df.write.json(output_path, ignoreNullFields=False)


def read_json_lines(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read an output written by ``write_json_lines``."""
    return spark.read.json(
        _require_consistent_output(spark, folder), schema=schema, mode="FAILFAST"
    )
