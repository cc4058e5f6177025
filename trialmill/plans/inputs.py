"""Input sources for feeds and handling of corrupt records."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trialmill.errors import InputError, MalformedRecordError
from trialmill.runtime import unique_name
from trialmill.schema import Feed, get_arrival_columns
from trialmill.sources.decoding import filter_valid_records
from trialmill.sources.deliveries import Deliveries
from trialmill.sources.warehouse import LOAD_COLUMNS, Table, Warehouse

FILES = "files"
STAGING = "staging"
STORE = "store"


@dataclass(frozen=True)
class Source:
    """A feed's input source (delivered ``files``, raw ``staging`` or the persistent ``store``) and original format.

    For files, ``location`` is a folder path or a ``Deliveries`` instance. Otherwise it is an optional table name or
    DataFrame that overrides the default warehouse table.
    """

    kind: str
    file_format: str
    location: str | Deliveries | DataFrame | None = None

    def validate(
        self, feed: Feed, allowed_kinds: Collection[str] = (FILES, STAGING, STORE)
    ) -> None:
        if self.kind not in allowed_kinds:
            raise InputError(
                f"The {feed.name} source must be one of {list(allowed_kinds)}, not {self.kind!r}."
            )
        if self.file_format.lower() != feed.file_format:
            raise InputError(
                f"The {feed.name} format must be {feed.file_format}, not {self.file_format!r}."
            )
        if self.kind == FILES and self.location is None:
            raise InputError(f"The {feed.name} files need a folder.")

    def deliveries(self, warehouse: Warehouse, feed: Feed) -> Deliveries:
        return open_deliveries(warehouse, feed, self.location)

    def table(self, warehouse: Warehouse, feed: Feed) -> DataFrame:
        if isinstance(self.location, DataFrame):
            return self.location
        if self.location:
            return warehouse.spark.table(self.location)
        default_table = (
            warehouse.raw(feed) if self.kind == STAGING else warehouse.store(feed)
        )
        if not default_table.exists():
            raise InputError(f"Nothing has been loaded into {default_table.name} yet.")
        return default_table.read()


def open_deliveries(
    warehouse: Warehouse,
    feed: Feed,
    files: str | Deliveries,
    file_glob: str | None = None,
) -> Deliveries:
    """Return ``files`` if it is already a ``Deliveries`` instance; otherwise open it as a folder path."""
    return (
        files
        if isinstance(files, Deliveries)
        else Deliveries.from_folder(warehouse.spark, files, feed, file_glob)
    )


def with_origin(records: DataFrame) -> DataFrame:
    """Normalize lineage columns across sources to ``row_id`` (raw row or file id) and ``record_no`` (default 0)."""
    records = records.drop(*LOAD_COLUMNS)
    if not (arrival_columns := get_arrival_columns(records)):
        raise InputError("Raw staging needs an id column.")
    record_no = (
        col(arrival_columns[1])
        if arrival_columns[1:] and arrival_columns[0] != "id"
        else lit(0)
    )
    data_columns = [name for name in records.columns if name not in arrival_columns]
    return records.select(
        col(arrival_columns[0]).alias("row_id"),
        record_no.cast("bigint").alias("record_no"),
        *data_columns,
    )


def select_corrupt_records(decoded: DataFrame) -> DataFrame:
    """Return the lineage columns, ``problem`` and ``raw_text`` of records that could not be decoded."""
    return (
        with_origin(decoded)
        .select("row_id", "record_no", "problem", "raw_text")
        .dropna(subset="problem")
    )


def quarantine_corrupt_records(
    decoded: DataFrame,
    quarantine: Table,
    strict: bool = False,
    load_id: str | None = None,
) -> DataFrame:
    """Quarantine corrupt records and return the valid ones. If ``strict``, raise on the first corrupt one instead."""
    corrupt_records = select_corrupt_records(decoded)
    if not strict:
        quarantine.append(corrupt_records, load_id or unique_name("read"))
    elif first := corrupt_records.first():
        raise MalformedRecordError(
            f"Row or file {first.row_id}, record {first.record_no}: {first.problem}."
        )
    return filter_valid_records(decoded)
