"""Catalog tables and views published by jobs.

Each write goes to a new Parquet folder and is committed by a single catalog statement. Writes are therefore atomic
for readers, and a job can read the table it is modifying.

An incremental table is a view over ``<table>_loads``, which has one partition per load, so the catalog also tracks
which loads are committed. The view selects one generation of those partitions. To swap several partitions
atomically, a job adds the next generation and points the view at it.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from trialmill.errors import InputError
from trialmill.runtime import scratch_folder, unique_name
from trialmill.schema import ENROLLMENT_KEYS, Feed
from trialmill.sources import filesystem

# Load metadata: the sequence number within the table, the idempotency key used by restarted jobs, and the number
# of the latest load stored in the same files.
LOAD_COLUMNS = ("load_no", "load_id", "part_no")
INITIAL_LOAD_ID = "opening"
TARGET_FILE_BYTES = 128 * 2**20
# Approximate rows per sorted run. Files are sorted in runs because rows take far more space in memory than on disk.
SORT_ROWS = 500_000

_PARTITIONING = (
    "PARTITIONED BY (generation int, part_no int, part_id string, part_folder string)"
)
_IDENTIFIER_PATTERN = r"\w+"
_FILES, _NO_FILES = "files", "root"
# Table property holding the latest load number at the time of the most recent delete or overwrite.
_REWRITTEN_AT = "rewritten_at_load"


def _validate_name(name: str, pattern: str) -> str:
    if not re.fullmatch(pattern, name, re.ASCII):
        raise InputError(f"The name {name!r} must match {pattern}.")
    return name


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def loaded_after(load_no: int) -> Column:
    """Return a predicate for rows loaded after ``load_no``. Partition pruning skips the files of earlier loads."""
    return (col("part_no") > load_no) & (col("load_no") > load_no)


def _repartition_for_compaction(df: DataFrame, files: int) -> DataFrame:
    """Repartition to the target file count, clustering by study so that batches can skip unrelated studies."""
    if not (keys := [key for key in ENROLLMENT_KEYS if key in df.columns]):
        return df.coalesce(files)
    runs_per_file = df.count() // (files * SORT_ROWS) + 1
    # Salt with the row hash so that a skewed enrollment key can span several runs.
    sorted_df = df.repartitionByRange(
        files * runs_per_file, *keys, xxhash64(*df)
    ).sortWithinPartitions(*keys)
    if runs_per_file == 1:
        return sorted_df
    # Combine adjacent runs into one file without sorting again.
    file_no_col = unique_name("file")
    numbered_df = sorted_df.withColumn(
        file_no_col, (spark_partition_id() / runs_per_file).cast("int")
    )
    return numbered_df.repartitionById(files, file_no_col).drop(file_no_col)


@dataclass(frozen=True, order=True)
class _Load:
    """A committed load and its data folder, which also holds the rows of any earlier loads merged into it."""

    number: int
    id: str
    folder: str

    def partition(self, generation: int) -> str:
        load_spec = f"part_id = {_quote_sql_literal(self.id)}, part_folder = {_quote_sql_literal(self.folder)}"
        return f"PARTITION (generation = {generation}, part_no = {self.number}, {load_spec})"


@dataclass(frozen=True)
class _TableState:
    """An incremental table's active generation, its loads, and whether its initial load references another table."""

    generation: int
    loads: list[_Load]
    has_opening: bool

    @property
    def newest(self) -> int:
        return self.loads[-1].number if self.loads else int(self.has_opening)


@dataclass(frozen=True)
class Table:
    """A Parquet-backed table and the base folder for its new data files.

    Columns outside the table schema are also written, to preserve provenance in the files.
    """

    spark: SparkSession
    name: str
    home: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows added by other jobs or streams since the last read."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def create(
        self,
        schema: StructType | str,
        by_load: bool = False,
        location: str | None = None,
    ) -> "Table":
        """Create the table if it does not exist, either empty or over the files at ``location``."""
        if self.exists():
            return self
        if isinstance(schema, StructType):
            schema = (
                StructType(
                    [field for field in schema if field.name not in LOAD_COLUMNS]
                )
                .toNullable()
                .toDDL()
            )
        location_clause = f"LOCATION {_quote_sql_literal(location or filesystem.make_folder(self.spark, self._path(_NO_FILES)))}"
        if by_load:
            definition = f"({schema}, load_no int, load_id string) USING parquet {_PARTITIONING} {location_clause}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._partitioned} {definition}"
            )
            view_query = self._shown(0, self.spark.catalog.tableExists(self._opening))
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {view_query}")
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet {location_clause}"
            )
        return self

    def start_from(self, query: str) -> "Table":
        """Create the table as a shallow clone, using a query over other tables as its initial load.

        The source rows are read in place through the ``<table>_opening`` view and are never modified.
        """
        initial_load_query = f"SELECT *, 1 AS load_no, '{INITIAL_LOAD_ID}' AS load_id, 1 AS part_no FROM ({query})"
        self.spark.sql(f"CREATE VIEW {self._opening} AS {initial_load_query}")
        return self.create(self.spark.table(self._opening).schema, by_load=True)

    def loads(self) -> dict[str, int]:
        """Return a mapping of load ID to load number for all committed loads, oldest first."""
        if not self._takes_loads():
            return {}
        state = self._state()
        return ({INITIAL_LOAD_ID: 1} if state.has_opening else {}) | {
            load.id: load.number for load in state.loads
        }

    def next_load_no(self) -> int:
        return max(self.loads().values(), default=0) + 1

    def only_grew_since(self, load_no: int) -> bool:
        """Return whether the table has been append-only since the given load."""
        return (
            0 < load_no < self.next_load_no()
            and self.notes().get(_REWRITTEN_AT, 0) < load_no
        )

    def note(self, **numbers: int) -> None:
        """Atomically set integer table properties on an incremental table."""
        properties = ", ".join(
            f"'trialmill.{name}' = {number}" for name, number in numbers.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self._partitioned} SET TBLPROPERTIES ({properties})"
        )

    def notes(self) -> dict[str, int]:
        properties = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self._partitioned}").collect()
            if self._takes_loads()
            else []
        )
        return {
            key.removeprefix("trialmill."): int(value)
            for key, value in properties
            if key.startswith("trialmill.")
        }

    def read_load(self, load_id: str) -> DataFrame:
        return self.read().filter(
            loaded_after(self.loads()[load_id] - 1) & (col("load_id") == load_id)
        )

    def append(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append the rows as one load, unless ``load_id`` is already committed. Return the load as written."""
        if not self.create(df.schema, by_load=True)._takes_loads():
            raise InputError(f"{self.name} was not created as a table of loads.")
        df, state = self._conformed(df), self._state()
        if committed_load := next(
            (load for load in state.loads if load.id == load_id), None
        ):
            candidate_paths = [
                self._path(load.folder)
                for load in state.loads
                if load >= committed_load
            ]
            written_df = self.spark.read.schema(
                df.withColumn("load_no", lit(0)).schema
            ).parquet(*candidate_paths)
            return written_df.filter(col("load_no") == committed_load.number).drop(
                "load_no"
            )
        load = self._write_load(df, state.newest + 1, load_id)
        self._add(state.generation, [load])
        return self.spark.read.schema(df.schema).parquet(self._path(load.folder))

    def replace(self, df: DataFrame, load_id: str | None = None) -> DataFrame:
        """Atomically overwrite all rows, preserving the table definition. Return the rows as written."""
        df = self.create(df.schema, by_load=load_id is not None)._conformed(df)
        if self._takes_loads():
            latest_load_no = self._state().newest
            load = self._write_load(
                df, latest_load_no + 1, load_id or unique_name("rebuild")
            )
            self.note(**{_REWRITTEN_AT: latest_load_no})
            self._switch_to([load], has_opening=False)
            folder = load.folder
        elif self.spark.catalog.getTable(self.name).tableType == "EXTERNAL":
            folder = self._write(df)
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_sql_literal(self._path(folder))}"
            )
        else:
            raise InputError(
                f"{self.name} is not an external table, so replacing it could delete its files."
            )
        return self.spark.read.schema(df.schema).parquet(self._path(folder))

    def withdraw(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Atomically delete rows previously read from this table, rewriting only the affected partitions."""
        if affected_part_nos := {
            row.part_no for row in df.select("part_no").distinct().collect()
        }:
            state = self._state()
            self.note(**{_REWRITTEN_AT: state.newest})
            affected_loads = [
                load for load in state.loads if load.number in affected_part_nos
            ]
            remaining_df = self._files_of(affected_loads).join(
                df, ["load_no", *keys], "left_anti"
            )
            self._switch_to(
                self._with_merged(state.loads, affected_loads, remaining_df),
                state.has_opening,
            )

    def compact(self, forget: Callable[[str], bool] = lambda load_id: False) -> None:
        """Atomically compact small files, preserving each row's load number and ID. Large files are left untouched.

        A merged load stays registered as committed, unless ``forget`` indicates that its ID can never be replayed.
        """
        if not self._takes_loads():
            return
        state = self._state()
        small_loads = []
        total_files = 0
        total_bytes = 0
        for load in state.loads:
            num_files = len(
                filesystem.glob_paths(self.spark, self._path(load.folder), "*.parquet")
            )
            num_bytes = filesystem.total_bytes(self.spark, self._path(load.folder))
            if num_bytes < num_files * TARGET_FILE_BYTES // 4:
                small_loads = [*small_loads, load]
                total_files = total_files + num_files
                total_bytes = total_bytes + num_bytes
        if total_files > (target_files := total_bytes // TARGET_FILE_BYTES + 1):
            loads = self._with_merged(
                state.loads,
                small_loads,
                _repartition_for_compaction(self._files_of(small_loads), target_files),
            )
            self._switch_to(
                [x for x in loads if x.folder != _NO_FILES or not forget(x.id)],
                state.has_opening,
            )

    def stored_files(self) -> int:
        """Count the data files in the table's folder, including unreferenced ones."""
        return len(
            filesystem.glob_paths(self.spark, self.home, f"{_FILES}_*/*.parquet")
        )

    def expire(self) -> list[str]:
        """Delete unreferenced folders written by this run, and return those left by other runs."""
        active_paths = (
            [load.folder for load in self._state().loads]
            if self._takes_loads()
            else [self.location()]
        )
        active_folders = {path.rsplit("/", 1)[-1] for path in active_paths}
        stored_paths = filesystem.glob_paths(self.spark, self.home, f"{_FILES}_*")
        orphan_paths = [
            path
            for path in stored_paths
            if path.rsplit("/", 1)[-1] not in active_folders
        ]
        return [
            path
            for path in orphan_paths
            if not filesystem.remove_if_owned(self.spark, path)
        ]

    def location(self) -> str:
        """Return the storage location of a non-incremental table."""
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        return [row.data_type for row in details if row.col_name == "Location"][-1]

    def publish_view(
        self, select: str = "*", where: str = "true", name: str | None = None
    ) -> DataFrame:
        """Create or replace a view in the table's database, by default ``<table>_view``, and return it."""
        view_name = (
            f"{self.name.split('.')[0]}.{_validate_name(name, _IDENTIFIER_PATTERN)}"
            if name
            else f"{self.name}_view"
        )
        ddl_command = "ALTER" if self.spark.catalog.tableExists(view_name) else "CREATE"
        self.spark.sql(
            f"{ddl_command} VIEW {view_name} AS SELECT {select} FROM {self.name} WHERE {where}"
        )
        return self.spark.table(view_name)

    def read_view(self) -> DataFrame:
        return self.spark.table(f"{self.name}_view")

    @property
    def _opening(self) -> str:
        return f"{self.name}_{INITIAL_LOAD_ID}"

    @property
    def _partitioned(self) -> str:
        return f"{self.name}_loads"

    def _takes_loads(self) -> bool:
        return self.spark.catalog.tableExists(self._partitioned) and self.exists()

    def _path(self, folder: str) -> str:
        return f"{self.home}/{folder}"

    def _shown(self, generation: int, has_opening: bool) -> str:
        loads_query = f"SELECT * EXCEPT (generation, part_id, part_folder) FROM {self._partitioned}"
        return f"{f'TABLE {self._opening} UNION ALL ' * has_opening}{loads_query} WHERE generation = {generation}"

    def _partitions(self) -> list[tuple[int, _Load]]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._partitioned}"
        ).collect()
        specs = (re.findall("=([^/]*)", row.partition) for row in partition_rows)
        return sorted(
            (int(generation), _Load(int(number), *names))
            for generation, number, *names in specs
        )

    def _state(self) -> _TableState:
        view_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.name}").collect()[0][0]
        active_generation = int(re.findall(r"WHERE generation = (\d+)", view_ddl)[-1])
        loads = [
            load
            for generation, load in self._partitions()
            if generation == active_generation
        ]
        return _TableState(active_generation, loads, "UNION ALL" in view_ddl)

    def _conformed(self, df: DataFrame) -> DataFrame:
        source_types = dict(df.dtypes)
        target_types = self.spark.table(self.name).dtypes
        casts = {
            name: col(name).cast(dtype)
            for name, dtype in target_types
            if source_types.get(name, dtype) != dtype
        }
        return df.withColumns(casts).drop(*LOAD_COLUMNS)

    def _write(self, df: DataFrame) -> str:
        path = filesystem.allocate_owned_folder(self.spark, self.home, _FILES)
        df.write.parquet(path)
        return path.rsplit("/", 1)[1]

    def _write_load(self, df: DataFrame, number: int, load_id: str) -> _Load:
        load_metadata = {
            "load_no": lit(number),
            "load_id": lit(_validate_name(load_id, r"[\w.-]+")),
        }
        return _Load(number, load_id, self._write(df.withColumns(load_metadata)))

    def _files_of(self, loads: list[_Load]) -> DataFrame:
        return self.spark.read.parquet(
            *[self._path(load.folder) for load in loads], mergeSchema=True
        )

    def _with_merged(
        self, loads: list[_Load], merged_loads: list[_Load], df: DataFrame
    ) -> list[_Load]:
        """Write the merged rows to one folder, assign it to the latest merged load, and return the updated loads."""
        folder_by_load = dict.fromkeys(merged_loads, _NO_FILES) | {
            merged_loads[-1]: self._write(df)
        }
        return [
            replace(load, folder=folder_by_load.get(load, load.folder))
            for load in loads
        ]

    def _add(self, generation: int, loads: list[_Load]) -> None:
        specs = " ".join(
            f"{load.partition(generation)} LOCATION {_quote_sql_literal(self._path(load.folder))}"
            for load in loads
        )
        self.spark.sql(f"ALTER TABLE {self._partitioned} ADD {specs}")

    def _switch_to(self, loads: list[_Load], has_opening: bool) -> None:
        """Publish the loads as a new generation. Only ``ALTER VIEW`` affects readers, and no files are deleted."""
        old_partitions = self._partitions()
        generation = max((number for number, _ in old_partitions), default=0) + 1
        self._add(generation, loads)
        self.spark.sql(
            f"ALTER VIEW {self.name} AS {self._shown(generation, has_opening)}"
        )
        if old_partitions:
            self.spark.sql(
                f"ALTER TABLE {self._partitioned} DROP {', '.join(load.partition(gen) for gen, load in old_partitions)}"
            )


class Warehouse:
    """A catalog database containing the raw, staging and persistent store layers."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = _validate_name(database, _IDENTIFIER_PATTERN)
        location_clause = f"LOCATION {_quote_sql_literal(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {location_clause}")
        self.location = dict(spark.sql(f"DESCRIBE DATABASE {database}").collect())[
            "Location"
        ]

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, unique_name("trialmill"), scratch_folder(spark, "warehouse"))

    def folder(self, name: str) -> str:
        """Return a path for file outputs under the warehouse location."""
        return f"{self.location}/outputs/{name}"

    def table(self, name: str) -> Table:
        name = _validate_name(name, _IDENTIFIER_PATTERN)
        return Table(self.spark, f"{self.database}.{name}", f"{self.location}/{name}")

    def raw(self, feed: Feed) -> Table:
        return self.table(f"raw_{feed.name}")

    def staging(self, feed: Feed) -> Table:
        return self.table(f"stg_{feed.name}")

    def store(self, feed: Feed) -> Table:
        return self.table(f"psa_{feed.name}")

    def quarantine(self, feed: Feed) -> Table:
        return self.table(f"quarantine_{feed.name}")
