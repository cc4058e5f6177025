"""Read and write relational database tables over JDBC."""

import os
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from trialmill.runtime import rebalance_partitions

SETTINGS_PREFIX = "spark.trialmill.jdbc."
PASSWORD_VARIABLE = "TRIALMILL_JDBC_PASSWORD"
ID_COLUMNS = ("id", "row_id", "event_id", "case_id")


@dataclass(frozen=True)
class Database:
    """A database configured by Spark JDBC options such as ``url``, ``driver`` and ``user``, which ``repr`` omits."""

    options: Mapping[str, str] = field(repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured in ``spark.trialmill.jdbc.*``, if any, with the password from the environment."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if PASSWORD_VARIABLE in os.environ:
            options["password"] = os.environ[PASSWORD_VARIABLE]
        return cls(options) if "url" in options else None

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, creating the table if it does not exist."""
        self._load(df, table, mode="append")

    def reload(self, df: DataFrame, table: str) -> None:
        """Truncate and reload the table, preserving its definition. Create it if it does not exist."""
        self._load(df, table, mode="overwrite", truncate="true")

    def recreate(self, df: DataFrame, table: str) -> None:
        """Drop the table and recreate it from the DataFrame."""
        self._load(df, table, mode="overwrite")

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: str | None = None,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Read the selected columns of a table in parallel, range-partitioned on the integer column ``split_by``.

        The partition column defaults to the table's ID column. Without one, the read uses a single connection.
        """
        reader = self._reader(spark).option("dbtable", table)
        id_columns = (
            name
            for name, dtype in reader.load().dtypes
            if name.lower() in ID_COLUMNS and dtype in ("int", "bigint")
        )
        if split_by := split_by or next(id_columns, None):
            column = self._dialect(spark).quoteIdentifier(split_by)
            lower_bound, upper_bound = self._ask(
                spark,
                f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}",
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load().select(*columns)

    def publish_view(self, spark: SparkSession, view: str, table: str) -> None:
        """Create or replace a view of all columns of a table, in one transaction where the database allows it."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JdbcOptionsInWrite(
            spark._jvm.PythonUtils.toScalaMap({**self.options, "dbtable": view})
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            view_exists = jdbc.JdbcUtils.tableExists(connection, options)
            connection.setAutoCommit(False)
            try:
                for statement in [f"DROP VIEW {view}"] * view_exists + [
                    f"CREATE VIEW {view} AS SELECT * FROM {table}"
                ]:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        reader = spark.read.format("jdbc").options(
            fetchsize=self.batch_rows, preferTimestampNTZ=True
        )
        return reader.options(**self.options)

    def _ask(self, spark: SparkSession, query: str) -> Row:
        """Push an aggregate query down to the database and return its single result row."""
        return self._reader(spark).load(query=query).collect()[0]

    def _load(self, df: DataFrame, table: str, **setup_options: str) -> None:
        """Prepare the table with an empty write, insert the rows, and validate the row count.

        Each task runs in one transaction, so a failed task is rolled back. However, a task whose executor is lost
        just after committing is retried, and only the row count can reveal the resulting duplicates.
        """

        def write(output_df: DataFrame, **save_options: str) -> None:
            writer = output_df.write.format("jdbc").options(
                batchsize=self.batch_rows, numPartitions=self.connections
            )
            writer.options(**self.options).save(dbtable=table, **save_options)

        def count_table_rows() -> int:
            return self._ask(
                df.sparkSession, f"SELECT COUNT(*) AS row_count FROM {table}"
            )[0]

        input_count = df.count()
        write(df.limit(0), **setup_options)
        expected_count = count_table_rows() + input_count
        write(rebalance_partitions(df), mode="append")
        if (actual_count := count_table_rows()) != expected_count:
            raise RuntimeError(
                f"{table} has {actual_count} rows instead of {expected_count} and must be reloaded."
            )
