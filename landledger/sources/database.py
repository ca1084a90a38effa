"""JDBC database access. All statements are compatible with both PostgreSQL and Derby."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.errors import SettingError
from landledger.schemas import AREA_TYPE, PERCENT_TYPE, Table
from landledger.session import is_single_machine

URL_SETTING = "spark.landledger.database.url"

# Strings and decimals map to the widest types that both databases support.
_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "boolean": "BOOLEAN",
    "string": "VARCHAR(32672)",
    AREA_TYPE: "DECIMAL(31,6)",
    PERCENT_TYPE: "DECIMAL(31,1)",
}
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A client for a JDBC database.

    Attributes:
        url: The JDBC URL, including any credentials. Spark redacts it from plans and logs.
        connections: The maximum number of tasks that read or write concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    connections: int = 8

    def replace(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables in one transaction, creating any that do not exist.

        Tasks write in parallel to staging tables without key constraints. The rows are then
        inserted into the target tables, so readers never see a partial load and views and grants
        are preserved. Foreign keys are validated in bulk after the insert, which is much faster
        than row by row.
        """
        existing_tables = [table for table in dfs_by_table if self.has(table.name)]
        staging_names = {
            table: f"{table.name}_in_{uuid4().hex[:12]}" for table in dfs_by_table
        }
        try:
            inserts = [
                self._upload(table, df, staging_names[table])
                for table, df in dfs_by_table.items()
            ]
            self.execute(
                *(
                    _drop_foreign_key_sql(table, column)
                    for table in existing_tables
                    for column in table.parents
                ),
                *(f"TRUNCATE TABLE {table.name}" for table in existing_tables),
                *(
                    _create_table_sql(table)
                    for table in dfs_by_table
                    if table not in existing_tables
                ),
                *inserts,
                *(
                    _add_foreign_key_sql(table, column)
                    for table in dfs_by_table
                    for column in table.parents
                ),
            )
        finally:
            self.execute(
                *(
                    f"DROP TABLE {name}"
                    for name in staging_names.values()
                    if self.has(name)
                )
            )

    def query(
        self, sql: str, split_on: tuple[str, int, int] | None = None
    ) -> DataFrame:
        """Run a query in the database.

        Args:
            sql: The query.
            split_on: An integer partition column and its approximate lower and upper bounds, used
                to read a large result in parallel. Rows outside the bounds are still returned.
        """
        partition_options = dict(
            zip(("column", "lowerBound", "upperBound"), split_on or ())
        )
        return self.spark.read.option("fetchsize", 10_000).jdbc(
            self.url,
            f"({sql}) AS answer",
            numPartitions=self.connections,
            **partition_options,
        )

    def number(self, sql: str) -> int:
        """Run a scalar query and return its integer result, or 0 if the result is null."""
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(sql)
            result_set.next()
            return result_set.getLong(1)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connect() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def has(self, table_name: str) -> bool:
        """Return whether the table exists in the current schema."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table_name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_name
            )
            return metadata.getTables(
                None, connection.getSchema(), identifier, None
            ).next()

    @contextmanager
    def _connect(self) -> Iterator[Any]:
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _upload(self, table: Table, df: DataFrame, staging_name: str) -> str:
        """Write ``df`` to a staging table and return the INSERT that copies it into ``table``."""
        sql_types = _column_types(table)
        df = table.conform(df).withColumns(
            {
                f"{column}_length": F.length(column)
                for column in _string_key_columns(table)
            }
            | {
                c: F.col(c).cast(sql_type)
                for c, sql_type in sql_types.items()
                if sql_type.startswith("DECIMAL")
            }
        )
        df.orderBy(*table.key).write.options(
            createTableColumnTypes=", ".join(
                f"{c} {sql_types[c]}" for c in table.required
            ),
            numPartitions=self.connections,
            batchsize=10_000,
        ).jdbc(self.url, staging_name)
        # A task lost just after its commit is retried and writes duplicates. Deduplicate if so.
        distinct = (
            "DISTINCT "
            if self.number(f"SELECT count(*) FROM {staging_name}") > df.count()
            else ""
        )
        casts = ", ".join(
            f'CAST("{column}" AS {sql_type})' for column, sql_type in sql_types.items()
        )
        return f"INSERT INTO {table.name} ({_quote_columns(sql_types)}) SELECT {distinct}{casts} FROM {staging_name}"


def _quote_columns(columns: Sequence[str] | Mapping[str, str]) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _string_key_columns(table: Table) -> list[str]:
    return [column for column in table.key if table.columns[column] == "string"]


def _column_types(table: Table) -> dict[str, str]:
    """Map a table's columns to database SQL types.

    Standard SQL ignores trailing spaces in string comparisons, so each string key column gets an
    extra ``<column>_length`` column to distinguish values that differ only in trailing spaces.
    """
    sql_types = {
        column: _SQL_TYPES[data_type] for column, data_type in table.columns.items()
    }
    return sql_types | {
        f"{column}_length": "INTEGER" for column in _string_key_columns(table)
    }


def _create_table_sql(table: Table) -> str:
    primary_key = [
        *table.key,
        *(f"{column}_length" for column in _string_key_columns(table)),
    ]
    column_defs = ", ".join(
        f'"{column}" {sql_type}{"" if column in table.optional else " NOT NULL"}'
        for column, sql_type in _column_types(table).items()
    )
    return f"CREATE TABLE {table.name} ({column_defs}, PRIMARY KEY ({_quote_columns(primary_key)}))"


def _add_foreign_key_sql(table: Table, column: str) -> str:
    constraint = f'FOREIGN KEY ("{column}") REFERENCES {table.parents[column].name}'
    return f"ALTER TABLE {table.name} ADD CONSTRAINT {table.name}_{column} {constraint}"


def _drop_foreign_key_sql(table: Table, column: str) -> str:
    return f"ALTER TABLE {table.name} DROP CONSTRAINT {table.name}_{column}"


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Open the database configured by ``spark.landledger.database.url``.

    If the setting is missing, a local-mode session falls back to an in-memory Derby database,
    which needs no server and is dropped on exit.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    if not is_single_machine(spark):
        raise SettingError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # By default, Derby writes a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    derby_url = f"jdbc:derby:memory:landledger_{uuid4().hex}"
    driver_manager = spark._jvm.java.sql.DriverManager
    driver_manager.getConnection(f"{derby_url};create=true").close()
    try:
        # Concurrent writers to an in-memory table only add contention.
        yield Database(spark, derby_url, connections=1)
    finally:
        try:
            driver_manager.getConnection(f"{derby_url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
