"""Test copying the model over JDBC, using an embedded Derby database."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from landledger.schemas import AREA_TYPE, Table
from landledger.session import session_settings
from landledger.sources.database import URL_SETTING, open_database
from landledger.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.worked_example import ALFA, STUDY

PARENT_TABLE = Table("parent", {"id": "int"}, key=("id",))
CHILD_TABLE = Table(
    "child",
    {"id": "int", "period": "string", "note": "string", "area_ha": AREA_TYPE},
    optional=("note",),
    key=("id", "period"),
    parents={"id": PARENT_TABLE},
)
CHILD_ROWS = [
    (1, "São", None, Decimal("0.000001")),
    (1, "São ", " d'Oeste ", Decimal("123456789012345678.654321")),
]


@pytest.fixture
def database(spark):
    with open_database(spark) as db:
        yield db


def populate_database(database, child_rows):
    rows_by_table = {PARENT_TABLE: [(1,)], CHILD_TABLE: child_rows}
    database.replace(
        {
            table: create_literal_df(database.spark, rows, table.ddl)
            for table, rows in rows_by_table.items()
        }
    )


def read_table_rows(database, table):
    return collect_rows(database.query(f"SELECT * FROM {table.name}"), *table.columns)


@pytest.mark.parametrize(
    "bad_row", [(1, "São", "repeated key", 1), (2, "orphan", None, 1)]
)
def test_key_constraint_violation_preserves_existing_data(database, bad_row):
    populate_database(database, CHILD_ROWS)
    with pytest.raises(Py4JJavaError, match="constraint"):
        populate_database(database, [CHILD_ROWS[0], bad_row])
    assert read_table_rows(database, CHILD_TABLE) == CHILD_ROWS
    assert (
        database.number("SELECT count(*) FROM sys.systables WHERE tabletype = 'T'") == 2
    )


def test_task_retry_does_not_duplicate_rows(database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table):
        original_jdbc(writer, url, table)
        original_jdbc(writer, url, table, mode="append")

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    populate_database(database, CHILD_ROWS)
    assert read_table_rows(database, CHILD_TABLE) == CHILD_ROWS


def test_configured_database_is_used_and_persists_after_close(spark, database):
    with session_settings(spark, {URL_SETTING: database.url}), open_database(
        spark
    ) as configured_db:
        populate_database(configured_db, CHILD_ROWS)
        partitioned_df = configured_db.query(
            "SELECT * FROM child", split_on=("id", 10, 90)
        )
        assert collect_rows(partitioned_df, *CHILD_TABLE.columns) == CHILD_ROWS
    assert read_table_rows(database, CHILD_TABLE) == CHILD_ROWS
