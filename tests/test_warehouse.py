"""Tests that warehouse table writes are atomic."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landledger.errors import (
    ConflictError,
    LoadRefusedError,
    MissingTableError,
    SettingError,
)
from landledger.schemas import Table
from landledger.sources import warehouse as warehouse_module
from landledger.sources.storage import scratch_folder
from landledger.sources.tables import create_literal_df
from landledger.sources.warehouse import Warehouse
from tests.compare import collect_rows

COLUMNS = {"id": "int", "value": "string"}
KEYED_TABLE = Table("keyed", COLUMNS, key=("id",))
SLICED_TABLE = Table("sliced", COLUMNS, slice_key=("id",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, KEYED_TABLE.ddl)


def test_read_requires_loaded_or_declared_table(warehouse):
    with pytest.raises(MissingTableError, match="keyed"):
        warehouse.read(KEYED_TABLE)
    with warehouse.transaction() as txn:
        txn.declare(KEYED_TABLE)
    assert warehouse.read(KEYED_TABLE).dtypes == list(COLUMNS.items())
    assert warehouse.read(KEYED_TABLE).isEmpty()


def test_commit_is_atomic_and_preserves_snapshot_isolation(warehouse, rows):
    warehouse.replace(KEYED_TABLE, rows((1, "old")))
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as txn:
        txn.replace_all({KEYED_TABLE: rows((2, "new")), SLICED_TABLE: rows((3, "new"))})
        assert collect_rows(warehouse.read(KEYED_TABLE)) == [(1, "old")]
        assert not warehouse.snapshot().has(SLICED_TABLE)
    new_snapshot = Warehouse(warehouse.spark, warehouse.root).snapshot()
    assert [
        collect_rows(new_snapshot.read(table)) for table in new_snapshot.tables()
    ] == [[(2, "new")], [(3, "new")]]
    assert collect_rows(old_snapshot.read(KEYED_TABLE)) == [(1, "old")]


def test_partially_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    warehouse.replace(KEYED_TABLE, rows((1, "old")))
    failing_expr = F.when(F.col("id") < 90, "new").otherwise(
        F.raise_error("disk on fire")
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        warehouse.replace(
            KEYED_TABLE, spark.range(100).withColumn("value", failing_expr)
        )
    assert collect_rows(warehouse.read(KEYED_TABLE)) == [(1, "old")]


def test_duplicate_key_rolls_back_entire_transaction(warehouse, rows):
    warehouse.replace(KEYED_TABLE, rows((1, "old")))
    with pytest.raises(LoadRefusedError), warehouse.transaction() as txn:
        txn.replace(SLICED_TABLE, rows((1, "new")))
        txn.append(KEYED_TABLE, rows((1, "again")))
        txn.verify(KEYED_TABLE)
    assert collect_rows(warehouse.read(KEYED_TABLE)) == [(1, "old")]
    assert not warehouse.snapshot().has(SLICED_TABLE)


def test_concurrent_transactions_on_different_tables_both_commit(warehouse, rows):
    with warehouse.transaction() as slow_txn:
        slow_txn.replace(KEYED_TABLE, rows((1, "slow")))
        warehouse.replace(SLICED_TABLE, rows((2, "quick")))
    assert [table.name for table in warehouse.snapshot().tables()] == [
        "keyed",
        "sliced",
    ]


def test_upsert_replaces_whole_slices_and_preserves_later_appends(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.append(SLICED_TABLE, rows((1, "a"), (1, "b"), (2, "c")))
        txn.append(SLICED_TABLE, rows((1, "d")))
        txn.upsert(SLICED_TABLE, rows((1, "e"), (1, "e"), (3, "f")))
        txn.append(SLICED_TABLE, rows((1, "g")))
        txn.upsert(SLICED_TABLE, rows((3, "h")))
    assert collect_rows(warehouse.read(SLICED_TABLE)) == [
        (1, "e"),
        (1, "e"),
        (1, "g"),
        (2, "c"),
        (3, "h"),
    ]


@pytest.mark.parametrize("change", ["append", "upsert"])
def test_concurrent_write_conflict_fails_later_commit(warehouse, rows, change):
    warehouse.replace(KEYED_TABLE, rows((1, "old")))
    with pytest.raises(
        ConflictError, match="keyed"
    ), warehouse.transaction() as slow_txn:
        getattr(slow_txn, change)(KEYED_TABLE, rows((2, "slow")))
        with Warehouse(warehouse.spark, warehouse.root).transaction() as quick_txn:
            quick_txn.append(KEYED_TABLE, rows((3, "quick")))
    assert collect_rows(warehouse.read(KEYED_TABLE)) == [(1, "old"), (3, "quick")]


def test_stale_read_aborts_transaction(warehouse, rows):
    warehouse.replace(KEYED_TABLE, rows((1, "old")))
    with pytest.raises(ConflictError), warehouse.transaction() as slow_txn:
        slow_txn.replace(SLICED_TABLE, slow_txn.read(KEYED_TABLE))
        warehouse.replace(KEYED_TABLE, rows((1, "new")))
    assert not warehouse.snapshot().has(SLICED_TABLE)


def test_upserts_keep_small_table_in_single_folder(warehouse, rows):
    for step in range(4):
        with warehouse.transaction() as txn:
            txn.upsert(KEYED_TABLE, rows((step, "first"), (step - 1, "second")))
        assert len(warehouse.snapshot().folders()) == 1
    overwritten_rows = [(key, "second") for key in range(-1, 3)]
    assert collect_rows(warehouse.read(KEYED_TABLE)) == [
        *overwritten_rows,
        (3, "first"),
    ]


def test_upsert_into_large_table_rewrites_only_affected_partitions(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "PART_BYTES", 1)
    monkeypatch.setattr(warehouse_module, "MAX_PARTS", 8)
    warehouse.replace(KEYED_TABLE, rows(*((key, "old") for key in range(200))))
    with warehouse.transaction() as txn:
        txn.upsert(KEYED_TABLE, rows((0, "new")))
        folders_before = set(txn.folders())
        txn.upsert(KEYED_TABLE, rows((1, "new")))
        assert (
            len(folders_before) == 8 and len(folders_before - set(txn.folders())) == 1
        )
        txn.append(KEYED_TABLE, rows((200, "old"), (201, "old")))
        txn.upsert(
            KEYED_TABLE, rows(), instead_of=rows((2, ""), (201, "")).select("id")
        )
    unchanged_rows = [(key, "old") for key in range(3, 201)]
    assert collect_rows(warehouse.read(KEYED_TABLE)) == [
        (0, "new"),
        (1, "new"),
        *unchanged_rows,
    ]


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
