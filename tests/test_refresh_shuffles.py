"""Tests that a refresh avoids unnecessary shuffles."""

import pyarrow.parquet as pq

from landledger.plans import refresh
from landledger.plans.views import ViewSpec
from landledger.schemas import Table
from landledger.sources import warehouse as warehouse_module
from landledger.sources.tables import create_literal_df
from tests.compare import collect_rows


def test_view_diff_adds_no_extra_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        refresh, "VIEWS", {"areas": ViewSpec(("geocode", "year"), "area_ha")}
    )
    monkeypatch.setattr(refresh, "materialize", lambda df, _: df)
    old_rows = [(1, 1, 5), (1, 2, None), (1, 3, None), (1, 4, 7), (2, 1, 1)]
    new_rows = [(1, 5, 7), (1, 3, 2), (1, 2, None), (1, 1, 5), (3, 1, 4)]
    before, after = (
        {"areas": create_literal_df(spark, rows, "geocode int, year int, area_ha int")}
        for rows in (old_rows, new_rows)
    )
    for views in (before, after):
        views["areas"] = views["areas"].repartition("geocode")
    changes_df = refresh.changed_answers(before, after)
    assert (
        changes_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert (
        "ENSURE_REQUIREMENTS"
        not in changes_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_rows(changes_df) == [
        ("areas", 1, 1, 1, 1, 2, 14),
        ("areas", 2, 0, 1, 0, 0, None),
        ("areas", 3, 1, 0, 0, 0, 4),
    ]


def test_upsert_does_not_shuffle_unchanged_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "TASK_BYTES", 1)
    table = Table("areas", {"geocode": "bigint", "area": "int"}, key=("geocode",))
    existing_rows = [(geocode, 0) for geocode in (*range(100), None)]
    warehouse.replace(
        table, create_literal_df(spark, existing_rows, table.ddl).coalesce(1)
    )
    updates_df = create_literal_df(
        spark, [(99, 1), (100, 1)], "geocode int, area int"
    ).coalesce(1)
    with warehouse.transaction() as txn:
        txn.upsert(table, updates_df)
    assert collect_rows(warehouse.read(table)) == [
        *existing_rows[:99],
        (99, 1),
        (100, 1),
        (None, 0),
    ]
    files = (
        file.removeprefix("file://") for file in warehouse.read(table).inputFiles()
    )
    assert sorted(pq.read_metadata(file).num_rows for file in files) == [2, 100]
