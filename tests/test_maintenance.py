"""Tests for initial loads and incremental updates of dimension and fact tables."""

import logging

import pytest
from pyspark.sql import functions as F

from landledger.model import read_named_coverage_facts
from landledger.plans import dimensions, facts, updates
from landledger.schemas import (
    DIM_CLASS,
    DIM_MUNICIPALITY,
    FACT_COVERAGE,
    FACT_TRANSITION,
)
from landledger.sources.tables import SourceTables, create_literal_df, source_schema
from landledger.study import Study
from tests.compare import collect_rows
from tests.delivery import (
    CLASSES,
    YEARS,
    place,
    make_sheet_row,
    update,
    write_source_tables,
)

URBAN = CLASSES["urban"].name
CANE = CLASSES["cane"].name


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    data_dir = write_source_tables(
        tmp_path_factory.mktemp("maintenance"),
        municipalities=[
            place(geocode, population=10**geocode) for geocode in range(1, 5)
        ],
        coverage_sheet=[make_sheet_row(1, "urban", {2025: 10})],
        coverage_updates=[
            update(1, "urban", 2025, 11, day=9),
            update(1, "urban", 2025, 99, day=2),
            update(1, "urban", 2026, 12),
            update(1, "cane", 2026, 13),
            update(2, "urban", 2026, 14),
            update(2, "urban", 2026, 15),
            update(9, "coffee", 2026, 16),
        ],
    )
    return SourceTables(spark, data_dir)


def load_model(sources, txn):
    dimensions.insert_new_municipalities(sources["municipalities"], txn)
    dimensions.insert_new_classes(
        sources["coverage_sheet"], sources["class_translations"], txn
    )
    facts.load_coverage_facts_from_sheet(sources["coverage_sheet"], txn)


def get_comparison_group_geocodes(tables):
    return [
        row[0]
        for row in collect_rows(
            tables.read(DIM_MUNICIPALITY).filter("is_comparison_group")
        )
    ]


def test_fact_and_quarantine_totals_reconcile_with_source(
    spark, awkward_dir, warehouse
):
    sources = SourceTables(spark, awkward_dir)
    with warehouse.transaction() as txn:
        load_model(sources, txn)
        facts.load_transition_facts(sources["transition_rows"], txn)

    def sum_area(df, columns=("area_ha",)):
        return sum(df.groupBy().sum(*columns).first())

    year_cols = [f"y{year}" for year in YEARS]
    invalid_coverage_df = warehouse.read(facts.QUARANTINED_COVERAGE)
    invalid_transitions_df = warehouse.read(facts.QUARANTINED_TRANSITIONS)
    coverage_ha = sum_area(warehouse.read(FACT_COVERAGE))
    transition_ha = sum_area(warehouse.read(FACT_TRANSITION))
    assert coverage_ha + sum_area(invalid_coverage_df, year_cols) == sum_area(
        sources["coverage_sheet"], year_cols
    )
    assert transition_ha + sum_area(invalid_transitions_df) == sum_area(
        sources["transition_rows"]
    )
    assert {row.reason for row in invalid_coverage_df.collect()} == {
        "unknown_geocode",
        "no_class",
    }
    assert {row.reason for row in invalid_transitions_df.collect()} == {
        "unknown_geocode",
        "unknown_origin",
        "unknown_destination",
        "no_area",
    }


def test_insert_new_municipalities_preserves_existing_rows_and_is_idempotent(
    spark, sources, warehouse
):
    rows = [(1, "Renamed", "SP", 5), (7, "Nova", "SP", 5)]
    incoming_df = create_literal_df(spark, rows, source_schema("municipalities"))
    with warehouse.transaction() as txn:
        dimensions.insert_new_municipalities(sources["municipalities"], txn)
        assert (
            collect_rows(dimensions.insert_new_municipalities(incoming_df, txn))
            == rows[1:]
        )
        assert dimensions.insert_new_municipalities(incoming_df, txn).isEmpty()
    names = collect_rows(warehouse.read(DIM_MUNICIPALITY), "municipality")
    assert names == [("Alfa",)] * 4 + [("Nova",)]


def test_comparison_flags_are_never_cleared_and_missing_anchor_is_logged(
    sources, warehouse, caplog
):
    with warehouse.transaction() as txn, caplog.at_level(logging.WARNING):
        dimensions.insert_new_municipalities(sources["municipalities"], txn)
        assert not dimensions.flag_comparison_group(txn, Study(anchor=404))
        assert get_comparison_group_geocodes(txn) == [] and "404" in caplog.text
        assert dimensions.flag_comparison_group(txn, Study(anchor=4, peer_count=1))
        assert get_comparison_group_geocodes(txn) == [3, 4]
        assert dimensions.flag_comparison_group(txn, Study(anchor=3, peer_count=1))
        dimensions.upsert_municipalities(sources["municipalities"], txn)
    assert get_comparison_group_geocodes(warehouse) == [2, 3, 4]


def test_population_update_refreshes_comparison_groups(spark, sources, warehouse):
    study = Study(peer_count=1)
    incoming_df = create_literal_df(
        spark, [(4, "Shrunk", "SP", 11)], source_schema("municipalities")
    )
    with warehouse.transaction() as txn:
        dimensions.insert_new_municipalities(sources["municipalities"], txn)
        changes_df = dimensions.refresh_comparison_groups(incoming_df, txn, study)
        assert collect_rows(changes_df.filter("anchor_geocode = 1")) == [
            (1, 2, "left"),
            (1, 4, "joined"),
        ]
        assert dimensions.refresh_comparison_groups(incoming_df, txn, study).isEmpty()
    peers_df = warehouse.read(dimensions.COMPARISON_GROUPS).filter("peer_rank > 0")
    assert collect_rows(peers_df, "anchor_geocode", "member_geocode") == [
        (1, 4),
        (2, 4),
        (3, 2),
        (4, 1),
    ]


def run_and_assert_idempotent(job, sources, warehouse):
    """Run an update job twice, assert idempotency, and return coverage rows with positive area."""
    with warehouse.transaction() as txn:
        load_model(sources, txn)
    initial_folders = set(warehouse.snapshot().folders())
    results = []
    for _ in range(2):
        with warehouse.transaction() as txn:
            job(sources["coverage_updates"], sources["class_translations"], txn)
            txn.verify(FACT_COVERAGE)
        results.append(
            collect_rows(read_named_coverage_facts(txn).filter(F.col("area_ha") > 0))
        )
    assert results[0] == results[1]
    assert job is updates.upsert_coverage or initial_folders <= set(
        warehouse.snapshot().folders()
    )
    classes_df = warehouse.read(DIM_CLASS)
    assert collect_rows(classes_df, "class_id", "class_name_en") == [
        (1, URBAN),
        (2, CANE),
    ]
    return results[0]


def test_append_is_atomic_per_batch_and_idempotent(sources, warehouse):
    stored_rows = run_and_assert_idempotent(updates.append_coverage, sources, warehouse)
    assert stored_rows == [
        (1, CANE, 2026, 13),
        (1, URBAN, 2025, 10),
        (1, URBAN, 2026, 12),
    ]
    assert collect_rows(
        warehouse.read(updates.QUARANTINED_BATCHES).groupBy("status").count()
    ) == [
        ("key_exists", 4),
        ("repeated_key", 2),
        ("unknown_geocode", 1),
    ]


def test_upsert_keeps_latest_record_per_key(sources, warehouse):
    stored_rows = run_and_assert_idempotent(updates.upsert_coverage, sources, warehouse)
    assert stored_rows == [
        (1, CANE, 2026, 13),
        (1, URBAN, 2025, 11),
        (1, URBAN, 2026, 12),
        (2, URBAN, 2026, 15),
    ]
    assert collect_rows(
        warehouse.read(updates.QUARANTINED_UPDATES), "geocode", "area_ha"
    ) == [(9, 16)]
