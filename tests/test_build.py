"""Test the full build: views, reruns, and recovery from a failure at any stage."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from landledger.errors import LoadRefusedError, SettingError
from landledger.plans.build import build
from landledger.plans.dimensions import COMPARISON_GROUPS, write_comparison_groups
from landledger.plans.views import (
    VIEWS,
    cache_views,
    publish_tables_and_views,
    publish_views,
    summarize_views,
)
from landledger.schemas import (
    DIM_CLASS,
    DIM_MUNICIPALITY,
    FACT_COVERAGE,
    MODEL_TABLES,
    STAGING_COVERAGE,
    STAGING_TABLES,
    STAGING_TRANSITION,
)
from landledger.sources.warehouse import Transaction
from landledger.streaming.monitoring import DAILY_INTAKE
from tests.compare import collect_rows
from tests.worked_example import ALFA, STUDY


def collect_table_rows(warehouse):
    return {
        table: collect_rows(warehouse.read(table))
        for table in (*STAGING_TABLES, *MODEL_TABLES)
    }


def run_build_with_failure(failing_table, inputs, warehouse):
    """Run or resume a build, injecting a failure after one row is written to ``failing_table``."""
    original_replace = Transaction.replace

    def replace_with_failure(txn, table, df):
        original_replace(txn, table, df.limit(1) if table is failing_table else df)
        if table is failing_table:
            raise ConnectionError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Transaction, "replace", replace_with_failure)
        build(inputs, warehouse, STUDY, resume=True)


def test_anchor_and_peers_are_flagged(example_warehouse):
    group_df = example_warehouse.read(DIM_MUNICIPALITY).filter("is_comparison_group")
    assert {row.municipality for row in group_df.collect()} == {
        "Alfa",
        "Beta",
        "Gama",
        "São Delta",
        "Épsilon",
    }


def test_views_can_be_joined_in_sql(spark, example_warehouse):
    publish_views(example_warehouse.snapshot(), STUDY)
    joined_df = spark.sql(
        """
        SELECT municipality, rank_absoluto, max(pastagem_pct)
        FROM pasture_to_urban_ranking JOIN pasture_share_by_period USING (geocode)
        WHERE anchor_geocode = :anchor AND municipality IN ('Alfa', 'São Delta')
        GROUP BY ALL
        """,
        args={"anchor": ALFA},
    )
    assert collect_rows(joined_df) == [("Alfa", 1, 84), ("São Delta", 4, 100)]
    assert summarize_views(spark).filter("row_count > 0").count() == len(VIEWS) == 8


def test_anchor_views_match_full_views_filtered_by_anchor(spark, example_warehouse):
    publish_tables_and_views(example_warehouse.snapshot(), STUDY)
    for view in VIEWS:
        expected = [
            row[1:] for row in collect_rows(spark.table(view)) if row[0] == ALFA
        ]
        assert collect_rows(spark.table(f"anchor_{view}")) == expected != []


def test_filtered_queries_use_cached_views(spark, example_warehouse, capsys):
    publish_views(example_warehouse.snapshot(), STUDY)
    cache_views(spark)
    spark.sql(
        "SELECT * FROM pasture_to_urban_ranking WHERE municipality = 'Beta'"
    ).explain()
    spark.catalog.clearCache()
    assert "InMemoryRelation" in capsys.readouterr().out


def test_build_resumed_after_each_failure_matches_uninterrupted_build(
    example_inputs, example_warehouse, warehouse
):
    for table in (STAGING_COVERAGE, DIM_CLASS, STAGING_TRANSITION, FACT_COVERAGE):
        run_build_with_failure(table, example_inputs, warehouse)
        assert not any(collect_table_rows(warehouse).values())
    with pytest.raises(SettingError, match="other parameters"):
        build(example_inputs, warehouse, replace(STUDY, peer_count=2), resume=True)
    truncated_inputs = replace(
        example_inputs, coverage_sheet=example_inputs.coverage_sheet.limit(3)
    )
    with pytest.raises(SettingError, match="other inputs"):
        build(truncated_inputs, warehouse, STUDY, resume=True)

    assert build(example_inputs, warehouse, STUDY, resume=True) == [FACT_COVERAGE.name]
    assert collect_table_rows(warehouse) == collect_table_rows(example_warehouse)


def test_rerun_overwrites_tables_unless_load_is_rejected(
    example_inputs, example_warehouse, warehouse
):
    duplicated_coverage_df = example_inputs.coverage_sheet.unionByName(
        example_inputs.coverage_sheet
    )
    build(
        replace(example_inputs, coverage_sheet=duplicated_coverage_df),
        warehouse,
        replace(STUDY, peer_count=5),
    )
    rows_before = collect_table_rows(warehouse)
    assert rows_before != collect_table_rows(example_warehouse)

    duplicate_labels_df = example_inputs.class_translations.withColumn(
        "class_name_pt", F.lit("Soja")
    )
    with pytest.raises(LoadRefusedError, match="class_name_pt"):
        build(
            replace(example_inputs, class_translations=duplicate_labels_df),
            warehouse,
            STUDY,
        )
    with pytest.raises(LoadRefusedError, match="expected 3 coverage sheet rows"):
        build(replace(example_inputs, expected_coverage_rows=3), warehouse, STUDY)
    assert collect_table_rows(warehouse) == rows_before

    with warehouse.transaction() as txn:
        write_comparison_groups(txn)
        txn.declare(DAILY_INTAKE)
    assert len(build(example_inputs, warehouse, STUDY)) == 7
    assert collect_table_rows(warehouse) == collect_table_rows(example_warehouse)
    assert warehouse.snapshot().has(DAILY_INTAKE) and not warehouse.snapshot().has(
        COMPARISON_GROUPS
    )
