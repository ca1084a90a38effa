"""Data quality reports that run on a directory of source tables with the default study."""

from pyspark.sql import DataFrame, SparkSession

from landledger.ingest.transitions import validate_exports
from landledger.model import SourceModel
from landledger.operators.reshape import cast_report_types
from landledger.plans.build import build, inputs_from_sources
from landledger.quality import (
    expectations,
    gate,
    keys,
    reconciliation,
    sheets,
    warehouse_gate,
)
from landledger.sources.file_tree import read_archive_lines
from landledger.sources.tables import SourceTables
from landledger.sources.warehouse import Warehouse


def check_sheet_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's observed and expected row counts."""
    return sheets.row_counts(SourceTables(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each required raw column."""
    return sheets.count_required_column_nulls(SourceTables(spark, data_dir))


def check_name_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each accented city name for encoding errors in the coverage sheets."""
    sources = SourceTables(spark, data_dir)
    return sheets.diagnose_name_encoding(
        sources["coverage_sheet"], sources["municipalities"]
    )


def check_class_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classes that have conflicting parents in the sheets."""
    return sheets.find_hierarchy_conflicts(
        SourceTables(spark, data_dir)["coverage_sheet"]
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact keys with more than one staging row."""
    return keys.find_duplicate_fact_keys(SourceModel(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that reference a municipality or class missing from the dimensions."""
    return keys.count_foreign_key_violations(SourceModel(spark, data_dir))


def orphan_coverage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged coverage rows with no matching municipality."""
    return cast_report_types(keys.find_orphan_coverage(SourceModel(spark, data_dir)))


def unmatched_transition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition labels not in the legend, with the affected row count and hectares."""
    return cast_report_types(keys.find_unmatched_labels(SourceModel(spark, data_dir)))


def check_area_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's total flow per period with its territory area bounds."""
    model = SourceModel(spark, data_dir)
    return cast_report_types(
        expectations.area_conservation(model, model.sources["expectations"])
    )


def check_spot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed value and pass/fail result of each manually defined spot check."""
    model = SourceModel(spark, data_dir)
    rules = model.sources["expectations"]
    transitions = model.sources["transition_rows"]
    return cast_report_types(
        expectations.run_spot_checks(model, rules, transitions).drop("geocode")
    )


def reconcile_stock_and_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each decade's urban area change between the exports and the coverage sheets."""
    return cast_report_types(
        reconciliation.stock_against_flow(SourceModel(spark, data_dir))
    )


def reconcile_decades_with_full_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each class's net change summed over the decades with the full-span export."""
    return cast_report_types(
        reconciliation.reconcile_decades(SourceModel(spark, data_dir))
    )


def run_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blocking check's failure count and whether the data can be published."""
    reports = Warehouse.scratch(spark, "quality-reports")
    gate.run_gate(SourceModel(spark, data_dir), reports)
    return reports.read(gate.GATE_SUMMARY)


def gate_built_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the raw files and return each city's failures and publishability."""
    sources = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "warehouse")
    build(inputs_from_sources(sources), warehouse)
    warehouse_gate.check_warehouse(warehouse, sources["expectations"])
    return warehouse.read(warehouse_gate.FAILURES_PER_CITY)
