"""Queries that run each loader from source tables into a scratch warehouse and read the result."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.errors import LoadRefusedError
from landledger.ingest import coverage, population, transitions, workbooks
from landledger.operators.reshape import cast_report_types, union_all
from landledger.schemas import STAGING_COVERAGE, STAGING_POPULATION, STAGING_TRANSITION
from landledger.session import run_concurrently
from landledger.sources.file_tree import FileTree, read_archive_lines, extract_archive
from landledger.sources.storage import scratch_folder
from landledger.sources.tables import SourceTables
from landledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Path prefixes for each workbook type.
COVERAGE_FOLDER = "cobertura/"
POPULATION_FOLDER = "moradores/"


def ingest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the population staging table: valid sheet rows, typed and with geocodes."""
    warehouse = Warehouse.scratch(spark, "population")
    population.load_population(
        SourceTables(spark, data_dir)["population_sheet"], warehouse
    )
    return cast_report_types(warehouse.read(STAGING_POPULATION))


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the coverage staging table, summed over biomes by location, class and year."""
    warehouse = Warehouse.scratch(spark, "coverage")
    coverage.load_coverage(SourceTables(spark, data_dir)["coverage_sheet"], warehouse)
    return cast_report_types(warehouse.read(STAGING_COVERAGE))


def ingest_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the export archive, then load and return the transition staging table."""
    sources = SourceTables(spark, data_dir)
    tree = extract_archive(
        sources["transition_files"], scratch_folder(spark, "exports")
    )
    warehouse = Warehouse.scratch(spark, "transitions")
    transitions.load_transitions(_validate_exports(tree.lines(), sources), warehouse)
    return cast_report_types(warehouse.read(STAGING_TRANSITION))


def ingest_coverage_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coverage workbooks and return their areas by file, geocode, class and year."""
    warehouse = Warehouse.scratch(spark, "coverage-workbooks")
    workbooks.load_coverage_workbooks(
        _extract_workbooks(spark, data_dir, COVERAGE_FOLDER), warehouse
    )
    return cast_report_types(warehouse.read(workbooks.WORKBOOK_COVERAGE))


def read_population_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population workbook rows below the headers, with numeric columns parsed."""
    tree = _extract_workbooks(spark, data_dir, POPULATION_FOLDER)
    rows, quarantine_tables = workbooks.read_population_sheets(tree)
    with Warehouse.scratch(spark, "population-workbooks").transaction() as txn:
        txn.replace_all(quarantine_tables)
    return workbooks.parse_population_cells(rows)


def refresh_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one strict and two lenient reloads, and report transition staging totals after each."""
    warehouse, batch = _prepare_staging_and_exports(spark, data_dir)
    reports = []
    for attempt, strict in enumerate([True, False, False], start=1):
        committed = True
        try:
            transitions.load_transitions(batch, warehouse, strict)
        except LoadRefusedError as error:
            log.warning("attempt %d changed nothing: %s", attempt, error)
            committed = False
        reports.append(
            warehouse.read(STAGING_TRANSITION).agg(
                F.lit(attempt).alias("attempt"),
                F.lit(committed).alias("committed"),
                F.count("*").alias("row_count"),
                F.sum("area_ha").alias("area_ha"),
            )
        )
    return cast_report_types(union_all(reports))


def merge_transition_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new exports into staging and report the action for each city and period."""
    warehouse, batch = _prepare_staging_and_exports(spark, data_dir)
    return cast_report_types(transitions.merge_transitions(batch, warehouse))


def _validate_exports(lines: DataFrame, sources: SourceTables) -> transitions.Intake:
    return transitions.validate_exports(
        lines, sources["city_folders"], sources["municipalities"]
    )


def _prepare_staging_and_exports(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, transitions.Intake]:
    """Seed the staging table with the existing rows and validate the new export files."""
    sources = SourceTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "transitions")
    _, batch = run_concurrently(
        spark,
        lambda: warehouse.replace(STAGING_TRANSITION, sources["transition_rows"]),
        lambda: _validate_exports(
            read_archive_lines(sources["transition_files"]), sources
        ),
    )
    return warehouse, batch


def _extract_workbooks(spark: SparkSession, data_dir: str, folder: str) -> FileTree:
    workbook_files = SourceTables(spark, data_dir)["workbooks"].filter(
        F.col("path").startswith(folder)
    )
    return extract_archive(workbook_files, scratch_folder(spark, "workbooks"))
