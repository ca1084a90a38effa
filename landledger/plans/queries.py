"""Warehouse jobs that load a source directory into a scratch warehouse and return the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.ingest.population import validate_population
from landledger.ingest.transitions import validate_exports
from landledger.model import read_named_coverage_facts, read_named_transition_facts
from landledger.operators.joins import estimated_bytes
from landledger.operators.reshape import cast_report_types
from landledger.plans import build, dimensions, facts, pages, refresh, updates, views
from landledger.schemas import (
    DIM_CLASS,
    DIM_MUNICIPALITY,
    FACT_COVERAGE,
    FACT_TRANSITION,
    MODEL_TABLES,
    STAGING_TRANSITION,
    Table,
)
from landledger.session import run_concurrently
from landledger.sources.database import open_database
from landledger.sources.file_tree import read_archive_lines
from landledger.sources.storage import materialize, limit_task_size
from landledger.sources.tables import SourceTables
from landledger.sources.warehouse import Warehouse

_COVERAGE_MODEL = (DIM_MUNICIPALITY, DIM_CLASS, FACT_COVERAGE)
_TRANSITION_MODEL = (DIM_MUNICIPALITY, DIM_CLASS, FACT_TRANSITION)
_STAGED_MODEL = (*MODEL_TABLES, STAGING_TRANSITION)


def load_dim_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all municipalities, with ``is_new`` set on those the new population edition adds."""
    sources = SourceTables(spark, data_dir)
    with _load_into_warehouse(sources, [DIM_MUNICIPALITY]).transaction() as txn:
        inserted = dimensions.insert_new_municipalities(
            _read_new_population_edition(sources), txn
        )
    return (
        txn.read(DIM_MUNICIPALITY)
        .drop("is_comparison_group")
        .join(
            inserted.select("geocode", F.lit(True).alias("is_new")), "geocode", "left"
        )
        .fillna({"is_new": False})
    )


def mark_comparison_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality dimension with the study's anchor city and its peers flagged."""
    with _load_into_warehouse(
        SourceTables(spark, data_dir), [DIM_MUNICIPALITY]
    ).transaction() as txn:
        dimensions.flag_comparison_group(txn)
    return txn.read(DIM_MUNICIPALITY)


def refresh_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that enter or leave each comparison group given the new population data."""
    sources = SourceTables(spark, data_dir)
    with _load_into_warehouse(sources, [DIM_MUNICIPALITY]).transaction() as txn:
        return dimensions.refresh_comparison_groups(
            _read_new_population_edition(sources), txn
        )


def load_dim_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class dimension: every mapped class with its id, hierarchy and Portuguese label."""
    return cast_report_types(
        _load_into_warehouse(SourceTables(spark, data_dir), [DIM_CLASS]).read(DIM_CLASS)
    )


def extend_dim_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's id before and after inserting new classes from the coverage updates."""
    sources = SourceTables(spark, data_dir)
    with _load_into_warehouse(sources, [DIM_CLASS]).transaction() as txn:
        old_ids = txn.read(DIM_CLASS).selectExpr(
            "class_name_en", "class_id AS old_class_id"
        )
        dimensions.insert_new_classes(
            sources["coverage_updates"], sources["class_translations"], txn
        )
    is_new = F.col("old_class_id").isNull().alias("is_new")
    class_ids = cast_report_types(
        txn.read(DIM_CLASS).join(old_ids, "class_name_en", "left")
    )
    return class_ids.select(
        "class_name_en", "class_name_pt", is_new, "old_class_id", "class_id"
    )


def load_fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated coverage facts, with class ids resolved to names."""
    warehouse = _load_into_warehouse(SourceTables(spark, data_dir), _COVERAGE_MODEL)
    return cast_report_types(read_named_coverage_facts(warehouse.snapshot()))


def load_fact_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated transition facts, with class ids resolved to English names."""
    warehouse = _load_into_warehouse(SourceTables(spark, data_dir), _TRANSITION_MODEL)
    named_facts = cast_report_types(
        read_named_transition_facts(warehouse.snapshot(), "class_name_en")
    )
    return named_facts.withColumnsRenamed(
        {"class_from": "class_from_en", "class_to": "class_to_en"}
    )


def append_coverage_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coverage updates append-only and return the status of each city-year batch."""
    sources = SourceTables(spark, data_dir)
    with _load_into_warehouse(sources, _COVERAGE_MODEL).transaction() as txn:
        updates.append_coverage(
            sources["coverage_updates"], sources["class_translations"], txn
        )
    return cast_report_types(updates.build_batch_report(txn))


def upsert_coverage_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest corrections and return the coverage facts with their previous areas."""
    sources = SourceTables(spark, data_dir)
    with _load_into_warehouse(sources, _COVERAGE_MODEL).transaction() as txn:
        updates.upsert_coverage(
            sources["coverage_updates"], sources["class_translations"], txn
        )
    return cast_report_types(updates.build_change_report(txn))


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from the raw sheets and export files and return the size of each table."""
    warehouse = Warehouse.scratch(spark, "warehouse")
    build.build(build.inputs_from_sources(SourceTables(spark, data_dir)), warehouse)
    return cast_report_types(build.summarize_tables(warehouse.snapshot()))


def publish_analysis_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model, publish the standard views and return their row counts and total hectares."""
    views.publish_views(
        _load_into_warehouse(SourceTables(spark, data_dir), MODEL_TABLES).snapshot()
    )
    return cast_report_types(views.summarize_views(spark))


def refresh_published_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the coverage updates and new exports and return the changes per view and city."""
    sources = SourceTables(spark, data_dir)
    lines = read_archive_lines(sources["transition_files"])
    warehouse, exports = run_concurrently(
        spark,
        lambda: _load_into_warehouse(sources, _STAGED_MODEL),
        lambda: validate_exports(
            lines, sources["city_folders"], sources["municipalities"]
        ),
    )
    views.publish_views(warehouse.snapshot())
    old_views = views.get_published_views(spark)
    refresh.refresh(
        warehouse, sources["class_translations"], sources["coverage_updates"], exports
    )
    with warehouse.snapshot().sized_tasks():
        return cast_report_types(
            refresh.changed_answers(old_views, views.get_published_views(spark))
        )


def serve_dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and hectares per panel of each visitor's page, using cached views."""
    sources = SourceTables(spark, data_dir)
    views.publish_views(_load_into_warehouse(sources, MODEL_TABLES).snapshot())
    views.cache_views(spark)
    return cast_report_types(
        pages.summarize_page_panels(sources["dashboard_selections"])
    )


def _read_new_population_edition(sources: SourceTables) -> DataFrame:
    staged, _ = validate_population(sources["population_sheet"])
    return dimensions.deduplicate_municipalities(staged)


def _load_into_warehouse(sources: SourceTables, tables: Sequence[Table]) -> Warehouse:
    """Create a scratch warehouse and populate the given ``tables`` from the sources."""
    warehouse = Warehouse.scratch(sources.spark, "warehouse")
    municipalities = sources["municipalities"]
    sheet = sources["coverage_sheet"]
    transitions = sources["transition_rows"].select(*STAGING_TRANSITION.columns)
    input_bytes = estimated_bytes(sheet) + estimated_bytes(transitions)
    with warehouse.transaction() as txn, limit_task_size(sources.spark, input_bytes):
        upstream_loaders = {
            DIM_MUNICIPALITY: lambda: dimensions.insert_new_municipalities(
                municipalities, txn
            ),
            DIM_CLASS: lambda: dimensions.insert_new_classes(
                sheet, sources["class_translations"], txn
            ),
            STAGING_TRANSITION: lambda: txn.replace(STAGING_TRANSITION, transitions),
        }
        fact_loaders = {
            FACT_COVERAGE: lambda: facts.load_coverage_facts_from_sheet(sheet, txn),
            FACT_TRANSITION: lambda: facts.load_transition_facts(transitions, txn),
        }
        for loaders in (upstream_loaders, fact_loaders):
            run_concurrently(
                sources.spark, *(loaders[table] for table in tables if table in loaders)
            )
    return warehouse
