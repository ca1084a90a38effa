"""Quality gate that runs all blocking checks in one job and returns a single pass/fail result."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.ingest.coverage import STAGING_GRAIN
from landledger.model import FLOW_GRAIN, SourceModel
from landledger.operators.constraints import MERGED_ROWS
from landledger.operators.reshape import year_column
from landledger.quality import collection, expectations, keys, sheets
from landledger.schemas import Table
from landledger.session import run_concurrently
from landledger.sources.storage import materialize
from landledger.sources.tables import create_literal_df
from landledger.sources.warehouse import Warehouse

GATE_SUMMARY = Table(
    "quality_gate",
    {
        "check_name": "string",
        "failures": "bigint",
        "passed": "boolean",
        "may_publish": "boolean",
    },
)
PUBLISHABLE_KEY = "publishable"


def _preaggregate_model(model: SourceModel) -> SourceModel:
    """Scan the two large tables once each and materialize the aggregates shared by all checks."""
    row_count = F.count("*").alias(MERGED_ROWS)
    area_sums = (
        F.sum(column).alias(column) for column in map(year_column, model.study.years)
    )
    sheet = (
        model.sources["coverage_sheet"]
        .groupBy("sheet_id", *STAGING_GRAIN)
        .agg(row_count, *area_sums)
    )
    flows = (
        model.sources["transition_rows"]
        .groupBy(
            "geocode",
            "municipality",
            *FLOW_GRAIN,
            F.isnull("area_ha").alias("is_blank")
        )
        .agg(row_count, F.sum("area_ha").alias("area_ha"))
    )
    sheet, flows = run_concurrently(
        model.spark,
        lambda: materialize(sheet, "sheet-sums"),
        lambda: materialize(flows, "flow-sums"),
    )
    aggregated_model = SourceModel(model.spark, model.sources.folder, model.study)
    aggregated_model.sources = ChainMap(
        {"coverage_sheet": sheet, "transition_rows": flows}, model.sources
    )
    return aggregated_model


def find_failing_rows(model: SourceModel) -> dict[str, DataFrame]:
    """Return the rows that fail each blocking check, keyed by check name."""
    sources = model.sources
    status = F.col("status")
    failed = ~F.col("passed")
    area_checks = expectations.area_conservation(model, sources["expectations"])
    period_checks = collection.period_sets(model, sources["transition_rows"])
    spot_checks = expectations.run_spot_checks(
        model, sources["expectations"], sources["transition_rows"]
    )
    return {
        "check_sheet_row_counts": sheets.row_counts(sources).filter(
            status == "refused"
        ),
        "check_required_columns": sheets.count_required_column_nulls(sources).filter(
            failed
        ),
        "check_unique_keys": keys.find_duplicate_fact_keys(model),
        "check_foreign_keys": keys.count_foreign_key_violations(model).filter(failed),
        "orphan_coverage_rows": keys.find_orphan_coverage(model),
        "check_area_conservation": area_checks.filter(
            ~expectations.is_within_territory_bounds()
        ),
        "check_period_sets": period_checks.filter(failed),
        "check_spot_values": spot_checks.filter(failed),
    }


def run_gate(model: SourceModel, reports: Warehouse) -> bool:
    """Run all checks without failing fast and return whether the data can be published.

    Writes one table of failing rows per check and the `GATE_SUMMARY` to ``reports``. The same
    transaction sets the `PUBLISHABLE_KEY` marker to the checked source directory, or clears it if
    any check failed.
    """
    failing_rows = {
        Table(name): df
        for name, df in find_failing_rows(_preaggregate_model(model)).items()
    }
    with reports.transaction() as txn:
        txn.replace_all(failing_rows)
        failure_counts = run_concurrently(
            model.spark, *(txn.read(check).count for check in failing_rows)
        )
        may_publish = not any(failure_counts)
        summary_rows = [
            (check.name, n, n == 0, may_publish)
            for check, n in zip(failing_rows, failure_counts)
        ]
        txn.replace(
            GATE_SUMMARY, create_literal_df(model.spark, summary_rows, GATE_SUMMARY.ddl)
        )
        txn.marks[PUBLISHABLE_KEY] = model.sources.folder if may_publish else None
    return may_publish
