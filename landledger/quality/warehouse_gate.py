"""Data quality gate for a built warehouse. Reads only the stored tables and the rules."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.errors import LoadRefusedError
from landledger.model import StoredModel
from landledger.operators.joins import lookup_join
from landledger.operators.reshape import union_all
from landledger.quality import collection, expectations
from landledger.schemas import (
    AREA_TYPE,
    MODEL_TABLES,
    STAGING_COVERAGE,
    STAGING_TABLES,
    STAGING_TRANSITION,
    Table,
)
from landledger.session import run_concurrently
from landledger.sources.storage import materialize
from landledger.sources.warehouse import Snapshot, Transaction, Warehouse
from landledger.study import DEFAULT_STUDY, Study

FAILURES_PER_CITY = Table(
    "warehouse_gate",
    {
        "check_name": "string",
        "geocode": "bigint",
        "report_rows": "bigint",
        "failures": "bigint",
        "may_publish": "boolean",
    },
    optional=("geocode",),
)

# Bounds used by the last gate run, stored so a copy of the facts can be validated against them.
CHECKED_BOUNDS = Table(
    "checked_territory_bounds",
    {"geocode": "bigint", "low_ha": AREA_TYPE, "high_ha": AREA_TYPE},
    optional=("geocode", "low_ha", "high_ha"),
)

GATE_RESULT_KEY = "warehouse_gate"

_CHECKED_TABLES = (*STAGING_TABLES, *MODEL_TABLES)


def _build_check_reports(
    snapshot: Snapshot, rules_df: DataFrame, study: Study
) -> dict[str, DataFrame]:
    """Return a report per check name, each with ``geocode`` and ``passed`` columns."""
    model = StoredModel(snapshot, study)
    staging_df = snapshot.read(STAGING_TRANSITION)
    geocodes_df = model.municipalities.select("geocode")
    orphans_df = lookup_join(
        snapshot.read(STAGING_COVERAGE), geocodes_df, ["geocode"], "left_anti"
    )
    territories_df = expectations.area_conservation(model, rules_df)
    return {
        "orphan_coverage_rows": orphans_df.withColumn("passed", F.lit(False)),
        "check_area_conservation": territories_df.withColumn(
            "passed", expectations.is_within_territory_bounds()
        ),
        "check_period_sets": collection.period_sets(model, staging_df),
        "check_spot_values": expectations.run_spot_checks(model, rules_df, staging_df),
    }


def _run_check(name: str, report: DataFrame, draft: Transaction) -> DataFrame:
    results_df = materialize(report, name)
    draft.replace(Table(name), results_df.filter("NOT passed"))
    agg_exprs = F.count("*").alias("report_rows"), F.count_if(~F.col("passed")).alias(
        "failures"
    )
    return results_df.groupBy(F.lit(name).alias("check_name"), "geocode").agg(
        *agg_exprs
    )


def check_warehouse(
    warehouse: Warehouse, rules_df: DataFrame, study: Study = DEFAULT_STUDY
) -> bool:
    """Run all checks without failing fast and return whether the warehouse can be published.

    A single release writes a table of failing rows per check, `FAILURES_PER_CITY` and the gate
    result under `GATE_RESULT_KEY`. The result records the data version that was checked, so any
    later load invalidates it.
    """
    with warehouse.transaction() as draft, draft.sized_tasks():
        checks = (
            partial(_run_check, *item, draft)
            for item in _build_check_reports(draft, rules_df, study).items()
        )
        counts_df = union_all(run_concurrently(warehouse.spark, *checks))
        passed = counts_df.filter("failures > 0").isEmpty()
        draft.replace_all(
            {
                FAILURES_PER_CITY: counts_df.withColumn("may_publish", F.lit(passed)),
                CHECKED_BOUNDS: expectations.get_territory_bounds(rules_df),
            }
        )
        draft.marks[GATE_RESULT_KEY] = {
            "content": draft.version(_CHECKED_TABLES),
            "passed": passed,
        }
    return passed


def require_gate_passed(snapshot: Snapshot) -> None:
    """Raise `LoadRefusedError` unless the current data version has passed `check_warehouse`."""
    gate_result = snapshot.marks.get(GATE_RESULT_KEY)
    if not gate_result or gate_result["content"] != snapshot.version(_CHECKED_TABLES):
        raise LoadRefusedError(
            "the warehouse has not been checked since it last changed"
        )
    if not gate_result["passed"]:
        raise LoadRefusedError(
            f"the warehouse failed its checks; see {FAILURES_PER_CITY.name}"
        )
