"""Unpivot wide coverage sheets (one column per year) into long-format staging rows."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.constraints import validate_row_count
from landledger.operators.reshape import sum_years, unpivot_years
from landledger.schemas import CLASS_LEVELS, STAGING_COVERAGE, Table
from landledger.sources.warehouse import Warehouse
from landledger.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

# Sheet rows that share this key differ only by biome or sub-area, so their areas are summed.
STAGING_GRAIN = ("geocode", "municipality", "state", *CLASS_LEVELS)


def stage_coverage(sheet_df: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Aggregate to the staging grain and unpivot the year columns. Rows with null keys are kept."""
    return unpivot_years(sum_years(sheet_df, STAGING_GRAIN, study.years), study.years)


def load_coverage(
    sheet_df: DataFrame,
    warehouse: Warehouse,
    study: Study = DEFAULT_STUDY,
    state: str | None = None,
    cities: Sequence[str] | None = None,
    expected_rows: int | None = None,
    set_aside: Mapping[Table, DataFrame] | None = None,
) -> int:
    """Replace the coverage staging table and return its row count.

    Args:
        sheet_df: Wide-format coverage sheet rows.
        warehouse: Target warehouse for the staging table.
        study: Study that defines the years to load.
        state: Optional state filter, using the full name as spelled in the sheets.
        cities: Optional city names to filter by.
        expected_rows: Expected sheet row count before filtering. A mismatch aborts the load
            before anything is written.
        set_aside: Quarantine tables from reading the sheets, committed only if the load succeeds.
    """
    validate_row_count(sheet_df, expected_rows, "coverage sheet rows")
    if state is not None:
        sheet_df = sheet_df.filter(F.col("state") == state)
    if cities is not None:
        sheet_df = sheet_df.filter(F.col("municipality").isin(list(cities)))
    with warehouse.transaction() as txn:
        txn.replace_all(
            {STAGING_COVERAGE: stage_coverage(sheet_df, study), **(set_aside or {})}
        )
    row_count = txn.read(STAGING_COVERAGE).count()
    log.info("loaded %d rows into %s", row_count, STAGING_COVERAGE.name)
    return row_count
