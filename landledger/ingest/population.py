"""Parse population sheets with positional columns into typed staging rows."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.numbers import parse_count
from landledger.operators.constraints import validate_row_count
from landledger.schemas import STAGING_POPULATION, Table
from landledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINED_POPULATION = Table("quarantine_population")

# Each sheet starts with title and header rows. Data rows contain these cells, followed by a note.
HEADER_ROWS = 2
CELLS = ("state", "uf_code", "municipality_code", "municipality", "population")
NUMBER_CELLS = ("uf_code", "municipality_code", "population")
MUNICIPALITY_CODES_PER_STATE = 100_000


def expand_cells_to_columns(sheet_df: DataFrame) -> DataFrame:
    """Expand the ``cells`` array into named string columns. Missing trailing cells become null."""
    cell_columns = {name: F.get("cells", index) for index, name in enumerate(CELLS)}
    return sheet_df.withColumns(cell_columns).drop("cells")


def is_municipality_row() -> Column:
    """Match rows with an uppercase two-letter state code, excluding titles, headers and footnotes."""
    return (F.col("row_index") >= HEADER_ROWS) & F.col("state").rlike(r"\A[A-Z]{2}\z")


def validate_population(
    sheet_df: DataFrame, state: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows that have a state code into typed staging rows and rejected rows with a ``reason``."""
    state_code = F.upper(F.trim("state"))
    has_state = (
        state_code.rlike(r"\A[A-Z]{2}\z") if state is None else state_code == state
    )
    numeric_columns = {name: parse_count(F.col(name)) for name in NUMBER_CELLS}
    reason = F.coalesce(
        F.when(~is_municipality_row(), "bad_state"),
        F.when(F.coalesce("municipality", F.lit("")) == "", "no_municipality"),
        *(
            F.when(column.isNull(), f"bad_{name}")
            for name, column in numeric_columns.items()
        ),
    )
    checked_df = (
        expand_cells_to_columns(sheet_df)
        .filter((F.col("row_index") >= HEADER_ROWS) & has_state)
        .withColumn("reason", reason)
    )
    geocode = F.col("uf_code") * MUNICIPALITY_CODES_PER_STATE + F.col(
        "municipality_code"
    )
    valid_df = (
        checked_df.filter(F.col("reason").isNull())
        .withColumns(numeric_columns)
        .withColumn("geocode", geocode)
    )
    return STAGING_POPULATION.conform(valid_df), checked_df.filter(
        F.col("reason").isNotNull()
    )


def load_population(
    sheet_df: DataFrame,
    warehouse: Warehouse,
    state: str | None = None,
    expected_rows: int | None = None,
    set_aside: Mapping[Table, DataFrame] | None = None,
) -> int:
    """Replace the population staging table and return its row count.

    Args:
        sheet_df: Sheet rows with ``sheet_id``, ``row_index`` and ``cells`` columns.
        warehouse: Target warehouse for the staging table and quarantined rows.
        state: Optional two-letter state code to filter by.
        expected_rows: Expected valid row count. A mismatch aborts the load before any write.
        set_aside: Quarantine tables from reading the sheet, committed only if the load succeeds.
    """
    valid_df, rejected_df = validate_population(sheet_df, state)
    validate_row_count(valid_df, expected_rows, "population rows")
    with warehouse.transaction() as txn:
        txn.replace_all(
            {STAGING_POPULATION: valid_df, QUARANTINED_POPULATION: rejected_df}
        )
        txn.replace_all(set_aside or {})
    row_count = txn.read(STAGING_POPULATION).count()
    log.info("loaded %d rows into %s", row_count, STAGING_POPULATION.name)
    return row_count
