"""Ingest coverage and population data from ``.xlsx`` workbooks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.classes import leaf_class
from landledger.functions.numbers import parse_number, parse_whole_number
from landledger.ingest.coverage import STAGING_GRAIN
from landledger.ingest.population import (
    CELLS,
    HEADER_ROWS,
    NUMBER_CELLS,
    expand_cells_to_columns,
)
from landledger.operators.joins import lookup_join
from landledger.operators.reshape import sum_years, unpivot_years, year_column
from landledger.schemas import Table
from landledger.sources.file_tree import FileTree
from landledger.sources.warehouse import Warehouse
from landledger.sources.workbooks import read_sheet
from landledger.study import DEFAULT_STUDY, Study

# Sheet names for each workbook type.
COVERAGE_SHEET = "COVERAGE_11"
POPULATION_SHEET = "Municípios"

WORKBOOK_COVERAGE = Table("staging_workbook_coverage")
QUARANTINED_COVERAGE_WORKBOOKS = Table("quarantine_coverage_workbooks")
QUARANTINED_POPULATION_WORKBOOKS = Table("quarantine_population_workbooks")


def read_coverage_sheets(
    tree: FileTree, study: Study = DEFAULT_STUDY, sheet: str = COVERAGE_SHEET
) -> tuple[DataFrame, dict[Table, DataFrame]]:
    """Read workbooks as typed, wide-format coverage rows with their ``path``.

    Columns are matched by header name. Invalid numeric cells become null.

    Returns:
        The rows and the quarantine table of unreadable files, for the caller to commit together.
    """
    year_columns = [year_column(year) for year in study.years]
    rows, rejected_files = read_sheet(
        tree.files(), sheet, [*STAGING_GRAIN, *year_columns]
    )
    year_cells = F.slice("cells", len(STAGING_GRAIN) + 1, len(year_columns))
    typed = (
        rows.withColumn(
            "areas", F.transform(year_cells, lambda cell: parse_number(cell))
        )
        .selectExpr(
            "path",
            *(f"cells[{index}] AS {name}" for index, name in enumerate(STAGING_GRAIN)),
            *(f"areas[{index}] AS {name}" for index, name in enumerate(year_columns)),
        )
        .withColumn("geocode", parse_whole_number(F.col("geocode")))
    )
    return typed, {QUARANTINED_COVERAGE_WORKBOOKS: rejected_files}


def load_coverage_workbooks(
    tree: FileTree,
    warehouse: Warehouse,
    study: Study = DEFAULT_STUDY,
    sheet: str = COVERAGE_SHEET,
) -> None:
    """Aggregate workbook areas by file, geocode, class and year, and load them into staging."""
    grain = ["path", "geocode", "class_name"]
    rows, quarantine_tables = read_coverage_sheets(tree, study, sheet)
    valid_rows = rows.withColumn("class_name", leaf_class()).dropna(subset=grain)
    staged = unpivot_years(sum_years(valid_rows, grain, study.years), study.years)
    with warehouse.transaction() as txn:
        txn.replace_all({WORKBOOK_COVERAGE: staged, **quarantine_tables})


def read_population_sheets(
    tree: FileTree, sheet: str = POPULATION_SHEET
) -> tuple[DataFrame, dict[Table, DataFrame]]:
    """Read workbooks as raw population sheet rows, assigning ``sheet_id`` in ``path`` order.

    Returns:
        The rows and the quarantine table of unreadable files, for the caller to commit together.
    """
    rows, rejected_files = read_sheet(tree.files(), sheet, len(CELLS))
    sheet_id = F.row_number().over(Window.orderBy("path")).cast("bigint")
    with_ids = lookup_join(
        rows, rows.select("path").distinct().withColumn("sheet_id", sheet_id), ["path"]
    )
    return with_ids, {QUARANTINED_POPULATION_WORKBOOKS: rejected_files}


def parse_population_cells(sheets: DataFrame) -> DataFrame:
    """Parse non-empty rows below the header, including footnotes. Invalid numbers become null."""
    is_non_empty = F.exists("cells", lambda cell: cell.isNotNull())
    rows = expand_cells_to_columns(
        sheets.filter((F.col("row_index") >= HEADER_ROWS) & is_non_empty)
    )
    numeric_columns = {name: parse_whole_number(F.col(name)) for name in NUMBER_CELLS}
    return rows.withColumns(numeric_columns).select("path", "row_index", *CELLS)
