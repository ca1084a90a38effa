"""Synthetic dataset of seven cities, small enough to calculate expected results by hand."""

from pathlib import Path

from landledger.study import Study
from tests.delivery import (
    make_archive_rows,
    make_export_csv,
    make_transition_row,
    place,
    population_rows,
    make_sheet_row,
    write_source_tables,
)

ALFA, BETA, GAMA, DELTA, EPSILON, ZETA = range(3500001, 3500007)
FIRST, LAST = "1985-1995", "2015-2025"
STUDY = Study(anchor=ALFA, peer_count=4)

# Épsilon and Zeta tie for last place in Alfa's peer group. The second Alfa is closer in
# population but is in another state.
PLACES = [
    place(ALFA, "Alfa", 500_000),
    place(BETA, "Beta", 490_000),
    place(GAMA, "Gama", 520_000),
    place(DELTA, "São Delta", 470_000),
    place(EPSILON, "Épsilon", 460_000),
    place(ZETA, "Zeta", 540_000),
    place(3100007, "Alfa", 500_001, "MG"),
]

COVERAGE_SHEET_ROWS = [
    make_sheet_row(geocode, kind, dict(zip((1985, 2005, 2025), areas)))
    for geocode, kind, *areas in [
        (ALFA, "urban", 3000, 6000, 9000),
        (ALFA, "urban", 1000, 2000, 3000),
        (ALFA, "pasture", 30000, 20000, 9000),
        (ALFA, "cane", None, 2000, 8000),
        (ALFA, "mosaic", 500, 700, 900),
        (ALFA, "water", 50, 50, 30),
        (ALFA, "ponds", 1, 1, 1),
        (BETA, "urban", 400, 449, 351),
        (GAMA, "urban", 0, 10, 20),
        (ZETA, "urban", 100, 200, 300),
    ]
]

FLOWS = [
    make_transition_row(ALFA, FIRST, "pasture", "urban", 840),
    make_transition_row(ALFA, FIRST, "mosaic", "urban", 140),
    make_transition_row(ALFA, FIRST, "cane", "urban", 20),
    make_transition_row(ALFA, FIRST, "urban", "urban", 4000),
    make_transition_row(ALFA, FIRST, "pasture", "cane", 500),
    make_transition_row(ALFA, FIRST, "pasture", "pasture", 37500),
    make_transition_row(ALFA, LAST, "pasture", "urban", 280),
    make_transition_row(ALFA, LAST, "mosaic", "urban", 200),
    make_transition_row(ALFA, LAST, "water", "urban", 20),
    make_transition_row(ALFA, LAST, "ponds", "urban", 7),
    make_transition_row(ALFA, LAST, "urban", "urban", 11500),
    make_transition_row(ALFA, LAST, "cane", "pasture", 100),
    make_transition_row(ALFA, LAST, "pasture", "pasture", 30900),
    make_transition_row(BETA, FIRST, "pasture", "urban", 300),
    make_transition_row(BETA, FIRST, "mosaic", "urban", 600),
    make_transition_row(GAMA, FIRST, "pasture", "urban", 300),
    make_transition_row(DELTA, FIRST, "pasture", "urban", 1.5),
    make_transition_row(DELTA, LAST, "water", "urban", 49),
    make_transition_row(ZETA, FIRST, "pasture", "urban", 9999),
]

POPULATION_CELLS = [
    [row["state"], *map(str, divmod(row["geocode"], 100_000))]
    + [row["municipality"], str(row["population"])]
    for row in PLACES
]
FOLDER_ROWS = [row | {"slug": f"city-{row['geocode']}"} for row in PLACES[:6]]
EXPORT_FILES = {
    f"city-{geocode}/{period}.csv": make_export_csv(
        period,
        [row for row in FLOWS if (row["geocode"], row["period"]) == (geocode, period)],
    )
    for geocode, period in sorted({(row["geocode"], row["period"]) for row in FLOWS})
}


def write(output_dir: Path) -> str:
    """Write the example's source tables, with its flows both as rows and as export files."""
    return write_source_tables(
        output_dir,
        municipalities=PLACES,
        population_sheet=population_rows(POPULATION_CELLS),
        coverage_sheet=COVERAGE_SHEET_ROWS,
        transition_rows=FLOWS,
        transition_files=make_archive_rows(EXPORT_FILES),
        city_folders=FOLDER_ROWS,
    )
