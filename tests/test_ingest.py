"""Tests for loader filtering, validation, quarantine handling and idempotency."""

import logging

import pytest

from landledger.errors import LoadRefusedError
from landledger.ingest.coverage import load_coverage
from landledger.ingest.population import QUARANTINED_POPULATION, load_population
from landledger.ingest.transitions import (
    MISSING_FOLDERS,
    QUARANTINED_FILES,
    load_transitions,
    merge_transitions,
    validate_exports,
)
from landledger.schemas import STAGING_COVERAGE, STAGING_POPULATION, STAGING_TRANSITION
from landledger.sources.file_tree import FileTree
from landledger.sources.tables import SourceTables
from tests.compare import collect_rows
from tests.delivery import (
    place,
    population_rows,
    make_sheet_row,
    write_source_tables,
    write_files,
)

CSV_HEADER = "1985,1995,Área\n"


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    population_cells = [
        ["SP", "35.0", "00001", "Alfa", " 500 "],
        ["MG", "31", "2", "Beta", "20.9"],
        ["SP", "35", "3", "Gama", "7.885 (1)"],
        ["sp", "35", "4", "Delta", "10"],
        ["MG", "31", "5", "", "10"],
        ["(1) Nota de rodapé"],
    ]
    coverage_rows = [
        make_sheet_row(1, "urban", {1985: 1}),
        make_sheet_row(1, "urban", {1985: 2}),
        make_sheet_row(2, "urban", {1985: 4}, municipality="Beta"),
        make_sheet_row(3, "urban", {1985: 8}, state="Minas Gerais"),
    ]
    names_by_slug = {
        "alfa": "Alfa",
        "beta": "Beta",
        "twins": "Gêmea",
        "nowhere": "Nenhures",
    }
    data_dir = write_source_tables(
        tmp_path_factory.mktemp("ingest"),
        population_sheet=population_rows(population_cells),
        coverage_sheet=coverage_rows,
        municipalities=[
            place(1),
            place(2, "Beta"),
            place(3, "Gêmea"),
            place(4, "Gêmea"),
        ],
        city_folders=[
            place(0, name) | {"slug": slug} for slug, name in names_by_slug.items()
        ],
    )
    return SourceTables(spark, data_dir)


@pytest.fixture
def screen(sources, tmp_path_factory):
    def validate_files(files):
        tree = FileTree(
            sources.spark, write_files(tmp_path_factory.mktemp("exports"), files)
        )
        return validate_exports(
            tree.lines(), sources["city_folders"], sources["municipalities"]
        )

    return validate_files


def test_population_rows_are_staged_or_quarantined(sources, warehouse):
    assert load_population(sources["population_sheet"], warehouse) == 2
    staged_df = warehouse.read(STAGING_POPULATION)
    assert collect_rows(staged_df, "geocode", "population") == [
        (3100002, 20),
        (3500001, 500),
    ]
    assert collect_rows(
        warehouse.read(QUARANTINED_POPULATION), "row_index", "reason"
    ) == [
        (4, "bad_population"),
        (5, "bad_state"),
        (6, "no_municipality"),
    ]


def test_population_row_count_is_validated_after_state_filter(
    sources, warehouse, tmp_path
):
    sheet_df = sources["population_sheet"]
    with pytest.raises(LoadRefusedError, match="expected 2 population rows, found 1"):
        load_population(sheet_df, warehouse, state="SP", expected_rows=2)
    assert not any(tmp_path.iterdir())
    assert load_population(sheet_df, warehouse) == 2
    assert load_population(sheet_df, warehouse, state="SP", expected_rows=1) == 1


def test_coverage_row_count_is_validated_before_filters(sources, warehouse, tmp_path):
    sheet_df = sources["coverage_sheet"]
    filters = {"state": "São Paulo", "cities": ["Alfa"]}
    with pytest.raises(LoadRefusedError, match="found 4"):
        load_coverage(sheet_df, warehouse, expected_rows=2, **filters)
    assert not any(tmp_path.iterdir())
    assert load_coverage(sheet_df, warehouse) == 3 * 41
    assert load_coverage(sheet_df, warehouse, expected_rows=4, **filters) == 41
    assert collect_rows(
        warehouse.read(STAGING_COVERAGE).groupBy("geocode").sum("area_ha")
    ) == [(1, 3)]


def test_invalid_files_and_unresolved_folders_are_quarantined(
    screen, warehouse, caplog
):
    valid_csv = CSV_HEADER + "Soja,Cana,1\n"
    paths = [
        "alfa/a.csv",
        "twins/a.csv",
        "nowhere/notas.txt",
        "unlisted/a.csv",
        "alfa/old/a.csv",
    ]
    batch = screen(
        dict.fromkeys(paths, valid_csv) | {"alfa/b.csv": valid_csv + "Soja,Cana,n/d\n"}
    )
    with caplog.at_level(logging.WARNING):
        assert load_transitions(batch, warehouse) == 1

    assert collect_rows(warehouse.read(STAGING_TRANSITION)) == [
        (1, "Alfa", "a", "Soja", "Cana", 1)
    ]
    assert collect_rows(warehouse.read(QUARANTINED_FILES), "path", "reason") == [
        ("alfa/b.csv", "bad_lines"),
        ("nowhere/notas.txt", "unknown_city"),
        ("twins/a.csv", "ambiguous_city"),
    ]
    assert collect_rows(warehouse.read(MISSING_FOLDERS), "slug") == [("beta",)]
    assert "beta" in caplog.text


def test_large_corrupt_archive_in_export_folder_is_ignored(screen):
    # This corrupt file is synthetic test data.
    corrupt_archive = b"\x1f\x8b\x08" + bytes(2_000_000)
    batch = screen(
        {
            "alfa/a.csv": CSV_HEADER + "Soja,Cana,1",
            "alfa/backup.tar.gz": corrupt_archive,
        }
    )
    assert collect_rows(batch.rows, "period", "area_ha") == [("a", 1)]
    assert batch.refused_files.isEmpty()


def test_validation_handles_empty_files_and_area_overflow(screen):
    batch = screen(
        {
            "alfa/a.csv": "",
            "nowhere/a.csv": "",
            "beta/a.csv": CSV_HEADER + "Soja,Cana,1e32",
        }
    )
    assert collect_rows(batch.missing_folders, "slug") == [("twins",)]
    assert collect_rows(batch.refused_files, "path", "reason") == [
        ("beta/a.csv", "area_too_large"),
        ("nowhere/a.csv", "unknown_city"),
    ]


def test_strict_load_reports_invalid_file_and_preserves_existing_rows(
    screen, warehouse
):
    load_transitions(
        screen({"alfa/a.csv": CSV_HEADER + "Soja,Cana,1"}), warehouse, strict=True
    )
    batch = screen(
        {"alfa/a.csv": CSV_HEADER + "Soja,Cana,2", "beta/a.csv": CSV_HEADER + "Soja,2"}
    )
    with pytest.raises(LoadRefusedError, match="beta/a.csv"):
        load_transitions(batch, warehouse, strict=True)
    assert collect_rows(warehouse.read(STAGING_TRANSITION), "area_ha") == [(1,)]


def test_merge_transitions_is_idempotent(screen, warehouse):
    initial_files = dict.fromkeys(
        ["alfa/a.csv", "alfa/b.csv", "alfa/c.csv"], CSV_HEADER + "Soja,Cana,1\n" * 2
    )
    load_transitions(screen(initial_files), warehouse)
    new_files = {
        "alfa/a.csv": "Soja,Café,5",
        "alfa/b.csv": "",
        "alfa/c.csv": "?",
        "beta/a.csv": "A,B,7",
    }
    batch = screen({path: CSV_HEADER + lines for path, lines in new_files.items()})
    expected = [(1, "a", 5), *[(1, "b", 1)] * 2, *[(1, "c", 1)] * 2, (2, "a", 7)]
    for last_action in ("added", "replaced"):
        report = (
            merge_transitions(batch, warehouse).orderBy("geocode", "period").collect()
        )
        assert [row.action for row in report] == [
            "replaced",
            "kept",
            "kept",
            last_action,
        ]
        staged_df = warehouse.read(STAGING_TRANSITION)
        assert collect_rows(staged_df, "geocode", "period", "area_ha") == expected
        assert collect_rows(warehouse.read(QUARANTINED_FILES), "path") == [
            ("alfa/c.csv",)
        ]
