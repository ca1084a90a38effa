"""Tests for reading directory trees, CSV exports and workbooks, including corrupt files."""

import io
import re
from decimal import Decimal
from zipfile import ZipFile

import pytest

from landledger.ingest import queries, workbooks
from landledger.sources.file_tree import FileTree, read_archive_lines, extract_archive
from landledger.sources.tables import SourceTables, create_literal_df, read_source
from landledger.sources.workbooks import read_sheet
from landledger.sources.xlsx import iter_sheet_chunks
from tests.compare import collect_rows
from tests.delivery import (
    LEVELS,
    make_archive_rows,
    make_workbook,
    write_source_tables,
    write_files,
)

COVERAGE_ROWS = [
    ["y2025", "biome", *reversed(LEVELS), *["note"] * 25, "geocode", "y1985"],
    [1.5, "north", None, None, "Urban", "Built", "All", *[None] * 25, 3500001, "2.5e1"],
    ["2", "south", "Urban", None, None, None, None, *[None] * 25, "3500001.0", "-"],
    [],
    [4, "north", "Urban ", None, None, None, None, *[None] * 25, 3500002],
    [8, "no geocode", "Urban", None, None, None, None, *[None] * 25, "35 (1)", 8],
    [8, "no class", None, None, None, None, None, *[None] * 25, 3500001, 8],
]
POPULATION_ROWS = [
    ["Moradores"],
    ["UF", "Estado", "Local", "Nome", "Moradores"],
    ["SP", 35, "00012", " São <Brás> & Cia ", 812.9, "note"],
    [],
    ["sp", None, "3.0", None, "812 (1)"],
    [None, None, None, None, None, "only a note"],
    ["(1) Nota"],
]


def test_archive_extraction_round_trips(spark, awkward_dir, tmp_path):
    archive_df = SourceTables(spark, awkward_dir)["transition_files"]
    root = tmp_path / "inner" / "árvore 100%+"
    extracted_df = (
        extract_archive(archive_df, str(root))
        .files()
        .selectExpr("path", "string(content)")
    )
    assert collect_rows(extracted_df) == collect_rows(archive_df, "path", "content")
    assert all(root in file.parents for file in tmp_path.rglob("*") if file.is_file())


def test_read_archive_lines_preserves_lines_across_blocks(spark):
    lines = [f"Soja,Café \N{SEEDLING},{number}" for number in range(60_000)]
    archive_df = create_literal_df(
        spark, [("a/b.csv", "\n".join(lines))], "path string, content string"
    )
    rows = (
        read_archive_lines(archive_df)
        .filter("line != ''")
        .orderBy("position")
        .collect()
    )
    assert [row.line for row in rows] == lines
    assert rows[-1].position.block > 2


def test_read_source_supports_csv_lookup_tables(spark, tmp_path):
    text = 'class_name_en,class_name_pt\n"Sand, Gravel","Areia, ""Seixo"""\n'
    path = f"{write_files(tmp_path, {'names.csv': text})}/names.csv"
    assert collect_rows(read_source(spark, "class_translations", path)) == [
        ("Sand, Gravel", 'Areia, "Seixo"')
    ]


@pytest.fixture(scope="module")
def workbook_dir(tmp_path_factory):
    sheets = {
        "Draft": [["geocode"]],
        "COVERAGE_11": COVERAGE_ROWS,
        "Municípios": POPULATION_ROWS,
    }
    files = {
        f"{folder}/{string_format} 1.xlsx": make_workbook(sheets, string_format)
        for folder in ("cobertura", "moradores", "outros")
        for string_format in ("shared", "inline", "rich")
    }
    return write_source_tables(
        tmp_path_factory.mktemp("workbooks"), workbooks=make_archive_rows(files)
    )


def test_coverage_workbooks_are_read_by_header(spark, workbook_dir):
    staged_df = queries.ingest_coverage_workbooks(spark, workbook_dir)
    assert staged_df.count() == 3 * 2 * 41
    assert collect_rows(staged_df.filter("area_ha != 0")) == [
        (f"cobertura/{string_format} 1.xlsx", *record)
        for string_format in ("inline", "rich", "shared")
        for record in [
            (3500001, "Urban", 1985, 25),
            (3500001, "Urban", 2025, 3.5),
            (3500002, "Urban ", 2025, 4),
        ]
    ]


def test_population_workbooks_are_read_by_position(spark, workbook_dir):
    assert collect_rows(queries.read_population_workbooks(spark, workbook_dir)) == [
        (f"moradores/{string_format} 1.xlsx", *cells)
        for string_format in ("inline", "rich", "shared")
        for cells in [
            (2, "SP", 35, 12, " São <Brás> & Cia ", 812),
            (4, "sp", None, 3, None, None),
            (6, "(1) Nota", None, None, None, None),
        ]
    ]


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr("landledger.sources.workbooks.PIECE_BYTES", 300)


def replace_in_workbook(content, pattern, replacement):
    buffer = io.BytesIO()
    with ZipFile(io.BytesIO(content)) as source_zip, ZipFile(buffer, "w") as target_zip:
        for name in source_zip.namelist():
            target_zip.writestr(
                name, re.sub(pattern, replacement, source_zip.read(name).decode())
            )
    return buffer.getvalue()


@pytest.mark.usefixtures("small_pieces")
@pytest.mark.parametrize(
    "spelling",
    [
        ("", ""),
        (r'<row r="\d+"', "<row"),
        (r'<row r="\d*[1-9]"', "<row"),
        (r'<row r="(\d+)"', r"<row spans='1:2' r='\1'"),
        ("<v>", '<v xml:space="preserve">'),
    ],
)
def test_chunked_sheet_read_handles_xml_variants(spark, tmp_path, spelling):
    cells = [[f"Cidade <row r={number}>", str(number)] for number in range(500)]
    content = make_workbook(
        {"S": [["number", "name"], *([int(text), name] for name, text in cells)]}
    )
    content = replace_in_workbook(content, *spelling)
    assert len(list(iter_sheet_chunks(ZipFile(io.BytesIO(content)), "S", 300))) > 100
    files_df = FileTree(spark, write_files(tmp_path, {"long.xlsx": content})).files()
    sheet_df, rejected_df = read_sheet(files_df, "S", ["name", "number"])
    assert collect_rows(sheet_df, "row_index", "cells") == list(
        enumerate(cells, start=1)
    )
    assert rejected_df.isEmpty()


@pytest.mark.usefixtures("small_pieces")
def test_corrupt_workbooks_load_no_rows_and_are_quarantined(spark, tmp_path, warehouse):
    valid_workbook = make_workbook({"COVERAGE_11": COVERAGE_ROWS})
    # These corrupt files are synthetic test data.
    corrupt_files = {
        "cut-off zip.xlsx": valid_workbook[:300],
        "cut-off sheet.xlsx": make_workbook(
            {"COVERAGE_11": COVERAGE_ROWS * 300}, cut_at=-50
        ),
        "scrambled.xlsx": valid_workbook[:100] + bytes(50) + valid_workbook[150:],
        "text.xlsx": b"not a workbook",
        "zero bytes.xlsx": b"",
        "wrong sheet.xlsx": make_workbook({"coverage_11": COVERAGE_ROWS}),
    }
    root = write_files(
        tmp_path / "delivery", corrupt_files | {"sound.xlsx": valid_workbook}
    )
    workbooks.load_coverage_workbooks(FileTree(spark, root), warehouse)

    totals_df = (
        warehouse.read(workbooks.WORKBOOK_COVERAGE).groupBy("path").sum("area_ha")
    )
    reasons = dict(warehouse.read(workbooks.QUARANTINED_COVERAGE_WORKBOOKS).collect())
    assert collect_rows(totals_df) == [("sound.xlsx", Decimal("32.5"))]
    assert reasons.keys() == corrupt_files.keys()
    assert "no sheet named COVERAGE_11" in reasons["wrong sheet.xlsx"]


def test_population_sheet_ids_follow_path_order(spark, tmp_path):
    names = [f"{letter}.xlsx" for letter in "abcdef"]
    root = write_files(
        tmp_path, dict.fromkeys(names, make_workbook({"Municípios": POPULATION_ROWS}))
    )
    population_df, _ = workbooks.read_population_sheets(FileTree(spark, root))
    assert collect_rows(population_df.select("sheet_id", "path").distinct()) == list(
        enumerate(names, start=1)
    )
