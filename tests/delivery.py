"""Builders for small source tables, export files and workbooks. All data is synthetic."""

import io
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from landledger.study import FARM_CLASSES, URBAN, LandClass

YEARS = range(1985, 2026)
DECADES = ["1985-1995", "1995-2005", "2005-2015", "2015-2025"]
LEVELS = [f"class_level_{depth}" for depth in range(5)]
NEW_YEAR = datetime(2026, 1, 1)

WATER = LandClass("water", "5.1. Stream, Pond and Bay", "Córrego, Lagoa e Baía")
PONDS = LandClass("ponds", "5.3. Fish Ponds", "Tanques de Peixe")
CLASSES = {
    land_class.key: land_class for land_class in (URBAN, *FARM_CLASSES, WATER, PONDS)
}
TRANSLATIONS = [
    {"class_name_en": land_class.name, "class_name_pt": land_class.label}
    for land_class in CLASSES.values()
    if land_class is not PONDS
]

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_AREA = pa.decimal128(18, 6)
_TIME = pa.timestamp("us")
_MUNICIPALITY_COLUMNS = {"geocode": _LONG, "municipality": _TEXT, "state": _TEXT}
_HIERARCHY_COLUMNS = dict.fromkeys(LEVELS, _TEXT)
_SCHEMAS = {
    "municipalities": {**_MUNICIPALITY_COLUMNS, "population": _INT},
    "population_sheet": {
        "sheet_id": _LONG,
        "row_index": _INT,
        "cells": pa.list_(_TEXT),
    },
    "coverage_sheet": {
        "sheet_id": _LONG,
        **_MUNICIPALITY_COLUMNS,
        **_HIERARCHY_COLUMNS,
        **{f"y{year}": _AREA for year in YEARS},
    },
    "coverage_updates": _MUNICIPALITY_COLUMNS
    | _HIERARCHY_COLUMNS
    | {"year": _INT, "area_ha": _AREA, "issued_at": _TIME},
    "transition_rows": {
        "export_id": _LONG,
        "line_no": _INT,
        "geocode": _LONG,
        **dict.fromkeys(["municipality", "period", "class_from", "class_to"], _TEXT),
        "area_ha": _AREA,
        "exported_at": _TIME,
        "loaded_at": _TIME,
    },
    "transition_files": {"path": _TEXT, "content": _TEXT, "modified_at": _TIME},
    "workbooks": {"path": _TEXT, "content": pa.binary(), "modified_at": _TIME},
    "city_folders": dict.fromkeys(["slug", "municipality", "state"], _TEXT),
    "class_translations": dict.fromkeys(["class_name_en", "class_name_pt"], _TEXT),
    "expectations": {
        "rule_id": _LONG,
        "measure": _TEXT,
        "sheet_id": _LONG,
        "geocode": _LONG,
        "class_name": _TEXT,
        "year": _INT,
        "expected": _LONG,
        "low_ha": _AREA,
        "high_ha": _AREA,
    },
    "dashboard_selections": {
        "selection_id": _LONG,
        "anchor_geocode": _LONG,
        "cities": pa.list_(_TEXT),
        "period": _TEXT,
    },
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the schema of source table ``name``. Missing columns are null."""
    schema = _SCHEMAS[name]

    def coerce_value(row: dict, column: str) -> object:
        value = row.get(column)
        is_area = schema[column] == _AREA and value is not None
        return round(Decimal(str(value)), 6) if is_area else value

    columns = {column: [coerce_value(row, column) for row in rows] for column in schema}
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=pa.schema(schema)), path)


def write_source_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty, except for the default translations."""
    tables.setdefault("class_translations", TRANSLATIONS)
    for name in _SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def place(
    geocode: int, name: str = "Alfa", population: int = 1000, state: str = "SP"
) -> dict:
    return {
        "geocode": geocode,
        "municipality": name,
        "state": state,
        "population": population,
    }


def make_hierarchy(class_key: str) -> dict:
    return dict(zip(LEVELS, ["All", *[CLASSES[class_key].name] * 4]))


def make_sheet_row(
    geocode: int | None, class_key: str, areas: dict[int, float], **overrides: object
) -> dict:
    row = {
        "sheet_id": 1,
        "geocode": geocode,
        "municipality": "Alfa",
        "state": "São Paulo",
    }
    return (
        row
        | make_hierarchy(class_key)
        | {f"y{year}": area for year, area in areas.items()}
        | overrides
    )


def update(
    geocode: int,
    class_key: str,
    year: int,
    area: float,
    day: int = 1,
    **overrides: object,
) -> dict:
    update_fields = {
        "year": year,
        "area_ha": area,
        "issued_at": NEW_YEAR.replace(day=day),
    }
    return make_sheet_row(geocode, class_key, {}) | update_fields | overrides


def make_transition_row(
    geocode: int,
    period: str,
    from_key: str,
    to_key: str,
    area: float | None,
    **overrides: object,
) -> dict:
    return {
        "export_id": 1,
        "line_no": 1,
        "geocode": geocode,
        "municipality": "Alfa",
        "period": period,
        "class_from": CLASSES[from_key].label,
        "class_to": CLASSES[to_key].label,
        "area_ha": area,
        "exported_at": NEW_YEAR,
        "loaded_at": NEW_YEAR,
    } | overrides


def population_rows(rows: list[list], sheet_id: int = 1) -> list[dict]:
    """Build ``population_sheet`` records, prepending a title row and a header row."""
    sheet = [["Moradores"], ["UF", "Estado", "Local", "Nome", "Moradores"], *rows]
    return [
        {"sheet_id": sheet_id, "row_index": i, "cells": row}
        for i, row in enumerate(sheet)
    ]


def make_export_csv(period: str, transitions: list[dict]) -> str:
    header = '"{}","{}","Área (ha)"\n'.format(*period.split("-"))
    return header + "".join(
        map('"{class_from}","{class_to}",{area_ha}\n'.format_map, transitions)
    )


def make_archive_rows(files: dict[str, str | bytes]) -> list[dict]:
    return [
        {
            "path": path,
            "content": content,
            "modified_at": NEW_YEAR.replace(day=i % 28 + 1),
        }
        for i, (path, content) in enumerate(files.items())
    ]


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIP_TYPES_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_RELATIONSHIPS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)


def make_workbook(
    sheets: dict[str, list[list]],
    string_storage: str = "shared",
    cut_at: int | None = None,
) -> bytes:
    """Build an ``.xlsx`` file. Null cells and empty rows are omitted, as in real spreadsheets.

    Args:
        sheets: Rows of strings and numbers, keyed by sheet name.
        string_storage: How strings are stored: ``shared``, ``inline`` or ``rich`` (two text runs).
        cut_at: If set, corrupt the file by truncating each sheet's XML at this index.
    """
    shared_strings: list[str] = []

    def render_cell(row: int, column: int, value: object) -> str:
        column_letters = (chr(64 + column // 26) if column >= 26 else "") + chr(
            65 + column % 26
        )
        tag_prefix = f'<c r="{column_letters}{row}"'
        if not isinstance(value, str):
            return "" if value is None else f"{tag_prefix}><v>{value}</v></c>"
        if string_storage == "inline":
            return f'{tag_prefix} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        runs = "".join(f"<r><t>{escape(run)}</t></r>" for run in (value[:2], value[2:]))
        rich_text = f"{runs}<rPh><t>hint</t></rPh>"
        shared_strings.append(
            f"<si>{rich_text if string_storage == 'rich' else f'<t>{escape(value)}</t>'}</si>"
        )
        return f'{tag_prefix} t="s"><v>{len(shared_strings) - 1}</v></c>'

    buffer, sheet_entries = io.BytesIO(), ""
    rels_xml = f'<Relationship Id="s" Type="{_RELATIONSHIP_TYPES_URI}/sharedStrings" Target="/xl/strings.xml"/>'
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for i, (name, rows) in enumerate(sheets.items()):
            sheet_path = f"worksheets/sheet{len(sheets) - i}.xml"
            sheet_entries += f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
            rels_xml += f'<Relationship Id="r{i}" Type="{_RELATIONSHIP_TYPES_URI}/worksheet" Target="{sheet_path}"/>'
            rows_xml = "".join(
                f'<row r="{row_no}">{"".join(render_cell(row_no, *item) for item in enumerate(row))}</row>'
                for row_no, row in enumerate(rows, start=1)
                if row
            )
            sheet_xml = f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
            archive.writestr(f"xl/{sheet_path}", sheet_xml[:cut_at])
        workbook_xml = f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIP_TYPES_URI}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        rels_xml = f"<Relationships {_RELATIONSHIPS_XMLNS}>{rels_xml}</Relationships>"
        archive.writestr("xl/_rels/workbook.xml.rels", rels_xml)
        archive.writestr(
            "xl/strings.xml", f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
        )
    return buffer.getvalue()
