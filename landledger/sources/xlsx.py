"""Minimal ``.xlsx`` parser that tasks use to split a sheet into chunks and read each chunk."""

import posixpath
import re
import zlib
from collections.abc import Iterator, Mapping
from lzma import LZMAError
from typing import IO
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Exceptions that reading a corrupt workbook can raise.
_DECOMPRESSION_ERRORS = (EOFError, LZMAError, OSError, zlib.error)
CORRUPT_FILE_ERRORS = (
    *_DECOMPRESSION_ERRORS,
    BadZipFile,
    LookupError,
    ParseError,
    RuntimeError,
    ValueError,
)

_SHEET_DATA_PATTERN = re.compile(rb"<([\w.-]+:|)sheetData(?:\s[^>]*)?(?<!/)>")
_ROW_TAG_PATTERN = re.compile(
    rb"<([\w.-]+:|)row(?=[\s/>])(?:[^>]*?\sr\s*=\s*[\"'](\d+))?"
)
_INTEGER_PATTERN = re.compile(rb">\s*(\d{1,10})\s*</")


def iter_sheet_chunks(
    workbook: ZipFile, sheet_name: str, chunk_size: int
) -> Iterator[tuple[bytes, dict[int, str], int]]:
    """Split a sheet's XML at row boundaries into documents of about ``chunk_size`` bytes.

    The sheet XML is not parsed. Each chunk is yielded with the shared strings it may reference and
    the preceding row number, so it can be parsed independently.
    """
    sheet_part, string_parts = _locate_sheet_parts(workbook, sheet_name)
    shared_strings = [
        text for part in string_parts for text in _iter_shared_strings(workbook, part)
    ]
    last_row = 0
    with workbook.open(sheet_part) as xml:
        for chunk in _split_at_row_boundaries(xml, chunk_size):
            sheet_data_tag = _SHEET_DATA_PATTERN.search(chunk)
            candidate_ids = map(int, set(_INTEGER_PATTERN.findall(chunk)))
            yield chunk, {
                n: shared_strings[n] for n in candidate_ids if n < len(shared_strings)
            }, last_row
            for row_tag in _iter_row_tags(chunk, sheet_data_tag):
                last_row = int(row_tag[2] or last_row + 1)


def _iter_row_tags(xml: bytes, sheet_data_tag: re.Match | None) -> Iterator[re.Match]:
    """Match row tags in the sheet's namespace. Drawings use the same tag in another namespace."""
    return (
        tag
        for tag in _ROW_TAG_PATTERN.finditer(xml)
        if sheet_data_tag and tag[1] == sheet_data_tag[1]
    )


def _split_at_row_boundaries(xml: IO[bytes], chunk_size: int) -> Iterator[bytes]:
    buffer = [xml.read(chunk_size)]
    sheet_data_tag = _SHEET_DATA_PATTERN.search(buffer[0])
    while block := xml.read(chunk_size):
        if boundary := next(_iter_row_tags(block, sheet_data_tag), None):
            closing_tags = sheet_data_tag.expand(rb"</\1sheetData></\1worksheet>")
            yield b"".join([*buffer, block[: boundary.start()], closing_tags])
            buffer = [sheet_data_tag.string[: sheet_data_tag.end()]]
            block = block[boundary.start() :]
        buffer.append(block)
        sheet_data_tag = sheet_data_tag or _SHEET_DATA_PATTERN.search(b"".join(buffer))
    yield b"".join(buffer)


def _iter_shared_strings(workbook: ZipFile, part: str) -> Iterator[str]:
    with workbook.open(part) as xml:
        for _, element in iterparse(xml):
            if element.tag.endswith("}si"):
                yield _extract_text(element)
                element.clear()


def iter_chunk_rows(
    chunk: bytes, shared_strings: Mapping[int, str], last_row: int
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each non-empty row as its zero-based index and its values keyed by column index."""
    for row in fromstring(chunk).iterfind("{*}sheetData/{*}row"):
        last_row = int(row.get("r", last_row + 1))
        cells, col_index = {}, -1
        for cell in row:
            col_index = (
                _column_number(cell_ref)
                if (cell_ref := cell.get("r"))
                else col_index + 1
            )
            if (value := _parse_cell_value(cell, shared_strings)) is not None:
                cells[col_index] = value
        if cells:
            yield last_row - 1, cells


def _locate_sheet_parts(workbook: ZipFile, sheet_name: str) -> tuple[str, list[str]]:
    """Return the zip member paths of the sheet and of the shared strings table, if any."""
    rels = fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    parts = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[
            1:
        ]
        for rel in rels
    }
    string_parts = [
        parts[rel.get("Id")] for rel in rels if "sharedStrings" in rel.attrib["Type"]
    ]
    for sheet in fromstring(workbook.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        for attribute, value in sheet.items():
            if sheet.get("name") == sheet_name and attribute.endswith("}id"):
                return parts[value], string_parts
    raise LookupError(f"no sheet named {sheet_name}")


def _parse_cell_value(cell: Element, shared_strings: Mapping[int, str]) -> str | None:
    cell_type = cell.get("t")
    for child in cell:
        if child.tag.endswith("}v") and child.text is not None:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return str(child.text == "1").upper() if cell_type == "b" else child.text
        if child.tag.endswith("}is"):
            return _extract_text(child)
    return None


def _extract_text(element: Element) -> str:
    """Concatenate a string's plain or rich-text runs, excluding phonetic hints."""
    if element.tag.endswith("}t"):
        return element.text or ""
    return "".join(
        _extract_text(child) for child in element if child.tag.endswith(("}t", "}r"))
    )


def _column_number(cell_ref: str) -> int:
    """Convert a cell reference such as ``AB12`` to a zero-based column index."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1
