"""Read a named sheet from many ``.xlsx`` workbooks as rows of string cells.

Spark has no reader for the format. One task per file only decompresses the sheet and splits it into
chunks. The chunks are then repartitioned so that the slow step, cell parsing, runs in parallel even
for a single large workbook. Casting and aggregation are left to downstream transformations.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landledger.operators.joins import lookup_join
from landledger.session import pickle_module_by_value
from landledger.sources.file_tree import tune_for_small_files
from landledger.sources.storage import materialize
from landledger.sources.xlsx import (
    CORRUPT_FILE_ERRORS,
    iter_chunk_rows,
    iter_sheet_chunks,
)

pickle_module_by_value(__name__)

PIECE_BYTES = 512 * 1024

_CHUNK_SCHEMA = (
    "path string, piece int, xml binary, strings map<int,string>, places array<int>, "
    "last_row bigint, header_index bigint, reason string"
)
_ROW_SCHEMA = "path string, row_index bigint, cells array<string>, reason string"


def read_sheet(
    files_df: DataFrame, sheet: str, columns: Sequence[str] | int
) -> tuple[DataFrame, DataFrame]:
    """Read one sheet from every workbook.

    Args:
        files_df: The workbooks, with ``path`` and binary ``content`` columns.
        sheet: The sheet name.
        columns: The column names to select from the header row, which is excluded from the output.
            For a sheet without a usable header, the number of leading columns to read.

    Returns:
        The parsed rows (``path``, zero-based ``row_index`` and string ``cells``, null where
        missing) and the rejected files (``path``, ``reason``). A partly corrupt file yields no rows.
    """
    chunks_df = _flat_map(
        files_df, partial(_split_workbook, sheet, columns, PIECE_BYTES), _CHUNK_SCHEMA
    )
    rows_df = _flat_map(
        chunks_df.repartition("path", "piece"), _read_chunk, _ROW_SCHEMA
    )
    with tune_for_small_files(files_df.sparkSession):
        rows_df = materialize(rows_df, "sheet-cells")
    is_error = F.col("reason").isNotNull()
    rejected_df = (
        rows_df.where(is_error).groupBy("path").agg(F.min("reason").alias("reason"))
    )
    return (
        lookup_join(
            rows_df.where(~is_error).drop("reason"), rejected_df, ["path"], "left_anti"
        ),
        rejected_df,
    )


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterator[list[dict]]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, emitting an error ``reason`` for each corrupt input."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_row(row: dict) -> Iterator[list[dict]]:
        try:
            yield from [[row]] if row.get("reason") else func(row)
        except CORRUPT_FILE_ERRORS as error:
            yield [{"path": row["path"], "reason": f"{type(error).__name__}: {error}"}]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for records in process_row(row):
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _split_workbook(
    sheet: str, columns: Sequence[str] | int, size: int, file: dict
) -> Iterator[list[dict]]:
    layout = (
        {"places": range(columns), "header_index": -1}
        if isinstance(columns, int)
        else None
    )
    with ZipFile(io.BytesIO(file["content"])) as workbook:
        for chunk_index, chunk in enumerate(iter_sheet_chunks(workbook, sheet, size)):
            layout = layout or _find_headers(iter_chunk_rows(*chunk), columns)
            if layout:
                chunk_fields = zip(("xml", "strings", "last_row"), chunk)
                yield [
                    dict(chunk_fields, **layout, path=file["path"], piece=chunk_index)
                ]


def _find_headers(
    rows: Iterator[tuple[int, dict]], headers: Sequence[str]
) -> dict | None:
    for row_index, cells in rows:
        index_by_header = {
            text: col_index for col_index, text in reversed(cells.items())
        }
        return {
            "places": list(map(index_by_header.get, headers)),
            "header_index": row_index,
        }
    return None


def _read_chunk(piece: dict) -> Iterator[list[dict]]:
    yield [
        {
            "path": piece["path"],
            "row_index": index,
            "cells": list(map(cells.get, piece["places"])),
        }
        for index, cells in iter_chunk_rows(
            piece["xml"], dict(piece["strings"]), piece["last_row"]
        )
        if index > piece["header_index"]
    ]
