"""Explicit schemas and readers for the source tables in a data delivery."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landledger.operators.reshape import year_column
from landledger.schemas import CLASS_LEVELS
from landledger.study import DEFAULT_STUDY, Study

_HECTARES_TYPE = "decimal(18,6)"
_MUNICIPALITY_DDL = "geocode bigint, municipality string, state string"
_LEVELS_DDL = ", ".join(f"{level} string" for level in CLASS_LEVELS)

_SCHEMAS = {
    "municipalities": f"{_MUNICIPALITY_DDL}, population bigint",
    "population_sheet": "sheet_id bigint, row_index bigint, cells array<string>",
    "coverage_sheet": f"row_id bigint, sheet_id bigint, piece_id bigint, {_MUNICIPALITY_DDL}, {_LEVELS_DDL}",
    "coverage_updates": (
        f"{_MUNICIPALITY_DDL}, {_LEVELS_DDL}, year bigint, area_ha {_HECTARES_TYPE}, issued_at timestamp_ntz"
    ),
    "transition_rows": (
        "export_id bigint, line_no bigint, geocode bigint, municipality string, period string, "
        f"class_from string, class_to string, area_ha {_HECTARES_TYPE}, "
        "exported_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "transition_files": "path string, content string, modified_at timestamp_ntz",
    "workbooks": "path string, content binary, modified_at timestamp_ntz",
    "city_folders": "slug string, municipality string, state string",
    "class_translations": "class_name_en string, class_name_pt string",
    "expectations": (
        "rule_id bigint, measure string, sheet_id bigint, geocode bigint, class_name string, "
        f"year bigint, expected bigint, low_ha {_HECTARES_TYPE}, high_ha {_HECTARES_TYPE}"
    ),
    "dashboard_selections": (
        "selection_id bigint, anchor_geocode bigint, cities array<string>, period string"
    ),
}


def source_schema(name: str, study: Study = DEFAULT_STUDY) -> str:
    """Return the read schema of a source table as a DDL string."""
    years = study.years if name == "coverage_sheet" else ()
    return ", ".join(
        [_SCHEMAS[name], *(f"{year_column(year)} {_HECTARES_TYPE}" for year in years)]
    )


def read_source(
    spark: SparkSession, name: str, path: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Read a source table from Parquet or, for a manually maintained list, a ``.csv`` file."""
    reader = spark.read.schema(source_schema(name, study))
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values via Arrow, so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@dataclass(frozen=True)
class SourceTables:
    """A directory of source tables stored as ``<name>.parquet``, indexed by table name."""

    spark: SparkSession
    folder: str
    study: Study = DEFAULT_STUDY

    def __getitem__(self, name: str) -> DataFrame:
        return read_source(
            self.spark, name, f"{self.folder}/{name}.parquet", self.study
        )
