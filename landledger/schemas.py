"""Schemas for the seven warehouse tables: three staging, two dimension and two fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Hectares are stored as decimals so that sums do not depend on row order.
AREA_TYPE = "decimal(38,6)"
PERCENT_TYPE = "decimal(33,1)"
CLASS_LEVELS = tuple(f"class_level_{level}" for level in range(5))


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and constraints of a stored table.

    Attributes:
        name: The table's name in the warehouse and in SQL.
        columns: Column names and SQL types. Reports leave this empty and keep their own schema.
        optional: The nullable columns.
        key: The primary key.
        unique: Additional columns whose non-null values must be unique.
        parents: Foreign keys, mapping each column to the table it references.
        slice_key: For a table without a primary key, the columns that identify a group of rows
            that an upsert replaces as a unit.
        streamed: Whether the table is populated only by a stream, so a rebuild preserves it.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    slice_key: tuple[str, ...] = ()
    streamed: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        return [column for column in self.columns if column not in self.optional]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` in schema order and cast them to their types."""
        if not self.columns:
            return df
        return df.selectExpr(
            *(
                f"CAST({column} AS {data_type}) AS {column}"
                for column, data_type in self.columns.items()
            )
        )


_LEVEL_COLUMNS = dict.fromkeys(CLASS_LEVELS, "string")

STAGING_POPULATION = Table(
    "staging_population",
    {
        "sheet_id": "bigint",
        "row_index": "bigint",
        "state": "string",
        "uf_code": "bigint",
        "municipality_code": "bigint",
        "geocode": "bigint",
        "municipality": "string",
        "population": "bigint",
    },
)

STAGING_COVERAGE = Table(
    "staging_coverage",
    {
        "geocode": "bigint",
        "municipality": "string",
        "state": "string",
        **_LEVEL_COLUMNS,
        "year": "int",
        "area_ha": AREA_TYPE,
    },
    optional=("geocode", "municipality", "state", *CLASS_LEVELS),
)

STAGING_TRANSITION = Table(
    "staging_transition",
    {
        "geocode": "bigint",
        "municipality": "string",
        "period": "string",
        "class_from": "string",
        "class_to": "string",
        "area_ha": AREA_TYPE,
    },
    optional=("class_from", "class_to", "area_ha"),
    slice_key=("geocode", "period"),
)

DIM_MUNICIPALITY = Table(
    "dim_municipality",
    {
        "geocode": "bigint",
        "municipality": "string",
        "state": "string",
        "population": "bigint",
        "is_comparison_group": "boolean",
    },
    key=("geocode",),
)

DIM_CLASS = Table(
    "dim_class",
    {
        "class_id": "int",
        **_LEVEL_COLUMNS,
        "class_name_en": "string",
        "class_name_pt": "string",
    },
    optional=(*CLASS_LEVELS, "class_name_pt"),
    key=("class_id",),
    unique=("class_name_en", "class_name_pt"),
)

FACT_COVERAGE = Table(
    "fact_coverage",
    {"geocode": "bigint", "class_id": "int", "year": "int", "area_ha": AREA_TYPE},
    key=("geocode", "class_id", "year"),
    parents={"geocode": DIM_MUNICIPALITY, "class_id": DIM_CLASS},
)

FACT_TRANSITION = Table(
    "fact_transition",
    {
        "geocode": "bigint",
        "period": "string",
        "class_id_from": "int",
        "class_id_to": "int",
        "area_ha": AREA_TYPE,
    },
    key=("geocode", "period", "class_id_from", "class_id_to"),
    parents={
        "geocode": DIM_MUNICIPALITY,
        "class_id_from": DIM_CLASS,
        "class_id_to": DIM_CLASS,
    },
)

STAGING_TABLES = (STAGING_POPULATION, STAGING_COVERAGE, STAGING_TRANSITION)
MODEL_TABLES = (DIM_MUNICIPALITY, DIM_CLASS, FACT_COVERAGE, FACT_TRANSITION)
