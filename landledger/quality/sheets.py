"""Checks on the source sheets: row counts, required columns, name encoding and class hierarchy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.classes import leaf_class
from landledger.functions.numbers import zero_if_null, sum_if
from landledger.functions.text import composed, has_non_ascii, misread_as_latin1
from landledger.ingest.population import (
    CELLS,
    is_municipality_row,
    expand_cells_to_columns,
)
from landledger.operators.constraints import count_nulls, row_weight
from landledger.operators.joins import lookup_join
from landledger.operators.reshape import union_all
from landledger.schemas import CLASS_LEVELS, STAGING_TRANSITION
from landledger.sources.tables import SourceTables

_REQUIRED_COVERAGE_COLUMNS = ("geocode", "municipality", "state", "class_level_0")


def row_counts(sources: SourceTables) -> DataFrame:
    """Check sheet row counts against the latest expectations to catch truncation or duplication."""
    inputs_by_measure = {
        "coverage_rows": (sources["coverage_sheet"], F.lit(True)),
        "population_rows": (
            expand_cells_to_columns(sources["population_sheet"]),
            is_municipality_row(),
        ),
    }
    observed_rows = union_all(
        df.select(
            F.lit(measure).alias("measure"),
            "sheet_id",
            F.when(is_data_row, row_weight(df)).alias("counted"),
        )
        for measure, (df, is_data_row) in inputs_by_measure.items()
    )
    rules = sources["expectations"].filter(
        F.col("measure").isin(list(inputs_by_measure))
    )
    status = (
        F.when(F.col("expected").isNull(), "unchecked")
        .when(F.col("expected") == F.col("observed"), "ok")
        .otherwise("refused")
    )
    return (
        observed_rows.unionByName(
            rules.filter(F.col("sheet_id").isNotNull()), allowMissingColumns=True
        )
        .groupBy("measure", "sheet_id")
        .agg(
            zero_if_null(F.sum("counted")).alias("observed"),
            F.max_by("expected", "rule_id").alias("expected"),
        )
        .withColumn("status", status)
    )


def count_required_column_nulls(sources: SourceTables) -> DataFrame:
    """Count the nulls in each raw column required for staging."""
    municipality_rows = expand_cells_to_columns(sources["population_sheet"]).filter(
        is_municipality_row()
    )
    required_by_table = {
        "coverage_sheet": (sources["coverage_sheet"], _REQUIRED_COVERAGE_COLUMNS),
        "transition_rows": (
            sources["transition_rows"],
            list(STAGING_TRANSITION.columns),
        ),
        "population_sheet": (municipality_rows, CELLS[1:]),
    }
    null_counts = union_all(
        count_nulls(df, columns).select(F.lit(name).alias("table_name"), "*")
        for name, (df, columns) in required_by_table.items()
    )
    return null_counts.withColumn("passed", F.col("null_rows") == 0)


def diagnose_name_encoding(sheet: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Classify each accented name's spelling in the sheets as ok, decomposed, garbled or missing."""
    name = F.col("municipality")
    spelling = F.col("spelling")
    accented_names = municipalities.filter(has_non_ascii(name)).select(
        "geocode", "municipality"
    )
    spelling_counts = sheet.groupBy("geocode", name.alias("spelling")).count()
    status = (
        F.when(F.bool_or(spelling == name), "ok")
        .when(F.bool_or("is_equivalent"), "decomposed")
        .when(F.bool_or(spelling == misread_as_latin1(name)), "garbled")
    )
    encoding_statuses = (
        lookup_join(spelling_counts, accented_names, ["geocode"])
        .withColumn("is_equivalent", composed(spelling) == composed(name))
        .groupBy("geocode")
        .agg(
            status.alias("status"),
            sum_if(spelling != name, "count").alias("differing_rows"),
        )
    )
    defaults = {"status": "missing", "differing_rows": 0}
    return accented_names.join(encoding_statuses, "geocode", "left").fillna(defaults)


def find_hierarchy_conflicts(sheet: DataFrame) -> DataFrame:
    """Return the conflicting hierarchies per class, flagging the one used in the dimension."""
    class_window = Window.partitionBy("class_name")
    return (
        sheet.filter(leaf_class().isNotNull())
        .groupBy(leaf_class().alias("class_name"), *CLASS_LEVELS)
        .agg(
            F.count("*").alias("sheet_rows"),
            F.count_distinct("geocode").alias("geocodes"),
        )
        .withColumn(
            "is_chosen", F.row_number().over(class_window.orderBy(*CLASS_LEVELS)) == 1
        )
        .withColumn("hierarchies", F.count("*").over(class_window))
        .filter(F.col("hierarchies") > 1)
        .drop("hierarchies")
    )
