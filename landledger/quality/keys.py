"""Checks for raw rows that violate the model's unique and foreign key constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.classes import leaf_class
from landledger.functions.numbers import zero_if_null, sum_if
from landledger.ingest.coverage import STAGING_GRAIN
from landledger.model import FLOW_GRAIN, SourceModel
from landledger.operators.constraints import count_rows_per_key, find_duplicate_keys
from landledger.operators.joins import broadcast_if_small, lookup_join
from landledger.operators.reshape import union_all


def _staged_series(model: SourceModel) -> DataFrame:
    """Return one row per yearly series at the staging grain, without reading the area columns."""
    series = model.sources["coverage_sheet"].select(*STAGING_GRAIN).distinct()
    return series.withColumn("class_name", leaf_class())


def find_duplicate_fact_keys(model: SourceModel) -> DataFrame:
    """Return the fact keys duplicated in staging. The fact loads sum these duplicates."""
    flow_duplicates = find_duplicate_keys(
        model.sources["transition_rows"], ["geocode", *FLOW_GRAIN]
    )
    stock_duplicates = find_duplicate_keys(
        _staged_series(model), ["geocode", "class_name"]
    )
    flow_duplicates = flow_duplicates.selectExpr("'fact_transition' AS table_name", "*")
    stock_duplicates = stock_duplicates.selectExpr("'fact_coverage' AS table_name", "*")
    renamed = flow_duplicates.withColumnRenamed("class_from", "class_name")
    return renamed.unionByName(stock_duplicates, allowMissingColumns=True)


def count_foreign_key_violations(model: SourceModel) -> DataFrame:
    """Count the raw rows that would violate each fact-to-dimension foreign key."""
    sheet = model.sources["coverage_sheet"]
    updates = model.sources["coverage_updates"]
    transitions = model.sources["transition_rows"]
    geocodes = model.municipalities.select("geocode")
    labels = model.legend.select("class_name_pt")
    checks = [
        _check_foreign_key("coverage_geocode", sheet, F.col("geocode"), geocodes),
        _check_foreign_key("update_class", updates, leaf_class(), model.classes),
        _check_foreign_key(
            "transition_geocode", transitions, F.col("geocode"), geocodes
        ),
        _check_foreign_key(
            "transition_class_from", transitions, F.col("class_from"), labels
        ),
        _check_foreign_key(
            "transition_class_to", transitions, F.col("class_to"), labels
        ),
    ]
    return union_all(checks).withColumn("passed", F.col("broken_rows") == 0)


def _check_foreign_key(
    name: str, df: DataFrame, foreign_key: Column, parent_keys: DataFrame
) -> DataFrame:
    known_keys = (
        parent_keys.toDF("value").distinct().withColumn("is_known", F.lit(True))
    )
    is_missing = F.col("is_known").isNull()
    return (
        count_rows_per_key(df.select(foreign_key.alias("value")), ["value"])
        .join(known_keys, "value", "left")
        .agg(
            F.lit(name).alias("link"),
            zero_if_null(F.sum("copies")).alias("checked_rows"),
            zero_if_null(sum_if(is_missing, "copies")).alias("broken_rows"),
            F.count_if(is_missing).alias("missing_values"),
        )
    )


def find_orphan_coverage(model: SourceModel) -> DataFrame:
    """Return the staged coverage rows whose geocode is null or matches no municipality."""
    geocodes = model.municipalities.select("geocode")
    orphans = lookup_join(_staged_series(model), geocodes, ["geocode"], "left_anti")
    years = F.sequence(F.lit(model.study.first_year), F.lit(model.study.last_year))
    return orphans.select(
        "geocode", "municipality", "class_name", F.explode(years).alias("year")
    )


def find_unmatched_labels(model: SourceModel) -> DataFrame:
    """Return the transition labels not in the legend, with the area excluded from the facts."""
    known_labels = broadcast_if_small(
        model.legend.select(F.col("class_name_pt").alias("label"))
    )
    translated_labels = model.sources["class_translations"].selectExpr(
        "class_name_pt AS label", "'class_not_in_coverage' AS reason"
    )
    unpivot_expr = "stack(2, 'from', class_from, 'to', class_to) AS (side, label)"
    return (
        model.sources["transition_rows"]
        .selectExpr("geocode", "area_ha", unpivot_expr)
        .filter(F.col("label").isNotNull())
        .join(known_labels, "label", "left_anti")
        .groupBy("side", "label")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("geocode").alias("geocodes"),
            F.sum("area_ha").alias("area_ha"),
        )
        .join(translated_labels.distinct(), "label", "left")
        .fillna({"reason": "untranslated"})
        .select("side", "label", "reason", "row_count", "geocodes", "area_ha")
    )
