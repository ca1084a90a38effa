"""Checks against manually defined expectations: territory area bounds and spot values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.model import LandModel
from landledger.operators.joins import lookup_join
from landledger.operators.reshape import union_all


def get_territory_bounds(expectations: DataFrame) -> DataFrame:
    """Return each city's tightest area bounds across all rules, as ``low_ha`` and ``high_ha``."""
    return (
        expectations.filter(F.col("measure") == "territory_area")
        .groupBy("geocode")
        .agg(F.max("low_ha").alias("low_ha"), F.min("high_ha").alias("high_ha"))
    )


def bound_violation(area: Column) -> Column:
    """Return ``too_small`` or ``too_large`` if an area violates its exclusive bounds, else null."""
    return F.when(area <= F.col("low_ha"), "too_small").when(
        area >= F.col("high_ha"), "too_large"
    )


def area_conservation(model: LandModel, expectations: DataFrame) -> DataFrame:
    """Check that each period's flows, including unchanged land, sum to the city's territory area.

    This catches exports generated for the wrong territory, such as the whole region.
    """
    totals = model.flows(by=["period"]).selectExpr(
        "geocode", "period", "area_ha AS total_ha"
    )
    unchecked = F.when(F.coalesce("low_ha", "high_ha").isNull(), "unchecked")
    status = F.coalesce(unchecked, bound_violation(F.col("total_ha")), F.lit("ok"))
    totals_with_bounds = totals.join(
        get_territory_bounds(expectations), "geocode", "left"
    )
    return totals_with_bounds.withColumn("status", status)


def is_within_territory_bounds() -> Column:
    """Return a predicate for passing `area_conservation` rows. Cities without bounds pass."""
    return F.col("status").isin("ok", "unchecked")


def run_spot_checks(
    model: LandModel, rules: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Evaluate each rule on a city's population, period count or class area."""
    measure = F.col("measure")
    observed = F.col("observed")
    series_key = ["geocode", "class_name"]
    required_series = (
        rules.filter(measure == "class_area").select(*series_key).distinct()
    )
    stocks = model.stocks().withColumnRenamed("class_name_en", "class_name")
    observations = {
        "population": model.municipalities.select("geocode", "population"),
        "period_count": transitions.groupBy("geocode").agg(F.count_distinct("period")),
        "class_area": stocks.join(required_series, series_key, "left_semi").select(
            *series_key, "year", "area_ha"
        ),
    }

    def join_observed_values(measure_name: str, df: DataFrame) -> DataFrame:
        join_key = df.columns[:-1]
        return lookup_join(
            rules.filter(measure == measure_name),
            df.toDF(*join_key, "observed"),
            join_key,
            "left",
        )

    is_within_bounds = observed.isNotNull() & bound_violation(observed).isNull()
    matches_expected = F.coalesce(observed == F.col("expected"), F.lit(False))
    passed = F.when(measure == "class_area", is_within_bounds).otherwise(
        matches_expected
    )
    return (
        union_all(join_observed_values(*item) for item in observations.items())
        .withColumn(
            "observed", F.coalesce(observed, F.when(measure == "period_count", 0))
        )
        .select("rule_id", measure, "geocode", observed, passed.alias("passed"))
    )
