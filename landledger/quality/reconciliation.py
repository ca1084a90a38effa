"""Reconciliation checks between different measurements of the same change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.numbers import zero_if_null, sum_if
from landledger.functions.periods import end_year, is_decade
from landledger.model import LandModel

TOLERANCE_HA = 1


def _with_tolerance_check(
    df: DataFrame, left_column: str, right_column: str, tolerance_ha: float
) -> DataFrame:
    difference = F.col(left_column) - F.col(right_column)
    return df.withColumns(
        {"gap_ha": difference, "agrees": F.abs(difference) <= tolerance_ha}
    )


def _net_flow_to(label: str) -> Column:
    inflow = sum_if(F.col("class_to") == label)
    outflow = sum_if(F.col("class_from") == label)
    return zero_if_null(inflow) - zero_if_null(outflow)


def stock_against_flow(
    model: LandModel, tolerance_ha: float = TOLERANCE_HA
) -> DataFrame:
    """Compare each decade's net flow into urban land with the change in the urban stock."""
    study = model.study
    net_flow = _net_flow_to(study.urban.label).alias("flow_change_ha")
    stock_change = F.col("area_ha") - F.lag("area_ha").over(
        Window.partitionBy("geocode").orderBy("year")
    )
    stocks = model.urban_stocks(study.decade_years).withColumn("change", stock_change)
    comparison = (
        model.flows(is_decade(study), ["period"], [net_flow])
        .withColumn("year", end_year())
        .join(stocks, ["geocode", "year"], "left")
        .select(
            "geocode",
            "period",
            "flow_change_ha",
            zero_if_null("change").alias("stock_change_ha"),
        )
    )
    return _with_tolerance_check(
        comparison, "flow_change_ha", "stock_change_ha", tolerance_ha
    )


def reconcile_decades(
    model: LandModel, tolerance_ha: float = TOLERANCE_HA
) -> DataFrame:
    """Compare each class's net change summed over the decades with the full-span export.

    Only cities with exports for every decade and for the full span can be checked.
    """
    study = model.study
    is_full_span = F.col("period") == study.full_span
    period_count = F.size(F.collect_set("period").over(Window.partitionBy("geocode")))
    comparison = (
        model.accounts(is_decade(study) | is_full_span)
        .withColumn("periods", period_count)
        .filter(F.col("periods") == len(study.decades) + 1)
        .groupBy("geocode", "class_name")
        .agg(
            zero_if_null(sum_if(~is_full_span, "net_ha")).alias("decades_net_ha"),
            zero_if_null(sum_if(is_full_span, "net_ha")).alias("direct_net_ha"),
        )
    )
    return _with_tolerance_check(
        comparison, "decades_net_ha", "direct_net_ha", tolerance_ha
    )
