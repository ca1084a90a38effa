"""Land cover and transitions for all classes, aggregated by state or nationwide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.classes import class_at_level, is_change
from landledger.functions.numbers import ratio
from landledger.model import FLOW_GRAIN, LandModel
from landledger.operators.joins import lookup_join
from landledger.operators.reshape import sum_years, unpivot_years, year_column
from landledger.schemas import CLASS_LEVELS
from landledger.study import Study


def compute_state_transition_matrix(model: LandModel) -> DataFrame:
    """Aggregate flows by state, with each destination's share of the origin class's area."""
    origin_total = F.sum("area_ha").over(
        Window.partitionBy("state", "period", "class_from")
    )
    return (
        model.flows()
        .groupBy("state", *FLOW_GRAIN)
        .agg(F.sum("area_ha").alias("area_ha"), F.count("*").alias("geocodes"))
        .withColumn("origin_share", ratio(F.col("area_ha"), origin_total))
    )


def estimate_transition_reach(model: LandModel, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct municipalities per class transition, by period and overall (null period).

    Each period uses a HyperLogLog sketch with ``2 ** sketch_bits`` registers. The overall estimate
    merges those sketches to avoid rescanning the flows.
    """
    period_sketches_df = (
        model.flow_lines(is_change() & (F.col("area_ha") > 0))
        .groupBy("class_from", "class_to", "period")
        .agg(
            F.sum("area_ha").alias("area_ha"),
            F.hll_sketch_agg("geocode", sketch_bits).alias("sketch"),
        )
    )
    # Union the sketch with itself so the estimate is deterministic regardless of input order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        period_sketches_df.withColumn(
            "period", F.explode(F.array("period", F.lit(None)))
        )
        .groupBy("class_from", "class_to", "period")
        .agg(
            F.sum("area_ha").alias("area_ha"), F.hll_union_agg("sketch").alias("sketch")
        )
        .select(
            "class_from",
            "class_to",
            "period",
            "area_ha",
            estimate.alias("approx_geocodes"),
        )
    )


def rollup_class_hierarchy(
    sheet_df: DataFrame, municipalities_df: DataFrame, study: Study
) -> DataFrame:
    """Aggregate the coverage sheets by state and year at every level of the class hierarchy.

    Reads the sheets rather than the stocks because a class can have multiple parents.
    Levels are exploded and years unpivoted last, after aggregation leaves only a few rows per state.
    """
    years = study.years
    coverage_df = sheet_df.select("geocode", *CLASS_LEVELS, *map(year_column, years))
    with_state_df = lookup_join(
        coverage_df, municipalities_df.select("geocode", "state"), ["geocode"]
    )
    labels = F.array(*(class_at_level(depth) for depth in range(len(CLASS_LEVELS))))
    by_level_df = (
        sum_years(with_state_df, ["state", *CLASS_LEVELS], years)
        .select("*", F.posexplode(labels).alias("class_level", "label"))
        .filter(F.col("label").isNotNull())
    )
    totals_df = unpivot_years(
        sum_years(by_level_df, ["state", "class_level", "label"], years), years
    )
    level_total = F.sum("area_ha").over(
        Window.partitionBy("state", "class_level", "year")
    )
    return totals_df.withColumn("area_share", ratio(F.col("area_ha"), level_total))
