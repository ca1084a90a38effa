"""Markov chain models of land cover: forward projection, backward tracing and matrix balancing.

Only flows with a positive area define a transition rate. A matrix has at most one cell per pair of
legend classes, regardless of the number of input rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.periods import end_year, start_year
from landledger.model import FLOW_GRAIN, LandModel
from landledger.operators.joins import broadcast_if_small
from landledger.operators.matrices import (
    to_transition_rates,
    fit_to_margins,
    compute_steady_state_shares,
    apply_transition_rates,
)
from landledger.operators.reshape import union_all
from landledger.sources.storage import materialize
from landledger.study import DECADE

DECADES_AHEAD = 3
BALANCING_SWEEPS = 20


def _has_positive_area_in(periods: list[str]) -> Column:
    return F.col("period").isin(periods) & (F.col("area_ha") > 0)


def _materialize_edges(model: LandModel, periods: list[str]) -> DataFrame:
    """Aggregate and materialize the flows so downstream steps do not recompute them."""
    area = F.col("area_ha").cast("double")
    edges_df = model.flows(_has_positive_area_in(periods)).select(
        "geocode", *FLOW_GRAIN, area
    )
    return materialize(edges_df, "edges")


def project_cover(model: LandModel, num_decades: int = DECADES_AHEAD) -> DataFrame:
    """Project each municipality's land cover ``num_decades`` ahead at its last decade's rates."""
    edges_df = _materialize_edges(model, model.study.decades[-1:])
    rates_df = to_transition_rates(
        edges_df, ["geocode"], "class_from", "class_to", "area_ha"
    )
    unpivot_expr = "stack(2, class_to, area_ha, class_from, 0D) AS (label, amount)"
    areas_df = (
        edges_df.selectExpr("geocode", unpivot_expr)
        .groupBy("geocode", "label")
        .agg(F.sum("amount").alias("amount"))
    )
    year = model.study.decade_years[-1]
    projections = []
    for _ in range(num_decades):
        year = year + DECADE
        areas_df = apply_transition_rates(areas_df, rates_df, ["geocode"])
        projections.append(
            areas_df.select("geocode", "label", F.lit(year).alias("year"), "amount")
        )
    return union_all(projections).toDF("geocode", "class_name", "year", "area_ha")


def compute_long_run_mix(model: LandModel) -> DataFrame:
    """Return each state's current and steady-state land cover shares at its last decade's rates."""
    state_flows_df = (
        model.flow_lines(_has_positive_area_in(model.study.decades[-1:]))
        .groupBy("state", "class_from", "class_to")
        .agg(F.sum("area_ha").alias("area_ha"))
    )
    shares_df = compute_steady_state_shares(
        state_flows_df, "state", "class_from", "class_to", "area_ha"
    )
    return shares_df.withColumnRenamed("label", "class_name")


def trace_urban_land(model: LandModel) -> DataFrame:
    """Estimate the first-year classes of current urban land, for cities with data in every decade.

    Steps back one decade at a time, allocating each class's area to its source classes in
    proportion to that decade's flows. This captures indirect paths such as woodland to pasture to
    urban.
    """
    study = model.study
    *earlier_periods, last_period = study.decades
    edges_df = _materialize_edges(model, study.decades)
    decade_counts_df = edges_df.groupBy("geocode").agg(
        F.count_distinct("period").alias("decades")
    )
    areas_df = (
        edges_df.filter(
            (F.col("period") == last_period) & (F.col("class_to") == study.urban.label)
        )
        .join(
            decade_counts_df.filter(F.col("decades") == len(study.decades)),
            "geocode",
            "left_semi",
        )
        .selectExpr("geocode", "class_from AS label", "area_ha AS amount")
    )
    for period in reversed(earlier_periods):
        period_edges_df = edges_df.filter(F.col("period") == period)
        reverse_rates_df = to_transition_rates(
            period_edges_df, ["geocode"], "class_to", "class_from", "area_ha"
        )
        areas_df = apply_transition_rates(areas_df, reverse_rates_df, ["geocode"])
    origins_df = areas_df.selectExpr(
        "geocode", "label AS origin_class", "amount AS area_ha"
    )
    return origins_df.filter(F.col("area_ha") > 0)


def balance_flows(
    model: LandModel, num_iterations: int = BALANCING_SWEEPS
) -> DataFrame:
    """Scale each decade's flows so their margins match the start and end year coverage stocks.

    A class without a positive stock in that year has no target, so that margin is not scaled.
    """
    stocks_by_year = F.map_from_entries(
        F.collect_list(F.struct("year", "stocks"))
    ).alias("stocks")
    stocks_df = map_stocks_by_label(model).groupBy("geocode").agg(stocks_by_year)
    sorted_flows = F.sort_array(
        F.collect_list(F.struct("class_from", "class_to", "area_ha"))
    )
    cells = F.transform(
        "flows",
        lambda flow: F.struct(
            flow.class_from.alias("source"),
            flow.class_to.alias("target"),
            flow.area_ha.cast("double").alias("weight"),
            F.try_element_at("at_start", flow.class_from).alias("source_total"),
            F.try_element_at("at_end", flow.class_to).alias("target_total"),
        ),
    )
    return (
        model.flows(_has_positive_area_in(model.study.decades))
        .groupBy("geocode", "period")
        .agg(sorted_flows.alias("flows"))
        .join(stocks_df, "geocode", "left")
        .withColumn("at_start", F.try_element_at("stocks", start_year()))
        .withColumn("at_end", F.try_element_at("stocks", end_year()))
        .withColumn("balanced_ha", fit_to_margins(cells, num_iterations))
        .select("geocode", "period", F.inline(F.arrays_zip("flows", "balanced_ha")))
        .select("geocode", "period", "flows.*", "balanced_ha")
    )


def map_stocks_by_label(model: LandModel) -> DataFrame:
    """Build a ``stocks`` map of label to positive area per municipality and decade boundary year."""
    entries = F.collect_list(F.struct("class_name_pt", F.col("area_ha").cast("double")))
    return (
        model.stocks(years=model.study.decade_years)
        .filter(F.col("area_ha") > 0)
        .join(broadcast_if_small(model.legend), "class_name_en")
        .groupBy("geocode", "year")
        .agg(F.map_from_entries(entries).alias("stocks"))
    )
