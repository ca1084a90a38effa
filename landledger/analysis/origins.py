"""Origin classes of new urban land, and the share converted from pasture."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.classes import is_from_pasture, is_new_urban
from landledger.functions.numbers import zero_if_null, percent, ratio, sum_if
from landledger.functions.periods import end_year, is_decade, start_year
from landledger.model import LandModel
from landledger.operators.reshape import sort_within_groups, pivot_mean
from landledger.study import Study

SHARE_COLUMNS = ("pastagem_ha", "total_ha", "pastagem_pct")


def pasture_area_aggregates(study: Study) -> list[Column]:
    """Return aggregate expressions for ``pastagem_ha`` (null if no pasture flow) and ``total_ha``."""
    return [
        sum_if(is_from_pasture(study)).alias("pastagem_ha"),
        F.sum("area_ha").alias("total_ha"),
    ]


def with_pasture_percent(totals_df: DataFrame) -> DataFrame:
    """Add ``pastagem_pct`` to a DataFrame aggregated with `pasture_area_aggregates`."""
    return totals_df.withColumn(
        "pastagem_pct", percent(F.col("pastagem_ha"), F.col("total_ha"))
    )


def compute_period_shares(model: LandModel) -> DataFrame:
    """Compute the pasture share of new urban land per period, with municipality attributes."""
    totals_df = model.flows(
        is_new_urban(model.study), ["period"], pasture_area_aggregates(model.study)
    )
    return with_pasture_percent(totals_df)


def _origins(model: LandModel) -> DataFrame:
    by_origin_df = model.flows(is_new_urban(model.study), ["period", "class_from"])
    return by_origin_df.selectExpr(
        "geocode", "period", "class_from AS origin_class", "area_ha"
    )


def compute_urban_origins(model: LandModel) -> DataFrame:
    """Compute gross urbanised area per municipality, period and origin class, largest first."""
    return sort_within_groups(
        _origins(model), "geocode", "period", F.desc("area_ha"), "origin_class"
    )


def compute_origin_mix(model: LandModel) -> DataFrame:
    """Compute each origin class's percentage of new urban land per municipality and period."""
    total_area = F.sum("area_ha").over(Window.partitionBy("geocode", "period"))
    origins_df = _origins(model).withColumn("total_ha", total_area)
    return origins_df.withColumn(
        "share_pct", percent(F.col("area_ha"), F.col("total_ha"))
    )


def compute_origin_preference(model: LandModel) -> DataFrame:
    """Compare each class's urbanisation rate with the municipality's overall rate, per decade.

    ``urbanised_share`` is the fraction of a class's area at the start of a decade that became urban.
    ``preference`` divides it by the same fraction for all non-urban land, so 1 means no preference.
    """
    study = model.study
    aggregates = [
        F.sum("area_ha").alias("available_ha"),
        zero_if_null(sum_if(is_new_urban(study))).alias("urbanised_ha"),
    ]
    is_available_land = is_decade(study) & (F.col("class_from") != study.urban.label)
    period_window = Window.partitionBy("geocode", "period")
    class_rate = ratio(F.col("urbanised_ha"), F.col("available_ha"))
    overall_rate = ratio(
        *(F.sum(name).over(period_window) for name in ("urbanised_ha", "available_ha"))
    )
    return model.flows(is_available_land, ["period", "class_from"], aggregates).select(
        "geocode",
        "period",
        F.col("class_from").alias("origin_class"),
        "available_ha",
        "urbanised_ha",
        class_rate.alias("urbanised_share"),
        ratio(class_rate, overall_rate).alias("preference"),
    )


def compute_share_by_period(model: LandModel) -> DataFrame:
    """Compute the pasture share of new urban land per municipality and period."""
    return compute_period_shares(model).select("geocode", "period", *SHARE_COLUMNS)


def compute_share_from_origins(origins_df: DataFrame, study: Study) -> DataFrame:
    """Derive the `compute_share_by_period` result from the output of `compute_urban_origins`."""
    flows_df = origins_df.withColumnRenamed("origin_class", "class_from")
    return with_pasture_percent(
        flows_df.groupBy("geocode", "period").agg(*pasture_area_aggregates(study))
    )


def compare_share_to_peers(model: LandModel) -> DataFrame:
    """Compute the pasture share per period for every city in each comparison group."""
    shares_df = compute_period_shares(model).select(
        "geocode", "municipality", "period", *SHARE_COLUMNS
    )
    return model.in_every_group(shares_df).select("anchor_geocode", *shares_df.columns)


def pivot_shares_by_decade(model: LandModel) -> DataFrame:
    """Pivot shares to one row per city name and one column per decade, averaging same-name cities."""
    column_names = {
        decade: f"pct_{decade.replace('-', '_')}" for decade in model.study.decades
    }
    return pivot_mean(
        compute_period_shares(model),
        ["municipality"],
        "period",
        "pastagem_pct",
        column_names,
    )


def rollup_shares(model: LandModel) -> DataFrame:
    """Compute the pasture share as a ratio of sums by state and period, by each alone, and overall."""
    grains = F.array(*map(F.lit, ["state_period", "state", "period", "all"]))
    return (
        compute_period_shares(model)
        .cube("state", "period")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("pastagem_ha").alias("pastagem_ha"),
            F.sum("total_ha").alias("total_ha"),
        )
        .withColumn(
            "pastagem_pct", 100 * ratio(F.col("pastagem_ha"), F.col("total_ha"))
        )
        .select("grain", "state", "period", *SHARE_COLUMNS)
    )


def compute_overall_share(model: LandModel) -> DataFrame:
    """Compute the pasture share across all decades. Other periods overlap them and are excluded."""
    study = model.study
    aggregates = [
        F.count_distinct("period").alias("decades"),
        *pasture_area_aggregates(study),
    ]
    totals_df = model.flows(is_new_urban(study) & is_decade(study), [], aggregates)
    return with_pasture_percent(totals_df).select("geocode", "decades", *SHARE_COLUMNS)


def compute_share_trend(model: LandModel) -> DataFrame:
    """Compute the decade-over-decade change in pasture share and the largest origin class."""
    study = model.study
    largest_origin = F.min(F.struct(-F.col("area_ha"), "class_from")).class_from
    shares_df = with_pasture_percent(
        model.flows(is_new_urban(study) & is_decade(study), ["period", "class_from"])
        .repartition("geocode")
        .groupBy("geocode", "period")
        .agg(*pasture_area_aggregates(study), largest_origin.alias("main_origin"))
    )
    window = Window.partitionBy("geocode").orderBy("period")
    is_consecutive = F.lag(end_year()).over(window) == start_year()
    change = F.when(
        is_consecutive, F.col("pastagem_pct") - F.lag("pastagem_pct").over(window)
    )
    return shares_df.select(
        "geocode",
        "period",
        "pastagem_pct",
        change.alias("change_points"),
        "main_origin",
    )
