"""Entry points that run each model on a directory of source tables with the default study."""

from pyspark.sql import DataFrame, SparkSession

from landledger.model import SourceModel
from landledger.modelling import (
    chains,
    landscapes,
    pasture_led,
    unusual_exports,
    urban_forecast,
)
from landledger.operators.reshape import cast_report_types
from landledger.sources.warehouse import Warehouse


def project_land_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each municipality's land cover one, two and three decades ahead at recent rates."""
    return cast_report_types(chains.project_cover(SourceModel(spark, data_dir)))


def long_run_land_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's current class shares and their steady state under recent rates."""
    return chains.compute_long_run_mix(SourceModel(spark, data_dir))


def trace_urban_land_to_1985(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each municipality's current urban land by its class at the start of the study."""
    return chains.trace_urban_land(SourceModel(spark, data_dir))


def balance_flows_to_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's flows, both as exported and scaled to match the coverage sheets."""
    return cast_report_types(chains.balance_flows(SourceModel(spark, data_dir)))


def urban_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a constant yearly growth factor per municipality and project its urban area to 2035."""
    return urban_forecast.fit_log_linear_trend(SourceModel(spark, data_dir))


def forecast_urban_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each municipality's 2025 urban area from 2015, alongside the actual value."""
    warehouse = Warehouse.scratch(spark, "urban-forecast")
    return urban_forecast.backtest_forecast(SourceModel(spark, data_dir), warehouse)


def predict_pasture_led_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of pasture-led growth in the last decade, with the actual label."""
    warehouse = Warehouse.scratch(spark, "pasture-led")
    return pasture_led.backtest_pasture_led(SourceModel(spark, data_dir), warehouse)


def cluster_land_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's landscape cluster and its distance from the cluster centre."""
    clusters = landscapes.cluster_landscapes(SourceModel(spark, data_dir))
    Warehouse.scratch(spark, "landscapes").replace(
        landscapes.LANDSCAPE_CENTRES, clusters.centres
    )
    return clusters.members


def approx_land_mix_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's five approximate nearest neighbours by land mix."""
    return cast_report_types(
        landscapes.find_land_mix_peers(SourceModel(spark, data_dir))
    )


def score_unusual_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's anomaly score within its landscape type, and the dominant signal."""
    model = SourceModel(spark, data_dir)
    return cast_report_types(
        unusual_exports.score_exports(model, model.sources["transition_rows"])
    )
