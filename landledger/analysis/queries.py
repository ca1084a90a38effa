"""Analysis queries that run on a directory of source tables with the default study."""

from pyspark.sql import DataFrame, SparkSession

from landledger import peers
from landledger.analysis import origins, regions
from landledger.model import SourceModel
from landledger.operators.reshape import cast_report_types
from landledger.sources.storage import scratch_folder


def population_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five same-state cities closest in population to each municipality."""
    model = SourceModel(spark, data_dir)
    return cast_report_types(
        peers.population_peers(model.municipalities, model.study.peer_count)
    )


def urban_origins_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return urbanised hectares per municipality, period and origin class."""
    return cast_report_types(
        origins.compute_urban_origins(SourceModel(spark, data_dir))
    )


def urban_origin_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin class's percentage of new urban land per municipality and period."""
    return cast_report_types(origins.compute_origin_mix(SourceModel(spark, data_dir)))


def urban_origin_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's urbanisation rate relative to the rate for all non-urban land."""
    return cast_report_types(
        origins.compute_origin_preference(SourceModel(spark, data_dir))
    )


def pasture_share_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pasture share of new urban land per municipality and period."""
    return cast_report_types(
        origins.compute_share_by_period(SourceModel(spark, data_dir))
    )


def pasture_share_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pasture share of new urban land for all members of each comparison group."""
    return cast_report_types(
        origins.compare_share_to_peers(SourceModel(spark, data_dir))
    )


def pasture_share_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pasture share pivoted by decade, with one row per city name."""
    return cast_report_types(
        origins.pivot_shares_by_decade(SourceModel(spark, data_dir))
    )


def pasture_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pasture share with subtotals by state and period, and a grand total."""
    return cast_report_types(origins.rollup_shares(SourceModel(spark, data_dir)))


def overall_pasture_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pasture share of each city's expansion across all decades."""
    return cast_report_types(
        origins.compute_overall_share(SourceModel(spark, data_dir))
    )


def pasture_reliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decade-over-decade change in pasture share and each decade's largest origin."""
    return cast_report_types(origins.compute_share_trend(SourceModel(spark, data_dir)))


def class_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hectares each class retained, gained and lost, per municipality and period."""
    return cast_report_types(SourceModel(spark, data_dir).accounts())


def state_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's class-to-class flows with their transition rates."""
    return cast_report_types(
        regions.compute_state_transition_matrix(SourceModel(spark, data_dir))
    )


def approx_transition_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of municipalities for each class transition."""
    return cast_report_types(
        regions.estimate_transition_reach(SourceModel(spark, data_dir))
    )


def coverage_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return land cover per state and year at every level of the class hierarchy."""
    model = SourceModel(spark, data_dir)
    sheet_df = model.sources["coverage_sheet"]
    return cast_report_types(
        regions.rollup_class_hierarchy(sheet_df, model.municipalities, model.study)
    )
