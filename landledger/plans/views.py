"""The eight standard analyses as SQL views over a built warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.analysis import dashboard, farming, growth, origins, rankings
from landledger.model import AnchorModel, LandModel, StoredModel
from landledger.operators.reshape import union_all
from landledger.quality.collection import data_availability
from landledger.schemas import FACT_TRANSITION, MODEL_TABLES, STAGING_TRANSITION
from landledger.session import run_concurrently
from landledger.sources.storage import coalesce_cached_partitions
from landledger.sources.warehouse import Snapshot
from landledger.study import DEFAULT_STUDY, Study


@dataclass(frozen=True)
class ViewSpec:
    """A published view's ``key`` columns and the name of its ``hectares`` column, if any."""

    key: tuple[str, ...]
    hectares: str | None

    @property
    def owner(self) -> str:
        """The key column identifying the city whose results a row belongs to."""
        return self.key[0]


# The eight standard analysis views.
VIEWS = {
    "urban_area_series": ViewSpec(("geocode", "year"), "area_ha"),
    "urban_growth_vs_peers": ViewSpec(("anchor_geocode", "geocode", "year"), "area_ha"),
    "urban_origins_by_period": ViewSpec(
        ("geocode", "period", "origin_class"), "area_ha"
    ),
    "pasture_share_by_period": ViewSpec(("geocode", "period"), "total_ha"),
    "pasture_share_vs_peers": ViewSpec(
        ("anchor_geocode", "geocode", "period"), "total_ha"
    ),
    "pasture_to_urban_ranking": ViewSpec(
        ("anchor_geocode", "geocode"), "pastagem_to_urban_ha"
    ),
    "farm_composition_series": ViewSpec(
        ("geocode", "class_name_en", "year"), "area_ha"
    ),
    "farm_transitions_by_period": ViewSpec(
        ("geocode", "period", "origin_class", "destination_class"), "area_ha"
    ),
}

# All views a dashboard reads: the analyses, data availability flags and filter options.
DASHBOARD_VIEWS = VIEWS | {
    "flag_data_availability": ViewSpec(("geocode", "period"), "new_urban_ha"),
    "dashboard_filter_options": ViewSpec(("anchor_geocode", "control", "choice"), None),
}


def publish_views(snapshot: Snapshot, study: Study = DEFAULT_STUDY) -> None:
    """Register the dimensions, facts and `DASHBOARD_VIEWS` as temporary views.

    Existing views are replaced and their cached results dropped. The views are not materialized
    and cover every stored year. A filter on one city is pushed down to the fact files.
    """
    for table in MODEL_TABLES:
        snapshot.read(table).createOrReplaceTempView(table.name)
    model = StoredModel(snapshot, study)
    _define_views(model, _register_view)
    # Prefer staging: an export that produced no fact rows only appears there.
    exported_rows = snapshot.read(
        STAGING_TRANSITION if snapshot.has(STAGING_TRANSITION) else FACT_TRANSITION
    )
    _register_view("flag_data_availability", data_availability(model, exported_rows))
    _register_view("dashboard_filter_options", dashboard.filter_options(model))


def publish_anchor_views(snapshot: Snapshot, study: Study = DEFAULT_STUDY) -> None:
    """Register each of the `VIEWS` as ``anchor_<view>``, filtered to the study's anchor city."""

    def register_anchor_view(view: str, rows: DataFrame) -> DataFrame:
        city_column = VIEWS[view].owner
        anchor_rows = rows.filter(F.col(city_column) == study.anchor)
        anchor_rows.drop(city_column).createOrReplaceTempView(f"anchor_{view}")
        return anchor_rows

    _define_views(AnchorModel(snapshot, study), register_anchor_view)


def _register_view(view: str, rows: DataFrame) -> DataFrame:
    rows.createOrReplaceTempView(view)
    return rows.sparkSession.table(view)


def _define_views(
    model: LandModel, publish: Callable[[str, DataFrame], DataFrame]
) -> None:
    publish("urban_area_series", growth.urban_area_series(model))
    publish("urban_growth_vs_peers", growth.growth_vs_peers(model))
    origins_view = publish(
        "urban_origins_by_period", origins.compute_urban_origins(model)
    )
    publish(
        "pasture_share_by_period",
        origins.compute_share_from_origins(origins_view, model.study),
    )
    publish("pasture_share_vs_peers", origins.compare_share_to_peers(model))
    publish("pasture_to_urban_ranking", rankings.group_ranking(model))
    publish("farm_composition_series", farming.composition_series(model))
    publish("farm_transitions_by_period", farming.transitions_by_period(model))


def cache_views(spark: SparkSession) -> None:
    """Eagerly cache the published `VIEWS`, for sessions that query them repeatedly."""
    with coalesce_cached_partitions(spark):
        for view in VIEWS:
            spark.catalog.cacheTable(view)
    run_concurrently(spark, *(df.count for df in get_published_views(spark).values()))


def get_published_views(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the current `VIEWS` by name. Republishing does not affect the returned DataFrames."""
    return {view: spark.table(view) for view in VIEWS}


def publish_tables_and_views(snapshot: Snapshot, study: Study = DEFAULT_STUDY) -> None:
    """Register all tables, including quarantines and reports, and the views if the model exists."""
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table.name)
    if all(map(snapshot.has, MODEL_TABLES)):
        publish_views(snapshot, study)
        publish_anchor_views(snapshot, study)


def summarize_views(spark: SparkSession) -> DataFrame:
    """Return the ``row_count`` and total ``hectares`` of each published view."""
    return union_all(
        df.agg(
            F.lit(view).alias("view_name"),
            F.count("*").alias("row_count"),
            F.sum(VIEWS[view].hectares).alias("hectares"),
        )
        for view, df in get_published_views(spark).items()
    )
