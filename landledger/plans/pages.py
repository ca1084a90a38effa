"""Dashboard pages built by filtering the published views, with one panel per standard view.

After `cache_views`, any number of requests can be served without rereading the underlying tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.analysis.dashboard import select_anchor, select_cities, select_periods
from landledger.operators.reshape import union_all
from landledger.plans.views import VIEWS

# Maps each slicer function to the columns it filters on and the views it applies to.
_SLICERS = {
    select_cities: (
        ["municipality"],
        ["urban_growth_vs_peers", "pasture_share_vs_peers", "pasture_to_urban_ranking"],
    ),
    select_periods: (
        ["period"],
        ["urban_origins_by_period", "farm_transitions_by_period"],
    ),
    select_anchor: (
        [],
        ["urban_area_series", "pasture_share_by_period", "farm_composition_series"],
    ),
}


def _build_panel(selections_df: DataFrame, view: str) -> DataFrame:
    panel_df = selections_df.sparkSession.table(view).withColumn("panel", F.lit(view))
    return panel_df.withColumnRenamed(VIEWS[view].owner, "anchor_geocode")


def build_page_panels(selections_df: DataFrame) -> dict[str, DataFrame]:
    """Return each panel's rows for every ``selection_id``, keyed by view name."""
    return {
        view: slicer(selections_df, _build_panel(selections_df, view)).drop("panel")
        for slicer, (_, views) in _SLICERS.items()
        for view in views
    }


def summarize_page_panels(selections_df: DataFrame) -> DataFrame:
    """Summarize `build_page_panels` as one row per selection and view, including empty panels.

    The views are pre-aggregated, so each request joins to a few totals instead of every page row.
    """

    def aggregate_view(view: str, group_cols: Sequence[str]) -> DataFrame:
        agg_exprs = F.count("*").alias("row_count"), F.sum(VIEWS[view].hectares).alias(
            "hectares"
        )
        return (
            _build_panel(selections_df, view)
            .groupBy("anchor_geocode", "panel", *group_cols)
            .agg(*agg_exprs)
        )

    panels_df = selections_df.select(
        "selection_id", F.explode(F.lit(list(VIEWS))).alias("panel")
    )
    panels_df = panels_df.withColumn("row_count", F.lit(0))
    for slicer, (group_cols, views) in _SLICERS.items():
        sliced_df = slicer(
            selections_df, union_all(aggregate_view(view, group_cols) for view in views)
        )
        panels_df = panels_df.unionByName(sliced_df, allowMissingColumns=True)
    return panels_df.groupBy("selection_id", F.col("panel").alias("view_name")).agg(
        F.max("period").alias("period"),
        F.sum("row_count").alias("row_count"),
        F.sum("hectares").alias("hectares"),
    )
