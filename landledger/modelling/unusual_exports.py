"""Anomaly scoring of exports against the landscape type of their municipality.

Two signals mark an export as anomalous. Its transition rates may be atypical for its landscape
type, as with swapped years or a wrong legend level. Or its start and end areas may not match the
municipality's mapped land cover, as with a wrong municipality, a wider region or a duplicate load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.numbers import zero_if_null, ratio, sum_if
from landledger.functions.periods import end_year, start_year
from landledger.model import LandModel
from landledger.modelling.chains import map_stocks_by_label
from landledger.modelling.landscapes import cluster_landscapes
from landledger.operators.joins import broadcast_if_small, lookup_join
from landledger.sources.exports import EXPORT_KEY
from landledger.sources.storage import materialize
from landledger.study import DECADE

# Landscape ID for municipalities without coverage. Their exports are compared with each other.
UNMAPPED = -1

_PEER_GROUP_KEY = ("landscape", "span")
_CELL_KEY = ("origin", "destination")
_SIGNALS = ("rate_distance", "cover_mismatch")
_QUARTILES = [0.25, 0.5, 0.75]
# Lower bound on a peer group's IQR, so that near-identical exports do not inflate scores.
_MIN_IQR = 0.03


def score_exports(model: LandModel, transitions: DataFrame) -> DataFrame:
    """Compute an anomaly ``score`` for every export. Higher scores should be reviewed first.

    Returns:
        Per export, its ``landscape`` type, its ``total_ha`` and three metrics between 0 and 1:

        * ``unknown_share``: the fraction of its area with a label outside the legend.
        * ``rate_distance``: the Hellinger distance from the mean rates of its landscape and span.
        * ``cover_mismatch``: the fraction of land on which the municipality's exports for the
          period disagree with the coverage sheets, in the start or end year, whichever matches
          better. Null if there is no coverage to compare against.

        ``score`` is the larger robust z-score of the last two metrics, in interquartile ranges
        above the peer group median, and ``stands_out_in`` names the metric it comes from.
    """
    landscapes = cluster_landscapes(model).members.selectExpr(
        "geocode", "cluster_id AS landscape"
    )
    flows = transitions.select(*EXPORT_KEY, "class_from", "class_to", "area_ha")
    enriched = lookup_join(flows, landscapes, ["geocode"], "left").fillna(
        {"landscape": UNMAPPED}
    )
    cells = materialize(_build_export_cells(enriched, model.legend), "export-cells")
    mismatches = _compute_cover_mismatches(cells, model)
    signals = _compute_rate_distances(cells).join(
        mismatches, ["geocode", "period"], "left"
    )
    signals = materialize(signals, "export-signals")

    quartiles = (
        F.percentile_approx(name, _QUARTILES).alias(f"usual_{name}")
        for name in _SIGNALS
    )
    rate_z, cover_z = (
        _robust_z_score(F.col(name), F.col(f"usual_{name}")) for name in _SIGNALS
    )
    return lookup_join(
        signals, signals.groupBy(*_PEER_GROUP_KEY).agg(*quartiles), _PEER_GROUP_KEY
    ).select(
        *EXPORT_KEY,
        "landscape",
        "total_ha",
        "unknown_share",
        *_SIGNALS,
        F.greatest(rate_z, cover_z).alias("score"),
        F.when(cover_z > rate_z, "cover").otherwise("rates").alias("stands_out_in"),
    )


def _build_export_cells(flows: DataFrame, legend: DataFrame) -> DataFrame:
    """Build each export's transition matrix as shares and rates. Unknown labels map to null."""
    labels = broadcast_if_small(legend.select("class_name_pt").distinct())
    area = F.col("area_ha").cast("double")
    export_total = F.sum(area).over(Window.partitionBy(*EXPORT_KEY))
    origin_total = F.sum(area).over(Window.partitionBy(*EXPORT_KEY, "origin"))
    return (
        flows.join(labels.toDF("origin"), F.expr("class_from = origin"), "left")
        .join(labels.toDF("destination"), F.expr("class_to = destination"), "left")
        .groupBy(*EXPORT_KEY, "landscape", *_CELL_KEY)
        .agg(F.sum(F.greatest("area_ha", F.lit(0))).alias("area_ha"))
        .withColumn("share", ratio(area, export_total))
        .withColumn("rate", ratio(area, origin_total))
        .withColumn("span", F.coalesce(end_year() - start_year(), F.lit(DECADE)))
    )


def _compute_rate_distances(cells: DataFrame) -> DataFrame:
    """Compute Hellinger distances from the peer group's mean rates, weighting exports equally."""
    share = F.col("share")
    is_known = F.col("origin").isNotNull() & F.col("destination").isNotNull()
    origin_total = F.sum(F.sum(share)).over(
        Window.partitionBy(*_PEER_GROUP_KEY, "origin")
    )
    mean_rates = (
        cells.filter(is_known & (share > 0))
        .groupBy(*_PEER_GROUP_KEY, *_CELL_KEY)
        .agg((F.sum(share) / origin_total).alias("typical_rate"))
    )
    overlap = F.sum(share * F.sqrt(F.try_divide("typical_rate", "rate")))
    return (
        lookup_join(
            cells,
            materialize(mean_rates, "typical-rates"),
            [*_PEER_GROUP_KEY, *_CELL_KEY],
            "left",
        )
        .groupBy(*EXPORT_KEY, *_PEER_GROUP_KEY)
        .agg(
            F.sum("area_ha").alias("total_ha"),
            zero_if_null(sum_if(~is_known, "share")).alias("unknown_share"),
            F.sqrt(F.greatest(1 - zero_if_null(overlap), F.lit(0.0))).alias(
                "rate_distance"
            ),
        )
    )


def _compute_cover_mismatches(cells: DataFrame, model: LandModel) -> DataFrame:
    """Compare exports with stocks, summing exports per municipality as each may be partial."""
    endpoints = F.stack(F.lit(2), start_year(), "origin", end_year(), "destination")
    stock = zero_if_null(F.try_element_at("stocks", "label"))
    total_stock = F.aggregate(
        F.map_values("stocks"), F.lit(0.0), lambda acc, x: acc + x
    )
    overlap = ratio(
        F.sum(F.least("exported", stock)),
        F.greatest(F.sum("exported"), F.max(total_stock)),
    )
    return (
        cells.select("geocode", "period", "area_ha", endpoints.alias("year", "label"))
        .groupBy("geocode", "period", "year", "label")
        .agg(F.sum("area_ha").cast("double").alias("exported"))
        .join(map_stocks_by_label(model), ["geocode", "year"])
        .groupBy("geocode", "period", "year")
        .agg((1 - overlap).alias("mismatch"))
        .groupBy("geocode", "period")
        .agg(F.min("mismatch").alias("cover_mismatch"))
    )


def _robust_z_score(value: Column, quartiles: Column) -> Column:
    return (value - quartiles[1]) / F.greatest(
        quartiles[2] - quartiles[0], F.lit(_MIN_IQR)
    )
