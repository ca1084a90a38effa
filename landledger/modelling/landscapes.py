"""Landscape clustering and similarity search over municipality land mix profiles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.numbers import zero_if_null
from landledger.model import LandModel
from landledger.operators.joins import lookup_join
from landledger.operators.kmeans import fit_clusters
from landledger.operators.neighbours import find_nearest_neighbours
from landledger.operators.vectors import with_nearest_centre
from landledger.schemas import Table
from landledger.sources.storage import materialize

LANDSCAPE_CENTRES = Table("landscape_centres")
NUM_LANDSCAPE_TYPES = 6

# Searches run on a fixed-length sketch in which the highest-weight classes each have a dedicated
# dimension. The rest map to the shared dimensions by signed feature hashing, which preserves
# distances in expectation. Reported distances are always computed from all classes.
DEDICATED_DIMENSIONS = 128
SHARED_DIMENSIONS = 64

# Shares are truncated to this fixed-point scale by integer division, so that municipalities with
# the same proportions get identical profiles regardless of their size.
_SHARE_SCALE = 10**16

# Decimal sums are independent of summation order and cancel exactly.
_EXACT_DECIMAL_TYPE = "decimal(38,28)"


@dataclass(frozen=True)
class LandscapeClusters:
    """The result of clustering municipalities into landscape types.

    Attributes:
        members: Each municipality's ``main_class``, ``cluster_id`` and ``distance`` from the mean
            profile of its cluster.
        centres: Each cluster's mean profile, as the ``share`` of each ``class_name`` found in it.
    """

    members: DataFrame
    centres: DataFrame


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def build_land_profiles(model: LandModel) -> DataFrame:
    """Return each municipality's profile: a sparse map of class ``shares`` in the last year.

    Also includes its ``main_class`` and the ``sketch`` vector of the profile.
    """
    entries = F.sort_array(F.collect_list(F.struct("class_name_en", "area_ha")))
    areas = (
        model.stocks(years=[model.study.last_year])
        .filter(F.col("area_ha") > 0)
        .groupBy("geocode")
        .agg(
            F.min(F.struct(-F.col("area_ha"), "class_name_en")).class_name_en.alias(
                "main_class"
            ),
            F.map_from_entries(entries).alias("areas"),
            F.sum("area_ha").alias("total"),
        )
    )
    share_sql = f"(area * {_SHARE_SCALE} div total) / {_SHARE_SCALE}"
    shares = F.expr(f"transform_values(areas, (name, area) -> {share_sql})").alias(
        "shares"
    )
    profiles = materialize(areas.select("geocode", "main_class", shares), "profiles")
    return materialize(
        profiles.withColumn("sketch", _build_sketch(profiles)), "sketches"
    )


def _build_sketch(profiles: DataFrame) -> Column:
    weights = (
        profiles.select(F.explode("shares").alias("name", "share"))
        .groupBy("name")
        .agg(F.sum(F.pow("share", 2).cast(_EXACT_DECIMAL_TYPE)).alias("weight"))
    )
    names = [
        row.name
        for row in weights.orderBy(F.desc("weight"), "name").take(DEDICATED_DIMENSIONS)
    ]
    top_classes = F.lit(sorted(names)).cast("array<string>")
    top_shares = F.transform(
        top_classes, lambda name: zero_if_null(F.try_element_at("shares", name))
    )
    if len(names) < DEDICATED_DIMENSIONS:
        return top_shares

    def sum_bucket(bucket: Column) -> Column:
        def is_in_bucket(entry: Column) -> Column:
            hash_matches = F.pmod(F.xxhash64(entry.key), SHARED_DIMENSIONS) == bucket
            return hash_matches & ~F.array_contains(top_classes, entry.key)

        entries = F.filter(F.map_entries("shares"), is_in_bucket)
        return _array_sum(
            F.transform(
                entries, lambda entry: F.signum(F.xxhash64(entry.key)) * entry.value
            )
        )

    return F.concat(
        top_shares, F.transform(F.lit(list(range(SHARED_DIMENSIONS))), sum_bucket)
    )


def cluster_landscapes(
    model: LandModel, k: int = NUM_LANDSCAPE_TYPES
) -> LandscapeClusters:
    """Cluster municipalities into up to ``k`` landscape types using k-means on their profiles."""
    profiles = build_land_profiles(model)
    clusters = fit_clusters(profiles.drop("shares"), "sketch", k)
    assignments = with_nearest_centre(profiles, "sketch", clusters.centres).selectExpr(
        "geocode",
        "main_class",
        "centre AS cluster_id",
        "explode(shares) AS (class_name, own)",
    )
    assignments = materialize(assignments, "cluster-shares")
    size = F.get(
        F.lit(clusters.sizes.tolist()).cast("array<bigint>"), F.expr("int(cluster_id)")
    )
    centres = (
        assignments.groupBy("cluster_id", size.alias("municipalities"), "class_name")
        .agg(
            F.sum(F.col("own").cast(_EXACT_DECIMAL_TYPE)).cast("double").alias("share")
        )
        .withColumn("share", F.col("share") / F.col("municipalities"))
    )
    centres = materialize(centres, "landscape-centres")

    # A class missing from a profile contributes its squared mean share. The centre's squared norm
    # already covers that, so profiles can stay sparse.
    squared_norm = F.sum(F.pow("share", 2).cast(_EXACT_DECIMAL_TYPE))
    members = (
        lookup_join(assignments, centres, ["cluster_id", "class_name"])
        .groupBy("geocode", "main_class", "cluster_id")
        .agg(
            (
                F.sum(F.expr("pow(own - share, 2)").cast(_EXACT_DECIMAL_TYPE))
                - squared_norm
            ).alias("gap")
        )
        .join(
            F.broadcast(centres.groupBy("cluster_id").agg(squared_norm.alias("norm"))),
            "cluster_id",
        )
        .selectExpr(
            "geocode",
            "main_class",
            "cluster_id",
            "sqrt(greatest(gap + norm, 0)) AS distance",
        )
    )
    return LandscapeClusters(members, centres)


def find_land_mix_peers(model: LandModel) -> DataFrame:
    """Find each municipality's approximate nearest neighbours by profile, across all states."""
    profiles = build_land_profiles(model)
    neighbours = find_nearest_neighbours(
        profiles, "geocode", "sketch", model.study.peer_count
    )
    peers = profiles.selectExpr("geocode AS peer_geocode", "shares AS peer_shares")
    squared_diffs = F.map_zip_with(
        "shares",
        "peer_shares",
        lambda _, x, y: F.pow(zero_if_null(x) - zero_if_null(y), 2),
    )
    rank_window = Window.partitionBy("geocode").orderBy("distance", "peer_geocode")
    return (
        lookup_join(
            neighbours.selectExpr("geocode", "neighbour AS peer_geocode"),
            peers,
            ["peer_geocode"],
        )
        .join(profiles, "geocode")
        .withColumn(
            "distance", F.sqrt(_array_sum(F.sort_array(F.map_values(squared_diffs))))
        )
        .withColumn("peer_rank", F.row_number().over(rank_window))
        .select("geocode", "peer_rank", "peer_geocode", "distance")
    )
