"""Comparison groups: each municipality and those in the same state closest in population."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.ordered import with_nearest


def build_comparison_groups(municipalities_df: DataFrame, peer_count: int) -> DataFrame:
    """Build the comparison group for every municipality.

    Returns:
        ``anchor_geocode``, ``peer_rank``, the member's ``geocode`` and its ``population_gap``.
        Rank 0 is the anchor itself. Peers are ranked by gap, with ties broken by lowest geocode.
    """
    population_df = municipalities_df.select("geocode", "state", "population")
    anchor_member = F.struct(F.lit(0).cast("bigint").alias("gap"), F.col("geocode"))
    members = F.posexplode(F.array_prepend("nearest", anchor_member)).alias(
        "peer_rank", "member"
    )
    return (
        with_nearest(population_df, "geocode", "state", "population", peer_count)
        .select(F.col("geocode").alias("anchor_geocode"), members)
        .selectExpr(
            "anchor_geocode",
            "peer_rank",
            "member.geocode",
            "member.gap AS population_gap",
        )
    )


def population_peers(municipalities_df: DataFrame, peer_count: int) -> DataFrame:
    """Return every municipality's peers, excluding the municipality itself."""
    groups_df = build_comparison_groups(municipalities_df, peer_count)
    return groups_df.filter(F.col("peer_rank") > 0).withColumnRenamed(
        "geocode", "peer_geocode"
    )


def find_anchor_group(
    municipalities_df: DataFrame, anchor_geocode: int, peer_count: int
) -> DataFrame:
    """Return the geocodes in an anchor's group via a top-k scan, or no rows if it is not found."""
    is_anchor = F.col("geocode") == anchor_geocode
    anchor_subquery = (
        municipalities_df.filter(is_anchor)
        .select(F.struct("state", "population"))
        .scalar()
    )
    return (
        municipalities_df.withColumn("anchor", anchor_subquery)
        .filter(F.col("state") == F.col("anchor.state"))
        .withColumn("gap", F.abs(F.col("population") - F.col("anchor.population")))
        .orderBy(~is_anchor, "gap", "geocode")
        .limit(peer_count + 1)
        .select("geocode")
    )
