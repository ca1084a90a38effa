"""All-rows k-nearest-neighbour (kNN) search that avoids a full pairwise comparison.

At any scale, n distinct vectors are partitioned into sqrt(n) Voronoi cells around pivots sampled
from the data, so dense regions get more cells. Each vector computes a search radius in its own
cell, then probes every other cell whose boundary is in range. See Lu et al., "Efficient Processing
of k Nearest Neighbor Joins using MapReduce" (VLDB 2012).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.joins import lookup_join
from landledger.operators.vectors import (
    as_matrix,
    sample_vectors,
    deterministic_uniform,
    nearest,
    iter_row_blocks,
    with_nearest_centre,
)
from landledger.session import pickle_module_by_value
from landledger.sources.storage import materialize

pickle_module_by_value(__name__)

DEFAULT_REACH = 0.5
# Cells with more members than this are sharded across several tasks.
MEMBERS_PER_SHARD = 4_096

_EXTRA_PIVOTS = 100
_RADIUS_SLACK = 1 + 1e-9


def find_nearest_neighbours(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    reach: float = DEFAULT_REACH,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per row, or all other rows if there are fewer.

    Args:
        df: The input DataFrame, which is scanned twice.
        key_col: A unique integer column.
        vector_col: A fixed-length ``array<double>`` column.
        k: The number of neighbours to find.
        reach: The fraction of the search radius within which other cells are probed. At 1 the
            result is exact. Below 1, the distance to a missed neighbour is at least this fraction
            of the distance to the last one returned.

    Returns:
        ``key_col``, the 1-based ``rank``, the ``neighbour``'s key and the exact ``distance``.
    """
    vectors_df = df.select(
        F.col(key_col).alias("member"),
        F.col(vector_col).alias("vector"),
        F.md5(F.col(vector_col).cast("string")).alias("vector_id"),
    )
    # Each vector needs itself plus `k` others, so any further duplicates can never be neighbours.
    num_candidates = k + 1
    duplicate_rank = F.row_number().over(
        Window.partitionBy("vector_id").orderBy("member")
    )
    members_df = materialize(
        vectors_df.withColumn("copy", duplicate_rank).filter(
            f"copy <= {num_candidates}"
        ),
        "vectors",
    )
    candidates_df = _find_candidates(members_df, num_candidates, reach)
    neighbours = F.filter(
        "found", lambda candidate: candidate.neighbour != F.col("member")
    )
    return (
        lookup_join(vectors_df.drop("vector"), candidates_df, ["vector_id"])
        .select(
            "member", F.posexplode(F.slice(neighbours, 1, k)).alias("place", "found")
        )
        .selectExpr(
            f"member AS {key_col}",
            "place + 1 AS rank",
            "found.neighbour",
            "found.distance",
        )
    )


def _find_candidates(
    members_df: DataFrame, num_candidates: int, reach: float
) -> DataFrame:
    """Return each distinct vector's candidate neighbours in ``found``, sorted by distance."""
    distinct_df = members_df.filter(F.col("copy") == 1).select("vector")
    num_vectors = distinct_df.count()
    num_cells = math.isqrt(num_vectors)
    sampled_df = distinct_df.filter(
        deterministic_uniform(["vector"]) * num_vectors < 2 * num_cells + _EXTRA_PIVOTS
    )
    pivots = sample_vectors(sampled_df, "vector", num_cells)
    assigned_df = materialize(
        with_nearest_centre(members_df, "vector", pivots).drop("distance"), "cells"
    )
    num_shards = F.ceil(F.count("*") / MEMBERS_PER_SHARD).alias("shards")
    shard_counts_df = F.broadcast(assigned_df.groupBy("centre").agg(num_shards))

    def with_shard(df: DataFrame, shard_col: str) -> DataFrame:
        return df.join(shard_counts_df, "centre").withColumn(
            shard_col, F.pmod(F.hash("vector_id"), "shards")
        )

    # In a large cell, replicate rows so that every probe shard is paired with every member shard.
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    sharded_members_df = with_shard(assigned_df, "shard").withColumn(
        "visitor_shard", all_shards
    )
    probes_df = _plan_cell_probes(
        with_shard(assigned_df, "shard"), pivots, num_candidates, reach
    )
    probes_df = with_shard(probes_df, "visitor_shard").withColumn("shard", all_shards)
    sorted_candidates = F.sort_array(F.collect_list(F.struct("distance", "neighbour")))
    candidates_df = _search_cells(probes_df, sharded_members_df, num_candidates)
    return candidates_df.groupBy("vector_id").agg(
        F.slice(sorted_candidates, 1, num_candidates).alias("found")
    )


def _plan_cell_probes(
    assigned_df: DataFrame, pivots: np.ndarray, num_candidates: int, reach: float
) -> DataFrame:
    """Emit each distinct vector and its radius for its own cell and for every cell in range."""
    broadcast_pivots = assigned_df.sparkSession.sparkContext.broadcast(pivots)

    def plan_probes(cell: pa.Table) -> pa.Table:
        queries = cell.filter(cell["copy"].to_numpy() == 1)
        vectors = as_matrix(queries["vector"])
        cell_pivot = broadcast_pivots.value[cell["centre"][0].as_py()]
        radii, probe_radii = _compute_search_radii(
            vectors,
            as_matrix(cell["vector"]),
            broadcast_pivots.value,
            num_candidates,
            reach,
        )
        query_idx, centre_idx = _find_cells_in_range(
            vectors - cell_pivot, broadcast_pivots.value - cell_pivot, probe_radii
        )
        probes = queries.select(["vector_id", "vector"]).take(query_idx)
        return probes.append_column("centre", [centre_idx]).append_column(
            "radius", [radii[query_idx]]
        )

    schema = "vector_id string, vector array<double>, centre bigint, radius double"
    return assigned_df.groupBy("centre", "shard").applyInArrow(plan_probes, schema)


def _compute_search_radii(
    vectors: np.ndarray,
    cell_vectors: np.ndarray,
    pivots: np.ndarray,
    num_candidates: int,
    reach: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return search radii guaranteed to contain enough candidates, and radii for probing cells.

    If the cell has too few members, the pivots bound the radius and the full radius must be probed.
    """
    for points, fraction in ((cell_vectors, reach), (pivots, 1)):
        if len(points) >= num_candidates:
            radii = nearest(vectors, points, num_candidates)[1][:, -1] * _RADIUS_SLACK
            return radii, fraction * radii
    infinite_radii = np.full(len(vectors), np.inf)
    return infinite_radii, infinite_radii


def _find_cells_in_range(
    vectors: np.ndarray, pivots: np.ndarray, probe_radii: np.ndarray
) -> np.ndarray:
    """Return the vector and cell indices where the cell boundary is within the probe radius.

    All coordinates are relative to the vectors' own pivot.
    """
    pivot_norms = np.linalg.norm(pivots, axis=1)
    directions = pivots / np.where(pivot_norms > 0, pivot_norms, 1)[:, None]
    pairs = []
    for block in iter_row_blocks(len(vectors), len(pivots)):
        boundary_distances = pivot_norms / 2 - vectors[block] @ directions.T
        pairs.append(
            np.argwhere(boundary_distances <= probe_radii[block, None])
            + [block.start, 0]
        )
    return np.concatenate(pairs).T


def _search_cells(
    probes_df: DataFrame, members_df: DataFrame, num_candidates: int
) -> DataFrame:
    """For each probe, find the nearest members of the probed cell within the search radius."""

    def search_tile(probes: pa.Table, members: pa.Table) -> pa.Table:
        indices = np.empty((0, 1), dtype=np.int64)
        distances = np.empty((0, 1))
        members = members.sort_by("member")
        if probes.num_rows:
            indices, distances = nearest(
                as_matrix(probes["vector"]),
                as_matrix(members["vector"]),
                num_candidates,
            )
        probe_idx, rank_idx = np.nonzero(
            distances <= probes["radius"].to_numpy()[:, None]
        )
        return pa.table(
            {
                "vector_id": probes["vector_id"].take(probe_idx),
                "neighbour": members["member"]
                .take(indices[probe_idx, rank_idx])
                .cast(pa.int64()),
                "distance": distances[probe_idx, rank_idx],
            }
        )

    tile_cols = ["centre", "shard", "visitor_shard"]
    cogrouped = probes_df.groupBy(tile_cols).cogroup(
        members_df.select(*tile_cols, "member", "vector").groupBy(tile_cols)
    )
    return cogrouped.applyInArrow(
        search_tile, "vector_id string, neighbour bigint, distance double"
    )
