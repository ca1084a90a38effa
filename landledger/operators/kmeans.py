"""Deterministic k-means with multiple initializations at about the cost of a single run.

A single initialization, as in MLlib, sometimes converges to a poor local optimum. Here Spark first
aggregates all rows into a few weighted micro-clusters, the restarts run on those, and the best
result is refined on the full dataset. See Bahmani et al., "Scalable K-Means++" (VLDB 2012).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.vectors import sample_vectors, with_nearest_centre

SEEDS_PER_CLUSTER = 10
NUM_STARTS = 64
MIN_GAIN = 0.005

# Centres are rounded before assignment so that summation order cannot change a row's cluster.
_CENTRE_DECIMALS = 10


@dataclass(frozen=True)
class Clusters:
    """The result of assigning rows to their nearest centre.

    Attributes:
        centres: The centres used for the assignment, one row per non-empty cluster.
        means: The unweighted mean of each cluster's rows.
        sizes: The number of rows in each cluster.
        cost: The sum of squared distances from the rows to their centres.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    @property
    def is_settled(self) -> bool:
        """Whether the fit has converged: moving centres to their means barely lowers the cost."""
        gain = self.sizes @ np.square(self.means - self.centres).sum(axis=1)
        return gain <= MIN_GAIN * self.cost or np.allclose(self.means, self.centres)


def fit_clusters(df: DataFrame, vector_col: str, k: int) -> Clusters:
    """Fit at most ``k`` clusters. ``df`` is scanned repeatedly, so it should be cheap to read."""
    seeds = _sample_seeds(df, vector_col, k * SEEDS_PER_CLUSTER)
    if not seeds.size:
        return Clusters(np.empty((0, 0)), np.empty((0, 0)), np.empty(0), 0.0)
    micro_clusters = _assign_clusters(df, vector_col, seeds)
    clusters = _assign_clusters(
        df, vector_col, _select_initial_centres(micro_clusters, k)
    )
    # Each iteration lowers the cost by at least a fixed fraction, so the loop terminates.
    while not clusters.is_settled:
        clusters = _assign_clusters(df, vector_col, clusters.means)
    return clusters


def _sample_seeds(df: DataFrame, vector_col: str, count: int) -> np.ndarray:
    """Sample seeds uniformly, then as many again weighted by squared distance to the nearest."""
    seeds = sample_vectors(df, vector_col, count)
    candidates = with_nearest_centre(df, vector_col, seeds).filter(
        F.col("distance") > 0
    )
    return np.array(
        [*seeds, *sample_vectors(candidates, vector_col, count, F.pow("distance", 2))]
    )


def _assign_clusters(df: DataFrame, vector_col: str, centres: np.ndarray) -> Clusters:
    """Assign rows to their nearest centre in one pass and collect one summary row per cluster."""
    centres = np.unique(centres.round(_CENTRE_DECIMALS), axis=0)
    mean_sql = ", ".join(f"avg({vector_col}[{dim}])" for dim in range(centres.shape[1]))
    summaries = (
        with_nearest_centre(df.select(vector_col), vector_col, centres)
        .groupBy("centre")
        .agg(F.expr(f"array({mean_sql})"), F.count("*"), F.sum(F.pow("distance", 2)))
    )
    centre_indices, means, sizes, costs = zip(*sorted(summaries.collect()))
    return Clusters(
        centres[list(centre_indices)], np.array(means), np.array(sizes), sum(costs)
    )


def _select_initial_centres(micro_clusters: Clusters, k: int) -> np.ndarray:
    """Run k-means++ `NUM_STARTS` times on the micro-clusters and return the lowest-cost centres."""
    points = micro_clusters.means.round(_CENTRE_DECIMALS)
    weights = micro_clusters.sizes
    if len(np.unique(points, axis=0)) <= k:
        return points
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(points[:, None] - centres).sum(axis=2)

    def compute_cost(centres: np.ndarray) -> float:
        return weights @ squared_distances(centres).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            costs = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [centres, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        while True:
            labels = squared_distances(centres).argmin(axis=1)
            membership = weights * (labels == np.unique(labels)[:, None])
            centres, previous = (
                membership @ points / membership.sum(axis=1, keepdims=True),
                centres,
            )
            if compute_cost(centres) >= compute_cost(previous):
                return centres

    return min((run_kmeans() for _ in range(NUM_STARTS)), key=compute_cost)
