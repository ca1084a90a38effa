"""Brute-force reference implementations for validating the estimates and models."""

import numpy as np
import pandas as pd

from landledger.definitions import build_sql_definition
from tests.compare import connect_duckdb


def table(name: str, data_dir: str) -> pd.DataFrame:
    """Run a SQL definition in DuckDB and return the result as a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_sql_definition(name)).df()


def compute_class_shares(data_dir: str) -> pd.DataFrame:
    """Return each geocode's area share by land class in the final year."""
    stocks = table("stocks", data_dir).query("year == 2025 and area_ha > 0")
    areas = stocks.pivot(
        index="geocode", columns="class_name_en", values="area_ha"
    ).fillna(0)
    return areas.div(areas.sum(axis=1), axis=0)


def pairwise_distances(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with the diagonal set to infinity."""
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    np.fill_diagonal(distances, np.inf)
    return distances


def best_kmeans_cost(vectors: np.ndarray, n_clusters: int, n_init: int = 100) -> float:
    """Return the lowest k-means cost across ``n_init`` random initialisations."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(n_init):
        centroids = rng.choice(vectors, n_clusters, replace=False)
        for _ in range(15):
            squared_distances = np.square(vectors[:, None] - centroids).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a positive example outscores a negative one. Ties count half."""
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(differences).mean() + 1) / 2
