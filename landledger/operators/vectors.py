"""Euclidean helpers for tasks that receive an ``array<double>`` column as a NumPy matrix."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_MAX_DISTANCES_PER_BLOCK = 250_000
_ROUNDING_MARGIN = 1e-13


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def iter_row_blocks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that split a distance matrix into blocks of bounded size."""
    block_size = max(1, _MAX_DISTANCES_PER_BLOCK // num_cols)
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest points, or all if there are fewer, breaking ties by index.

    A matrix product selects the candidates. It is too imprecise to distinguish near-duplicates, so
    exact distances are then computed for all points up to the cutoff plus a rounding tolerance.

    Returns:
        The point indices and their distances, with one row per query, sorted nearest first.
    """
    k = min(k, len(points))
    centroid = points.mean(axis=0)
    centred_points = points - centroid
    squared_norms = np.square(centred_points).sum(axis=1)
    indices = np.empty((len(queries), k), dtype=np.int64)
    distances = np.empty((len(queries), k))
    for block in iter_row_blocks(len(queries), len(points)):
        centred_queries = queries[block] - centroid
        scores = squared_norms - 2 * centred_queries @ centred_points.T
        tolerance = _ROUNDING_MARGIN * (
            squared_norms.max() + np.square(centred_queries).sum(axis=1)
        )
        cutoff = np.partition(scores, k - 1, axis=1)[:, k - 1] + tolerance
        query_idx, point_idx = np.nonzero(scores <= cutoff[:, None])
        exact_distances = np.linalg.norm(
            queries[block][query_idx] - points[point_idx], axis=1
        )
        offsets = np.searchsorted(query_idx, np.arange(len(centred_queries)))
        top_k = np.lexsort((exact_distances, query_idx))[
            offsets[:, None] + np.arange(k)
        ]
        indices[block], distances[block] = point_idx[top_k], exact_distances[top_k]
    return indices, distances


def with_nearest_centre(
    df: DataFrame, vector_col: str, centres: np.ndarray
) -> DataFrame:
    """Add the index of each row's nearest ``centre`` and the ``distance`` to it."""
    broadcast_centres = df.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("centre bigint, distance double")
    def assign_centre(vectors: pa.Array) -> pa.Array:
        indices, distances = nearest(as_matrix(vectors), broadcast_centres.value, 1)
        return pa.StructArray.from_arrays(
            [indices[:, 0], distances[:, 0]], ["centre", "distance"]
        )

    return df.withColumn("_nearest", assign_centre(vector_col)).select(
        *df.columns, "_nearest.*"
    )


def deterministic_uniform(columns: Sequence[str]) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def sample_vectors(
    df: DataFrame, vector_col: str, sample_size: int, weight: Column | int = 1
) -> np.ndarray:
    """Sample up to ``sample_size`` distinct vectors, in proportion to a positive ``weight``.

    The sample is deterministic regardless of partitioning or retries. Each task returns up to
    ``sample_size`` vectors, so downsample the input first when taking a large sample.
    """
    sampling_key = -F.log(deterministic_uniform(df.columns)) / weight
    sampled_rows = (
        df.orderBy(sampling_key).limit(sample_size).select(vector_col).collect()
    )
    return np.unique(np.array([row[0] for row in sampled_rows]), axis=0)
