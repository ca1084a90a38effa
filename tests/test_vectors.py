"""Tests for neighbour search, clustering and matrix operators against brute-force NumPy results."""

import numpy as np
import pytest

from landledger.operators.kmeans import fit_clusters
from landledger.operators.matrices import compute_steady_state_shares
from landledger.operators.neighbours import find_nearest_neighbours
from landledger.sources.tables import create_literal_df
from tests.brute_force import pairwise_distances


def create_vectors_df(spark, vectors):
    return create_literal_df(
        spark, list(enumerate(vectors.tolist())), "id bigint, v array<double>"
    )


@pytest.mark.parametrize("shard_size", [10, 1000])
def test_knn_at_full_reach_is_exact_with_duplicates_and_near_duplicates(
    spark, monkeypatch, shard_size
):
    monkeypatch.setattr("landledger.operators.neighbours.MEMBERS_PER_SHARD", shard_size)
    rng = np.random.default_rng(3)
    base_vectors = rng.dirichlet([0.4] * 8, 400)
    duplicates = np.tile(base_vectors[0], (300, 1))
    near_duplicates = base_vectors[1] + rng.normal(scale=1e-10, size=(200, 8))
    vectors = rng.permutation(np.vstack([base_vectors, duplicates, near_duplicates]))
    neighbours = find_nearest_neighbours(
        create_vectors_df(spark, vectors), "id", "v", 5, reach=1
    )
    neighbours = np.array(neighbours.orderBy("id", "rank").collect()).reshape(
        len(vectors), 5, 4
    )

    distances = pairwise_distances(vectors)
    expected_ids = distances.argsort(axis=1, kind="stable")[:, :5]
    assert (neighbours[:, :, 2] == expected_ids).all()
    assert neighbours[:, :, 3] == pytest.approx(
        np.sort(distances)[:, :5], rel=1e-12, abs=0
    )


def test_knn_at_default_reach_has_high_recall_across_many_cells(spark):
    vectors = np.random.default_rng(4).dirichlet([0.5] * 20, 2500)
    neighbours = find_nearest_neighbours(
        create_vectors_df(spark, vectors), "id", "v", 5
    ).collect()
    kth_distances = np.sort(pairwise_distances(vectors))[:, 4]
    assert len(neighbours) == 5 * len(vectors)
    assert (
        np.mean([row.distance <= kth_distances[row.id] + 1e-12 for row in neighbours])
        >= 0.97
    )


def test_knn_returns_k_neighbours_for_rows_in_sparse_cells(spark):
    vectors_df = create_vectors_df(
        spark, np.random.default_rng(6).normal(size=(900, 30))
    )
    neighbours_df = find_nearest_neighbours(vectors_df, "id", "v", 5, reach=0.01)
    assert neighbours_df.count() == 5 * 900


@pytest.mark.parametrize("size", [1, 2, 4])
def test_knn_returns_all_pairs_with_fewer_than_k_rows(spark, size):
    neighbours_df = find_nearest_neighbours(
        create_vectors_df(spark, np.eye(size)), "id", "v", 5
    )
    expected_pairs = [(i, j) for i in range(size) for j in range(size) if i != j]
    assert (
        neighbours_df.orderBy("id", "rank").select("id", "neighbour").collect()
        == expected_pairs
    )


def test_kmeans_finds_small_isolated_clusters_regardless_of_partitioning(spark):
    sizes = [2, 3, 40, 400, 1500, 3000]
    rng = np.random.default_rng(5)
    vectors = np.repeat(np.eye(6), sizes, axis=0) + rng.normal(
        scale=0.003, size=(sum(sizes), 6)
    )
    vectors_df = create_vectors_df(spark, vectors)
    single_partition_fit, multi_partition_fit = (
        fit_clusters(vectors_df.repartition(num_partitions), "v", 6)
        for num_partitions in (1, 7)
    )
    assert sorted(single_partition_fit.sizes) == sizes
    assert np.array_equal(single_partition_fit.centres, multi_partition_fit.centres)


def test_kmeans_caps_cluster_count_at_distinct_vector_count(spark):
    clusters = fit_clusters(
        create_vectors_df(spark, np.repeat(np.eye(2) / 3, 100, axis=0)), "v", 6
    )
    assert clusters.sizes.tolist() == [100, 100]


def test_steady_state_shares_for_periodic_absorbing_and_slowly_converging_chains(spark):
    edges = [
        ("cycle", "a", "b", 9.0),
        ("cycle", "b", "a", 1.0),
        ("dead ends", "a", "a", 4.0),
        ("dead ends", "a", "b", 1.0),
        ("dead ends", "a", "c", 3.0),
        ("slow leak", "a", "a", 1e14),
        ("slow leak", "a", "b", 1e-6),
    ]
    edges_df = create_literal_df(
        spark, edges, "chain string, source string, target string, weight double"
    )
    shares_df = compute_steady_state_shares(
        edges_df, "chain", "source", "target", "weight"
    ).orderBy("chain", "label")
    _, _, current, steady_state = zip(*shares_df.collect())
    assert current == pytest.approx([0.1, 0.9, 0.5, 0.125, 0.375, 1, 0], abs=1e-9)
    assert steady_state == pytest.approx([0.5, 0.5, 0, 0.25, 0.75, 0, 1], abs=1e-9)
