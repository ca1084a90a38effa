"""Test connected components against a brute-force reference, using worst-case bucketing."""

import random

import pytest
from pyspark.sql import functions as F

from landledger.llm import linking
from landledger.llm.linking import Similarity, find_near_duplicate_components
from landledger.llm.union_find import union
from landledger.sources.tables import create_literal_df
from tests.llm.corpora import brute_force_components, make_documents_df


def test_union_merges_long_chains_incrementally(spark):
    nodes = random.Random(1).sample(range(300), 300)
    chain = list(zip(nodes, nodes[1:]))
    even_edges_df, odd_edges_df = (
        create_literal_df(spark, edges, "one long, other long")
        for edges in (chain[::2], chain[1::2])
    )
    assert union(even_edges_df.filter("one < 0")) is None
    forest_df = union(odd_edges_df, union(even_edges_df)).select("child", "parent")
    assert dict(forest_df.collect()) == dict.fromkeys(range(1, 300), 0)


@pytest.mark.parametrize("crowded_bucket", [16, 1000])
def test_components_match_brute_force_with_single_bucket(
    spark, monkeypatch, crowded_bucket
):
    monkeypatch.setattr(linking, "CROWDED_BUCKET", crowded_bucket)
    rng = random.Random(2)
    feature_sets = [
        frozenset(rng.sample(range(15), rng.randint(1, 9))) for _ in range(250)
    ]
    texts = [" ".join(map(str, sorted(features))) for features in feature_sets]
    docs_df = make_documents_df(spark, texts).select("doc_id", "text")
    similarity = Similarity(
        lambda df: df.withColumn("buckets", F.array(F.lit(-1).cast("long"))),
        lambda text: F.split(text, " ").cast("array<bigint>"),
        0.8,
    )
    components_df = find_near_duplicate_components(docs_df, similarity)
    members_df = components_df.groupBy("component").agg(F.collect_set("doc_id"))
    roots = brute_force_components(
        feature_sets, lambda left, right: 5 * len(left & right) >= 4 * len(left | right)
    )
    expected = {
        frozenset(
            i for i, features in enumerate(feature_sets) if roots[features] == root
        )
        for root in feature_sets
    }
    assert {frozenset(ids) for _, ids in members_df.collect() if len(ids) > 1} == {
        ids for ids in expected if len(ids) > 1
    }


@pytest.fixture
def compared(monkeypatch):
    """Record the node pair of every text comparison, including repeated comparisons."""
    pairs, original_links = [], linking._links

    def links_spy(candidates_df, *args):
        pairs.extend(
            frozenset(row) for row in candidates_df.select("one", "other").collect()
        )
        return original_links(candidates_df, *args)

    monkeypatch.setattr(linking, "_links", links_spy)
    return pairs


def linked_ids(spark, texts):
    """Return the doc IDs of each non-singleton component, given ``<buckets>|<features>`` texts."""

    def parse_int_array(text, field_index):
        return F.split(F.split(text, r"\|")[field_index], " ").cast("array<bigint>")

    def with_buckets(df):
        return df.withColumn("buckets", parse_int_array("text", 0))

    def with_sized_buckets(df):
        return with_buckets(df).withColumn("size", F.size(parse_int_array("text", 1)))

    similarity = Similarity(
        with_buckets,
        lambda text: parse_int_array(text, 1),
        0.8,
        with_sized_buckets=with_sized_buckets,
    )
    components_df = find_near_duplicate_components(
        make_documents_df(spark, texts).select("doc_id", "text"), similarity
    )
    members = components_df.groupBy("component").agg(F.collect_set("doc_id")).collect()
    return sorted(sorted(ids) for _, ids in members if len(ids) > 1)


def test_pairs_sharing_multiple_buckets_are_compared_once(spark, compared):
    # Each pair of texts has its own bucket, and all three texts share another.
    texts = ["-1 -2 -4|1 2 3", "-1 -3 -4|4 5 6", "-2 -3 -4|7 8 9"]
    assert linked_ids(spark, texts) == []
    assert len(compared) == len(set(compared)) == 3


def test_texts_in_oversized_buckets_are_paired_by_features_only(
    spark, monkeypatch, compared
):
    monkeypatch.setattr(linking, "CROWDED_BUCKET", 3)
    oversized_bucket_texts = [
        "-1 -2|1 2 3 4 5",
        "-1 -2|6 7 8 9 10",
        "-1 -3|1 2 3 4",
        "-1 -3 -4|11 12 13 14 15",
    ]
    assert linked_ids(spark, [*oversized_bucket_texts, "-4|11 12 13 14"]) == [
        [0, 2],
        [3, 4],
    ]
    assert len(compared) == 2
