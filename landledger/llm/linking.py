"""Build connected components of near duplicates from hash buckets, using only DataFrame operations.

Two texts that share a bucket and meet the threshold always end up in the same component, without
generating all pairs in the bucket:

1. Exact duplicates are collapsed into a single node.
2. Each bucket's members are verified against one pivot member, and the resulting edges are merged
   with union-find.
3. Only members still outside their bucket's largest component are compared further, and only with
   members of other components. Pairs already checked in step 2 are skipped.

A skewed ("crowded") bucket, caused by a template or many near duplicates, would still make step 3
quadratic. Its members are therefore re-bucketed by their rarest features, using the prefix and
positional filtering of Xiao et al. (2008). That filter is exact: it keeps every pair that can reach
the threshold. Since it covers all pairs of these texts, they are not compared in any other bucket
they share.

Exploding features, or joining texts to pairs, can produce many times the size of the input texts.
These steps are split into enough slices to keep each slice's shuffle files within a fraction of
the input size.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.corpus import (
    TEXT_KEY,
    CheckpointScope,
    evaluation_barrier,
    fingerprint,
    store,
)
from landledger.llm.union_find import find_roots, union
from landledger.operators.joins import estimated_bytes, split_by_bloom_filter
from landledger.session import session_settings

CROWDED_BUCKET = 16

# Shuffle budget per slice: a fraction of the total size of the distinct texts, with a lower bound.
SLICE_FRACTION = 0.5
MIN_SLICE_BYTES = 256 * 1024 * 1024

# Estimated shuffle bytes per byte of stored signatures, and per byte of text in skewed buckets.
_BUCKET_GROWTH = 2.5
_FEATURE_GROWTH = 40
# Tolerance so that floating-point rounding does not reject a value exactly at the threshold.
_EPSILON = 1e-9
# AQE uses a shuffled hash join if all partitions of one side fit this limit, otherwise sort-merge.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB"}


@dataclass(frozen=True)
class Similarity:
    """Candidate generation and verification settings for finding similar texts.

    Attributes:
        with_buckets: Adds ``buckets``, an array of distinct bigints, to a DataFrame with ``text``.
        features: Maps a text to a non-empty array of distinct bigints.
        threshold: Minimum Jaccard similarity between the feature sets of two linked texts.
        jaccard: Optional faster implementation that computes the similarity from two texts.
        with_sized_buckets: Optional variant of ``with_buckets`` that also adds ``size``, the feature
            count, if available at no extra cost. Used to prune pairs by size before comparing them.
        occurrences: Optional faster variant of ``features`` that may return duplicates. Used to
            compare texts whose sizes are already known.
    """

    with_buckets: Callable[[DataFrame], DataFrame]
    features: Callable[[Column], Column]
    threshold: float
    jaccard: Callable[[Column, Column], Column] | None = None
    with_sized_buckets: Callable[[DataFrame], DataFrame] | None = None
    occurrences: Callable[[Column], Column] | None = None

    def with_jaccard(self, pairs: DataFrame) -> DataFrame:
        """Add the ``jaccard`` similarity of the text columns ``ones`` and ``others``.

        The optional ``sizes`` column holds the sum of the two texts' feature counts.
        """
        sides = {side: F.col(side) for side in ("ones", "others")}
        if self.jaccard:
            return pairs.withColumn("jaccard", self.jaccard(*sides.values()))
        if "sizes" in pairs.columns:
            extract_features, sizes = self.occurrences or self.features, F.col("sizes")
        else:
            extract_features, sizes = self.features, F.size("ones") + F.size("others")
        return (
            pairs.withColumns(
                {side: extract_features(text) for side, text in sides.items()}
            )
            .withColumn("either", F.size(F.array_union("ones", "others")))
            .withColumn("jaccard", (sizes - F.col("either")) / F.col("either"))
        )


class _SlicedCheckpointScope(CheckpointScope):
    """A checkpoint scope that limits each step's shuffle files to roughly ``room`` bytes."""

    room = math.inf

    def slices(
        self, rows: DataFrame, key: str, shuffle_bytes: float
    ) -> list[DataFrame]:
        """Split ``rows`` by hash of ``key`` so each slice's share of ``shuffle_bytes`` fits the budget."""
        n_slices = math.ceil(shuffle_bytes / self.room)
        if n_slices <= 1:
            return [rows]
        return [
            rows.filter(F.pmod(F.xxhash64(key), n_slices) == i) for i in range(n_slices)
        ]


def _total_text_bytes(nodes: DataFrame) -> int:
    return nodes.agg(F.sum("bytes")).first()[0] or 0


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    # Counting the node column instead of rows lets the aggregation and the join reuse one shuffle.
    members = members.repartition("bucket")
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.count("node").alias("count"))
        .filter("count > 1")
    )
    is_skewed = (F.col("count") > CROWDED_BUCKET).alias("crowded")
    return members.join(shared_buckets.hint("shuffle_hash"), "bucket").select(
        "bucket", "node", is_skewed
    )


def _explode_features(texts: DataFrame, similarity: Similarity) -> DataFrame:
    features = texts.select(
        "node", evaluation_barrier(similarity.features(F.col("text")).alias("features"))
    )
    return features.select(
        "node", F.size("features").alias("size"), F.explode("features").alias("bucket")
    )


def _prefix_filter_buckets(
    slices: list[DataFrame], similarity: Similarity, scope: CheckpointScope
) -> DataFrame:
    """Bucket the texts of all slices by their rarest features; similar texts share at least one.

    If a bucket is the rarest feature two texts share, they share at most ``rest`` of ``size``
    features.
    """
    feature_slices = [_explode_features(texts, similarity) for texts in slices]
    counts = scope.store_slices(
        (part.groupBy("bucket").count() for part in feature_slices), "features"
    )
    shared_features = (
        counts.groupBy("bucket").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    shared_features = scope.store(shared_features, "shared-features")
    scope.release(counts)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    ranked = (
        part.join(shared_features.hint("shuffle_hash"), "bucket")
        .select(
            "bucket",
            "node",
            "size",
            F.row_number().over(frequency_window).alias("rest"),
        )
        .filter(F.col("rest") >= (similarity.threshold - _EPSILON) * F.col("size"))
        for part in feature_slices
    )
    prefix_features = scope.store_slices(ranked, "rare-features")
    scope.release(shared_features)
    return prefix_features


def _can_reach_threshold(
    overlap: str, left_size: str, right_size: str, threshold: float
) -> Column:
    """Check whether sets of the given sizes meet the threshold with ``overlap`` features in common."""
    return F.expr(
        f"{overlap} >= {threshold - _EPSILON}D * ({left_size} + {right_size} - {overlap})"
    )


def _pair_with_pivots(
    members: DataFrame, threshold: float, scope: CheckpointScope
) -> DataFrame:
    """Pair each member (``one``) with its bucket's pivot (``other``).

    The pivot is the member with the fewest rarer features, making it the most representative. The
    smaller text of a similar pair could also meet the threshold against a text of its own size, so
    members that cannot match the smallest such text are pruned. Buckets whose members are all
    ``covered`` by the prefix filter add no edges and are skipped.
    """
    member = F.struct(F.expr("size - rest AS rarer"), "node", "size", "rest", "covered")
    min_size = F.min(
        F.when(_can_reach_threshold("rest", "size", "size", threshold), F.col("size"))
    )
    has_pairs = (F.count("*") > 1) & ~F.bool_and("covered")
    pivots = members.groupBy("bucket").agg(
        F.min(member).alias("other"), F.when(has_pairs, min_size).alias("smallest")
    )
    return (
        members.join(scope.store(pivots.dropna(), "pivots"), "bucket")
        .filter(
            _can_reach_threshold("rest", "size", "smallest", threshold)
            & F.expr("node != other.node")
        )
        .select("bucket", member.alias("one"), "other")
    )


def _links(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    for side in ("one", "other"):
        pairs = pairs.join(
            texts.selectExpr(f"node AS {side}", f"text AS {side}s"), side
        )
    scored_pairs = similarity.with_jaccard(pairs).select(
        "one", "other", evaluation_barrier(F.col("jaccard"))
    )
    return scored_pairs.filter(F.col("jaccard") >= similarity.threshold).drop("jaccard")


def _filter_candidate_pairs(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter pairs of bucket members (``one``, ``other``) to the node pairs that need verification.

    Pairs are deduplicated regardless of order, keyed by ``low`` and ``high``.
    """
    max_overlap = "least(one.rest, other.rest)"
    size_exprs = (
        ["one.size + other.size AS sizes"] if similarity.with_sized_buckets else []
    )
    key_exprs = [
        "least(one.node, other.node) AS low",
        "greatest(one.node, other.node) AS high",
    ]
    return (
        pairs.filter(
            _can_reach_threshold(
                max_overlap, "one.size", "other.size", similarity.threshold
            )
        )
        .filter("NOT (one.covered AND other.covered)")
        .groupBy(*map(F.expr, key_exprs + size_exprs))
        .agg(F.max("one.node").alias("one"), F.min("other.node").alias("other"))
    )


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    scope: _SlicedCheckpointScope,
) -> DataFrame:
    """Filter checkpointed node pairs (``one``, ``other``) to those that meet the threshold."""
    shuffle_bytes = _total_text_bytes(
        pairs.join(texts.selectExpr("node AS one", "bytes"), "one")
    )
    slices = scope.slices(pairs, "one", shuffle_bytes)
    return scope.store_slices(
        (_links(part, texts, similarity) for part in slices), "verified"
    )


def _find_unresolved_pairs(
    pivot_pairs: DataFrame, forest: DataFrame | None, scope: CheckpointScope
) -> DataFrame:
    members = find_roots(
        pivot_pairs.select("bucket", "one", "one.node"), forest, "node", "root"
    )
    largest_components = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.count("*").alias("roots"),
        )
        .filter("roots > 1")
    )
    members = scope.store(members.join(largest_components, "bucket"), "unsettled")
    other_members = members.selectExpr("bucket", "one AS other", "root AS other_root")
    unresolved_members = members.filter("root != largest")
    return unresolved_members.join(other_members, "bucket").filter(
        "other_root = largest OR other_root < root"
    )


def _find_connected_components(
    items: DataFrame, similarity: Similarity, scope: _SlicedCheckpointScope
) -> DataFrame:
    text_bytes = F.octet_length("text").alias("bytes")
    keyed_items = items.select("*", *fingerprint(TEXT_KEY, F.col("text")))
    size_cols = ["size"] if similarity.with_sized_buckets else []
    with_buckets = similarity.with_sized_buckets or similarity.with_buckets
    nodes = with_buckets(keyed_items.select(*TEXT_KEY, "text"))
    nodes = nodes.groupBy(*TEXT_KEY, "buckets", *size_cols, text_bytes).count()
    nodes = scope.store(
        nodes.withColumn("node", F.monotonically_increasing_id()), "signatures"
    )
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    scope.room = max(SLICE_FRACTION * _total_text_bytes(nodes), MIN_SLICE_BYTES)
    slices = scope.slices(members, "bucket", _BUCKET_GROWTH * estimated_bytes(nodes))
    members = scope.store_slices(map(_filter_shared_buckets, slices), "shared-buckets")

    # Pass only the texts that need verification downstream.
    candidates = members.groupBy("node").agg(F.max("crowded").alias("crowded"))
    matched_nodes = nodes.join(candidates, "node", "left").filter(
        "count > 1 OR crowded IS NOT NULL"
    )
    matched_nodes = scope.store(
        matched_nodes.select(*TEXT_KEY, "node", "crowded", *size_cols), "involved"
    )
    scope.release(nodes)
    matched_items = split_by_bloom_filter(keyed_items, matched_nodes, TEXT_KEY)[0].join(
        matched_nodes.drop(*size_cols), list(TEXT_KEY)
    )
    matched_items = matched_items.withColumn(
        "text", F.when(F.col("crowded").isNotNull(), F.col("text"))
    )
    matched_items = scope.store(
        matched_items.select(*items.columns, "node", "crowded"), "found"
    )
    texts = (
        matched_items.filter("text IS NOT NULL")
        .select("node", "crowded", "text")
        .distinct()
    )
    texts = scope.store(texts.select("*", text_bytes), "suspects")

    small_buckets = members.filter("NOT crowded").select("bucket", "node")
    if size_cols:
        node_sizes = matched_nodes.selectExpr(
            "node", "size", "size AS rest", "crowded AS covered"
        )
        small_buckets = small_buckets.join(node_sizes, "node")
    else:
        small_buckets = small_buckets.selectExpr(
            "*", "1 AS size", "1 AS rest", "false AS covered"
        )
    skewed_texts = texts.filter("crowded")
    slices = scope.slices(
        skewed_texts, "node", _FEATURE_GROWTH * _total_text_bytes(skewed_texts)
    )
    prefix_buckets = _prefix_filter_buckets(slices, similarity, scope)
    all_buckets = small_buckets.unionByName(
        prefix_buckets.withColumn("covered", F.lit(False))
    )
    pivot_pairs = scope.store(
        _pair_with_pivots(all_buckets, similarity.threshold, scope), "followers"
    )
    scope.release(members, matched_nodes, prefix_buckets)

    initial_pairs = scope.store(
        _filter_candidate_pairs(pivot_pairs, similarity), "pairs"
    )
    forest = union(_verify_pairs(initial_pairs, texts, similarity, scope))
    unresolved_pairs = _filter_candidate_pairs(
        _find_unresolved_pairs(pivot_pairs, forest, scope), similarity
    )
    remaining_pairs = scope.store(
        unresolved_pairs.join(initial_pairs, ["low", "high"], "left_anti"), "pairs"
    )
    scope.release(pivot_pairs, initial_pairs)
    forest = union(_verify_pairs(remaining_pairs, texts, similarity, scope), forest)
    return find_roots(
        matched_items.drop("text", "crowded"), forest, "node", "component"
    ).drop("node")


def find_near_duplicate_components(
    items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the exact and near-duplicate items, with ``text`` replaced by a ``component`` id.

    Candidates with no verified match are also returned, as singleton components. Component ids are
    arbitrary and only serve to distinguish components.

    Args:
        items: A DataFrame with a non-null ``text`` and columns that identify each item. Read twice.
        similarity: The criteria for linking two distinct texts.
    """
    spark = items.sparkSession
    with session_settings(spark, _HASH_JOIN_CONF), _SlicedCheckpointScope(
        spark
    ) as scope:
        return store(_find_connected_components(items, similarity, scope), "components")
