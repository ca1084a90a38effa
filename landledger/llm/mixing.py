"""Mix sources to target weights by sampling whole documents to fill each source's token budget.

Documents with the same source and length are interchangeable, so each budget is fitted to the
length histogram instead of individual documents. Every length first gets a proportional allocation,
and the remainder is solved as a bounded knapsack problem with dynamic programming. Documents are
then selected in a seeded random order.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.llm.corpus import (
    WORD_PATTERN,
    group_key,
    pack_row,
    store,
    sanitize_text,
    unpack_row,
)
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Minimum number of tokens per budget that proportional allocation reserves for the knapsack solver.
KNAPSACK_TOKENS = 1 << 15

# A source's documents are repeated evenly unless that misses its target by more than this fraction.
EVEN_TOLERANCE = 0.005

_ROW_NUMBER_BITS = 33


def _binary_split_counts(
    sizes: np.ndarray, counts: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split each count into powers of two plus a remainder, so any lower count is a subset sum."""
    for index, (size, count) in enumerate(zip(sizes, counts)):
        remaining = min(count, limit // size)
        chunk_size = 1
        while remaining > 0:
            yield index, min(chunk_size, remaining)
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size


def nearest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select up to ``counts`` of each positive size to best match the budget; ties round down."""
    limit = 2 * budget
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(limit + 1, np.int32)
    chunks = []
    for index, count in _binary_split_counts(sizes, counts, limit):
        if reachable[budget]:
            break
        weight = count * sizes[index]
        new_sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_sums], backpointers[new_sums] = True, len(chunks)
        chunks.append((index, count))
    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    quotas = np.zeros_like(counts)
    while total:
        index, count = chunks[backpointers[total]]
        quotas[index] += count
        total -= count * sizes[index]
    return quotas


def _fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Allocate proportional quotas, longest first, then solve the remainder as a knapsack."""
    reserve = max(KNAPSACK_TOKENS, 2 * sizes.max())
    fraction = max(budget - reserve, 0) / (sizes @ counts)
    quotas, unallocated = np.zeros_like(counts), 0.0
    for index in np.argsort(-sizes):
        unallocated += fraction * sizes[index] * counts[index]
        quotas[index] = min(int(unallocated / sizes[index]), counts[index])
        unallocated -= quotas[index] * sizes[index]
    return quotas + nearest_subset_sum(sizes, counts - quotas, budget - sizes @ quotas)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, max_repeats: int
) -> np.ndarray:
    """Return the number of documents to sample for each positive size, including repeats."""
    epochs, remainder = divmod(budget, sizes @ counts)
    even_quotas = epochs * counts + _fill_budget(sizes, counts, remainder)
    if abs(sizes @ even_quotas - budget) <= EVEN_TOLERANCE * budget:
        return even_quotas
    uneven_quotas = _fill_budget(sizes, max_repeats * counts, budget)
    return min(
        even_quotas, uneven_quotas, key=lambda quotas: abs(sizes @ quotas - budget)
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed = store(
        sorted_sources.withColumn("id", F.monotonically_increasing_id()), "sources"
    ).select(
        "source",
        F.shiftright("id", _ROW_NUMBER_BITS).alias("part"),
        (F.col("id") % (1 << _ROW_NUMBER_BITS)).alias("place"),
    )
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        indexed.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    weight_index = ((F.col("earlier") + F.col("place")) % len(weight_cycle)).cast("int")
    return indexed.join(partition_offsets, "part").select(
        "source", F.lit(list(weight_cycle))[weight_index].alias("weight")
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing any excess over a source's cap."""
    cap = max_repeats * F.col("source_size")
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_rate = (
            (budget_share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_rate <= tokens_per_weight:
            target = F.least(cap, weight * tokens_per_weight).alias("target")
            return sources.select("group", "source_size", target)
        tokens_per_weight = next_rate


def _plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    def compute_quotas(histogram: pa.Table) -> pa.Table:
        # The knapsack solver favours the lengths it sees first, so randomise their order too.
        order = np.random.default_rng(seed).permutation(len(histogram))
        histogram = histogram.sort_by("size").take(order)
        sizes = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        sample_counts = np.zeros_like(counts)
        non_empty = sizes > 0
        if non_empty.any():
            budget = round(histogram["target"][0].as_py())
            sample_counts[non_empty] = fit_budget(
                sizes[non_empty], counts[non_empty], budget, max_repeats
            )
        return histogram.append_column("takes", pa.array(sample_counts))

    # Rank documents with the same source and length by a seeded hash. Bucket the hashes by range
    # to avoid skew, so that ranking a very common length is spread across many tasks.
    size = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)) if size is None else size
    )
    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_docs = pack_row(
        docs,
        group_key("source").alias("group"),
        F.greatest(size, F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("range", F.floor(F.col("draw") / 2.0**64 * n_buckets))
    length_keys = ["group", "size"]
    bucket_keys = ["group", "size", "range"]
    bucket_counts = store(bucketed_docs.groupBy(bucket_keys).count(), "length-counts")
    length_counts = bucket_counts.groupBy(length_keys).agg(
        F.sum("count").alias("documents")
    )

    source_weights = weights.groupBy(group_key("source").alias("group")).agg(
        F.sum("weight").alias("w")
    )
    sources = (
        bucket_counts.groupBy("group")
        .agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
        .join(source_weights, "group", "left")
        .withColumn("weight", F.greatest(F.col("w").cast("double"), F.lit(0.0)))
    )
    # A source with n tokens has fewer than sqrt(2n) + 1 distinct lengths, which bounds group size.
    with_targets = length_counts.join(
        _allocate_targets(store(sources, "sources"), budget_share, max_repeats), "group"
    )
    quotas = with_targets.groupBy("group").applyInArrow(
        compute_quotas, f"{with_targets.schema.toDDL()}, takes bigint"
    )
    offset = F.sum("count").over(
        Window.partitionBy(length_keys).orderBy("range")
    ) - F.col("count")
    plan = store(
        bucket_counts.select(*bucket_keys, offset.alias("earlier")).join(
            quotas, length_keys
        ),
        "mix-plan",
    )

    rank = F.col("earlier") + F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy("draw")
    )
    extra_copy = (rank <= F.col("takes") % F.col("documents")).cast("long")
    return bucketed_docs.join(plan, bucket_keys).withColumn(
        "copies", F.expr("takes div documents") + extra_copy
    )


def plan_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often each row is sampled).

    Copy counts within a source differ by at most one, unless uneven repeats are needed to get close
    to the target. The plan is deterministic for the same rows and seed, regardless of partitioning.
    A null source is treated as its own source. Null or empty texts have size 0 and are not sampled.
    Long texts are never truncated. Duplicate rows count as separate documents, and other columns
    pass through.

    Args:
        docs: Documents with a ``source`` column.
        weights: Rows of ``source`` and ``weight``. Sources without a positive weight are excluded.
        **options: ``size``, a column with each document's token count (default: word count);
            ``budget_share``, the size of the mix as a fraction of the corpus (default 1.0);
            ``max_repeats``, the maximum copies per document, which also caps each source's target
            (default 3); and ``seed`` (default 0).
    """
    added_columns = ("size", "source_size", "target", "copies")
    return unpack_row(
        _plan_copies(docs, weights, **options),
        **{name: F.col(name) for name in added_columns},
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Apply `plan_mix` and return one row per document copy, numbered from 1 in ``copy``."""
    sampled_docs = _plan_copies(docs, weights, **options).filter(F.col("copies") > 0)
    return unpack_row(sampled_docs, copy=F.explode(F.sequence(F.lit(1), "copies")))
