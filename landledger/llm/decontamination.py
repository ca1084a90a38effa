"""Detect benchmark contamination in training text, tolerating word substitutions.

A *spaced seed* hashes the words at the 1 positions of a mask and ignores those at the 0 positions.
The masks are chosen so that every qualifying overlap contains a seed with no substitutions.
Document seeds are joined to benchmark seeds; each hit gives a candidate alignment of an item with
a document, which is then verified word by word.

Words are lowercased runs of letters and digits, split on whitespace and ASCII punctuation.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.arrays import (
    GOLDEN_GAMMA,
    WHITESPACE,
    TokenizedTexts,
    iter_row_blocks,
    iter_text_blocks,
)
from landledger.llm.corpus import (
    ROW_KEY,
    pack_and_join,
    row_key,
    store,
    sanitize_text,
    unpack_row,
)
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SEPARATORS = WHITESPACE + string.punctuation.encode()


@dataclass(frozen=True)
class OverlapRule:
    """Contamination thresholds and the seed masks used to find candidate overlaps.

    Attributes:
        window: Number of consecutive item words a document must align with to be contaminated.
        substitutions: Maximum mismatched words per window. An item shorter than the window must
            align in full, with proportionally fewer mismatches.
        min_words: Minimum item length. Shorter items are ignored because they match by chance.
        masks: Spaced seed masks, validated to detect every overlap that satisfies the rule.
        filter_bits: Log2 of the size in bits of the Bloom filter that prunes seeds before the
            join. Only the filter is broadcast, and its size never affects the result.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1011111", "1110111", "11111001")
    filter_bits: int = 25

    def __post_init__(self) -> None:
        for length in range(self.min_words, self.window + 1):
            placements = [
                {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
                for mask in self.masks
                for shift in range(length - len(mask) + 1)
            ]
            for mismatches in combinations(range(length), self.tolerance(length)):
                if not any(
                    placement.isdisjoint(mismatches) for placement in placements
                ):
                    raise ValueError(
                        f"no mask hits {length} words that differ at {mismatches}"
                    )

    def tolerance(self, length: int) -> int:
        """Return the number of substitutions allowed in a window of ``length`` words."""
        return self.substitutions * length // self.window


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.utf8_lower(texts), _SEPARATORS)
    return words.hashes(), words.bounds


def _explode_seeds(
    texts: DataFrame, rule: OverlapRule, bloom: np.ndarray | None = None
) -> DataFrame:
    """Explode ``text`` into ``position`` and ``seed`` rows, pruned by ``bloom`` if given."""
    keys = texts.drop("text")
    key_cols = keys.columns
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom)

    def probe_bloom_filter(seeds: np.ndarray) -> np.ndarray:
        if bloom_broadcast.value is None:
            return np.arange(len(seeds))
        slots = bloom_broadcast.value[
            (seeds >> np.uint64(70 - rule.filter_bits)).view(np.int64)
        ]
        return np.flatnonzero(slots >> (seeds & np.uint64(63)) & np.uint64(1))

    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches):
            hashes, bounds = _hash_words(block["text"])
            for mask_index, mask in enumerate(rule.masks):
                seeds = np.full(
                    max(len(hashes) - len(mask) + 1, 0), mask_index, np.uint64
                )
                for offset in (i for i, bit in enumerate(mask) if bit == "1"):
                    seeds *= GOLDEN_GAMMA
                    seeds += hashes[offset : offset + len(seeds)]
                starts = probe_bloom_filter(seeds)
                rows = np.searchsorted(bounds, starts, "right") - 1
                in_bounds = starts + len(mask) <= bounds[rows + 1]
                starts, rows = starts[in_bounds], rows[in_bounds]
                seed_cols = {
                    "position": starts - bounds[rows],
                    "seed": seeds[starts].view(np.int64),
                }
                yield pa.record_batch(
                    {name: block[name].take(rows) for name in key_cols} | seed_cols
                )

    return texts.mapInArrow(
        generate_seeds, f"{keys.schema.toDDL()}, position bigint, seed bigint"
    )


def _build_bloom_filter(seeds: DataFrame, filter_bits: int) -> np.ndarray:
    slot_masks = (
        seeds.groupBy(F.shiftrightunsigned("seed", 70 - filter_bits).alias("slot"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(1 << filter_bits - 6, np.int64)
    bloom[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom.view(np.uint64)


def _verify_overlap(
    words: np.ndarray, item: np.ndarray, shift: int, rule: OverlapRule
) -> tuple | None:
    """Align an item at word offset ``shift``; return the matching span and word counts, or None."""
    start = max(-shift, 0)
    end = min(len(item), len(words) - shift)
    is_match = np.zeros(len(item), bool)
    is_match[start:end] = item[start:end] == words[start + shift : end + shift]
    window = min(rule.window, len(item))
    match_counts = np.convolve(is_match, np.ones(window, int), "valid")
    starts = np.flatnonzero(match_counts >= window - rule.tolerance(window))
    if window < rule.min_words or not len(starts):
        return None
    matched = (
        shift + starts[0] + np.flatnonzero(is_match[starts[0] : starts[-1] + window])
    )
    return matched[0], matched[-1] + 1, len(matched), len(item)


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    fields = ("start_word", "end_word", "matched_words", "item_words")
    result_type = pa.list_(pa.struct(dict.fromkeys(fields, pa.int64())))

    def iter_word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in iter_text_blocks(texts):
            hashes, bounds = _hash_words(block)
            yield from np.split(hashes, bounds[1:-1])

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: bigint' for name in fields)}>>")
    def verify_hits(
        texts: pa.Array, item_texts: pa.Array, shifts: pa.Array
    ) -> pa.Array:
        documents = iter_word_hashes(texts.drop_null())
        items = iter_word_hashes(item_texts.flatten())
        results = []
        for doc_shifts in shifts.to_pylist():
            words = next(documents) if doc_shifts else None
            results.append(
                [
                    _verify_overlap(words, next(items), shift, rule)
                    for shift in doc_shifts or ()
                ]
            )
        return pa.array(results, result_type)

    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    items = store(
        items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items"
    )
    item_seeds = store(
        _explode_seeds(items.select("item", "text"), rule), "benchmark-seeds"
    )
    doc_seeds = _explode_seeds(
        docs.select(*row_key(), sanitize_text().alias("text")),
        rule,
        _build_bloom_filter(item_seeds, rule.filter_bits),
    )
    hits = (
        doc_seeds.join(
            item_seeds.withColumnRenamed("position", "item_position"), "seed"
        )
        .select(
            *ROW_KEY,
            "item",
            (F.col("position") - F.col("item_position")).alias("shift"),
        )
        .distinct()
        .join(items, "item")
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("shift", "item_id", "text"))).alias(
                "hits"
            )
        )
    )
    hit_text = F.when(F.col("hits").isNotNull(), sanitize_text("row.text"))
    verified = pack_and_join(docs, store(hits, "seed-hits")).select(
        "row",
        "hits.item_id",
        verify_hits(hit_text, "hits.text", "hits.shift").alias("found"),
    )
    item_overlaps = F.zip_with(
        "item_id",
        "found",
        lambda item_id, overlap: F.struct(
            item_id.alias("item_id"), *(overlap[f].alias(f) for f in fields)
        ),
    )
    overlaps = F.filter(
        item_overlaps, lambda overlap: overlap["matched_words"].isNotNull()
    )
    return verified.select("row", F.coalesce(overlaps, F.array()).alias("overlaps"))


def with_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add an ``overlaps`` column listing the spans of each document that match a benchmark item.

    Each overlap contains the ``item_id``, the document's ``start_word`` and exclusive ``end_word``,
    the number of ``matched_words`` in that span, and the item length ``item_words``. Overlaps are
    sorted by the item's alignment offset, then by its id. Null and empty texts on either side never
    match, and long texts are not truncated. Duplicate documents each get their overlaps; benchmark
    items are deduplicated. Other columns pass through.

    Args:
        docs: The training documents.
        benchmark: Test items with ``item_id`` and ``text`` columns. May be empty or of any size.
        rule: The overlap criteria.
    """
    return unpack_row(_with_overlaps(docs, benchmark, rule), overlaps=F.col("overlaps"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return, unchanged, the rows for which `with_benchmark_overlaps` finds no overlap."""
    return unpack_row(
        _with_overlaps(docs, benchmark, rule).filter(F.size("overlaps") == 0)
    )
