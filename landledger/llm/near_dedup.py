"""Cluster near-duplicate documents by comparing their bags (multisets) of word shingles.

A bag counts every occurrence of a shingle, so a text differs from the same text repeated many
times. Candidate pairs share an LSH band of their BagMinHash signatures and are verified by exact
weighted Jaccard similarity: the sum of the minimum counts over the sum of the maximum counts. Text
is lowercased and split into words on ASCII whitespace.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    sizes_to_offsets,
    mix64,
    iter_text_blocks,
    expand_runs,
)
from landledger.llm.bag_minhash import compute_signatures
from landledger.llm.corpus import (
    ROW_KEY,
    pack_and_join,
    pack_row,
    row_key,
    store,
    sanitize_text,
    unpack_row,
)
from landledger.llm.linking import Similarity, find_near_duplicate_components
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A signature needs about as much working memory as this many bytes of text, even for a short text.
_SIGNATURE_BYTES = 2048


@dataclass(frozen=True)
class BagRule:
    """Settings for near-duplicate detection.

    With the defaults, a pair at the threshold is missed with a probability of 3 in a million.

    Attributes:
        threshold: Minimum weighted Jaccard similarity between two documents' shingles.
        shingle_words: Words per shingle. A shorter text, even one with no words, is one shingle.
        bands: LSH bands per signature.
        rows: Hash values per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5


class _ShingleBags:
    """Ordered shingle hashes for a batch of texts, each with its occurrence number in its text."""

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = TokenizedTexts(pc.utf8_lower(texts))
        word_counts = np.diff(words.bounds)
        padded_hashes = np.zeros(len(words) + shingle_words * len(texts), np.uint64)
        padded_hashes[
            np.arange(len(words)) + shingle_words * expand_runs(word_counts)[0]
        ] = words.hashes()
        self.sizes = np.maximum(word_counts - shingle_words + 1, 1)
        self.owners, positions = expand_runs(self.sizes)
        starts = words.bounds[self.owners] + shingle_words * self.owners + positions
        self.shingles = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_words):
            self.shingles = (
                self.shingles * GOLDEN_GAMMA + padded_hashes[starts + offset]
            )

        keys = self.shingles + mix64(self.owners.view(np.uint64))
        order = np.argsort(keys)
        run_ends = np.flatnonzero(np.append(np.diff(keys[order]), np.uint64(1)))
        self.occurrences = np.empty(len(keys), np.int64)
        self.occurrences[order] = expand_runs(np.diff(run_ends, prepend=-1))[1] + 1
        self.highest = np.sort(order[run_ends])

    def features(self) -> pa.Array:
        """Hash shingles with their occurrence numbers, reducing multiset overlap to set overlap."""
        feature_hashes = self.shingles + mix64(self.occurrences.view(np.uint64))
        return pa.ListArray.from_arrays(
            sizes_to_offsets(self.sizes), feature_hashes.view(np.int64)
        )

    def buckets(self, bands: int, rows_per_band: int) -> pa.Array:
        entries = (
            column[self.highest]
            for column in (self.owners, self.shingles, self.occurrences)
        )
        signatures = compute_signatures(*entries, bands * rows_per_band).reshape(
            -1, bands, rows_per_band
        )
        band_hashes = np.arange(bands, dtype=np.uint64) << np.uint64(32)
        for row in range(rows_per_band):
            band_hashes = mix64(band_hashes + signatures[:, :, row])
        offsets = np.arange(len(band_hashes) + 1) * bands
        return pa.ListArray.from_arrays(offsets, band_hashes.ravel().view(np.int64))


def _build_similarity(rule: BagRule) -> Similarity:
    @F.arrow_udf("array<bigint>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = (
            _ShingleBags(block, rule.shingle_words)
            for block in iter_text_blocks(texts, _SIGNATURE_BYTES)
        )
        return pa.concat_arrays([bag.buckets(rule.bands, rule.rows) for bag in bags])

    @F.arrow_udf("array<bigint>")
    def extract_features(texts: pa.Array) -> pa.Array:
        bags = (
            _ShingleBags(block, rule.shingle_words) for block in iter_text_blocks(texts)
        )
        return pa.concat_arrays([bag.features() for bag in bags])

    return Similarity(
        lambda df: df.withColumn("buckets", compute_buckets("text")),
        extract_features,
        rule.threshold,
    )


def _find_class_memberships(docs: DataFrame, rule: BagRule) -> DataFrame:
    """Return one row per `ROW_KEY` that belongs to a duplicate class with multiple rows."""
    keyed_docs = docs.select("doc_id", *row_key(), sanitize_text().alias("text"))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", *ROW_KEY
    ).alias("place")
    components = find_near_duplicate_components(
        keyed_docs, _build_similarity(rule)
    ).select("component", sort_key)
    classes = components.groupBy("component").agg(
        F.min("place").alias("first"), F.count("*").alias("rows")
    )
    memberships = (
        components.distinct()
        .join(store(classes, "class-sizes"), "component")
        .select(
            *(F.col("place")[key_column].alias(key_column) for key_column in ROW_KEY),
            F.col("first.doc_id").alias("first_id"),
            "rows",
            (F.col("place") == F.col("first")).alias("is_first"),
        )
    )
    return store(memberships, "classes")


def with_duplicate_classes(docs: DataFrame, rule: BagRule = BagRule()) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``kept`` for each document's near-duplicate class.

    A class is a connected component of near duplicates. The document with the lowest id is kept,
    and its id becomes the class id. Null ids sort last, and ties are broken by fingerprint. Rows
    with the same id and text all count towards the class size and get the same result. Null, empty
    and blank texts form one class. Texts are compared in full, regardless of length. Other columns
    pass through.
    """
    return unpack_row(
        pack_and_join(docs, _find_class_memberships(docs, rule)),
        class_id=F.nvl2("rows", "first_id", "row.doc_id"),
        class_size=F.coalesce("rows", F.lit(1)),
        kept=F.coalesce("is_first", F.lit(True)),
    )


def drop_near_duplicates(docs: DataFrame, rule: BagRule = BagRule()) -> DataFrame:
    """Return exactly one unmodified row per class found by `with_duplicate_classes`."""
    duplicates = _find_class_memberships(docs, rule).filter("NOT is_first")
    distinct_docs = pack_row(docs, *row_key()).dropDuplicates(list(ROW_KEY))
    return unpack_row(distinct_docs.join(duplicates, list(ROW_KEY), "left_anti"))
