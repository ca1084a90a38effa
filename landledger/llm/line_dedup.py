"""Remove exact and near-duplicate lines across the corpus, keeping the first occurrence.

Lines are compared as sets of character shingles. The MinHash signature uses a single permutation:
the hashes lie on a ring, and each band takes the first few that follow a fixed anchor point. Two
lines collide on a band when those hashes of their union all occur in both lines. Candidate pairs
are verified by exact Jaccard similarity and merged into connected components.

With a plain `LineRule`, everything runs in the JVM. `line_arrays.NumPyLineRule` hashes faster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    pack_and_join,
    evaluation_barrier,
    bind_once,
    row_key,
    store,
    sanitize_text,
    unpack_row,
)
from landledger.llm.linking import Similarity, find_near_duplicate_components

_CHAR_BYTES = 4
# Linear scans are compiled, but slow down as the ring grows. Above this size, use binary search.
_SCANNED_HASHES = 2048


@dataclass(frozen=True)
class LineRule:
    """Similarity threshold and MinHash LSH parameters for near-duplicate lines.

    With the defaults, a pair becomes a candidate with probability 0.997 at a similarity of 0.8, and
    0.9998 at 0.85. Short lines, where the bands would overlap, get one band per hash instead, so
    their duplicates are always found.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two duplicate lines.
        shingle_chars: Code points per shingle. A shorter line is a single shingle.
        bands: Bands per signature.
        rows: Hashes per band.
    """

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 12
    rows: int = 4

    def similarity(self) -> Similarity:
        """Build the `Similarity` used to find near-duplicate components under this rule."""
        return Similarity(
            self._with_buckets,
            self._shingles,
            self.threshold,
            with_sized_buckets=self._with_sized_buckets,
            occurrences=self._hashes,
        )

    def _shingles(self, line: Column) -> Column:
        """Hash a line's distinct shingles."""
        return F.array_distinct(self._hashes(line))

    def _hashes(self, line: Column) -> Column:
        """Hash all of a line's shingles, using UTF-32 for constant-time character indexing."""
        width = _CHAR_BYTES * self.shingle_chars

        def hash_shingles(encoded: Column) -> Column:
            last_offset = F.greatest(F.length(encoded) - width + 1, F.lit(1))
            offsets = F.sequence(F.lit(1), last_offset, F.lit(_CHAR_BYTES))
            return F.transform(
                offsets, lambda offset: F.xxhash64(F.substring(encoded, offset, width))
            )

        return bind_once(F.encode(line, "UTF-32"), hash_shingles)

    def _with_buckets(self, lines: DataFrame) -> DataFrame:
        """Add ``buckets``, one hash per band of the MinHash signature of ``text``."""
        return self._with_sized_buckets(lines).drop("size")

    def _with_sized_buckets(self, lines: DataFrame) -> DataFrame:
        """Add ``buckets`` and ``size``, the number of distinct shingles.

        Spark interprets array lambdas, so banding avoids them for lines of typical length: the
        anchors are sorted together with the hashes, and each band starts right after its anchor.
        """
        anchors = [
            F.lit(2**64 * band // self.bands - 2**63).cast("long")
            for band in range(self.bands)
        ]
        with_anchors, hashes, ring = map(F.col, ("marked", "hashes", "ring"))
        size = F.size(hashes)

        def hash_band(start: Column) -> Column:
            return F.xxhash64(F.slice(ring, start, self.rows))

        def hash_band_after(anchor: Column) -> Column:
            # If no hash directly follows the anchor, fall back to the first band.
            successor = F.get(
                with_anchors, F.array_position(with_anchors, anchor).cast("int")
            )
            return hash_band(
                F.greatest(F.array_position(hashes, successor).cast("int"), F.lit(1))
            )

        bands = (
            F.when(
                size <= self.bands * self.rows,
                F.transform(F.sequence(F.lit(1), size), hash_band),
            )
            .when(size <= _SCANNED_HASHES, F.array(*map(hash_band_after, anchors)))
            .otherwise(F.transform(_places(F.array(*anchors), hashes), hash_band))
        )
        unsorted = F.concat(self._hashes(F.col("text")), F.array(*anchors))
        return (
            lines.withColumn("marked", F.sort_array(unsorted))
            .withColumn("hashes", F.array_except(with_anchors, F.array(*anchors)))
            .withColumn("ring", F.concat(hashes, F.slice(hashes, 1, self.rows)))
            .select(
                *lines.columns,
                F.array_distinct(bands).alias("buckets"),
                size.alias("size")
            )
        )


def _places(values: Column, sorted_array: Column) -> Column:
    """Binary search a sorted array for the leftmost 1-based insertion position of each value."""
    bits = F.sequence(F.length(F.bin(F.size(sorted_array))) - 1, F.lit(0))
    step_sizes = F.transform(
        bits, lambda bit: F.call_function("shiftleft", F.lit(1), bit)
    )

    def bisect_left(value: Column, steps: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, index + step) < value, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(-1), advance) + 2

    return bind_once(
        step_sizes,
        lambda steps: F.transform(values, lambda value: bisect_left(value, steps)),
    )


def _find_repeated_lines(docs: DataFrame, rule: LineRule) -> DataFrame:
    keyed_docs = docs.select("doc_id", "text", evaluation_barrier(*row_key()))
    lines = keyed_docs.select(
        "doc_id",
        *ROW_KEY,
        F.posexplode(F.split(sanitize_text(), "\n")).alias("line", "text")
    )
    # Most lines start with a word, so short-circuit to avoid decoding them for the regex.
    has_word = (F.ascii("text") > ord(" ")) | F.col("text").rlike(WORD_PATTERN)
    components = find_near_duplicate_components(
        lines.filter(has_word), rule.similarity()
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", *ROW_KEY, "line"
    )
    occurrences = components.select("component", sort_key.alias("place"))
    first_lines = store(
        occurrences.groupBy("component").agg(F.min("place").alias("first")),
        "first-lines",
    )
    return (
        occurrences.join(first_lines, "component")
        .filter("place != first")
        .select("place.*")
    )


def _with_remaining_text(docs: DataFrame, rule: LineRule) -> DataFrame:
    removed_lines = (
        _find_repeated_lines(docs, rule)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    deduped_text = F.when(
        F.col("removed").isNotNull(),
        bind_once(F.split(sanitize_text("row.text"), "\n"), rebuild_text),
    )
    joined = pack_and_join(
        docs, store(removed_lines, "removed-lines").hint("shuffle_hash")
    )
    return joined.select(
        "row", "removed", evaluation_barrier(deduped_text.alias("remainder"))
    )


def remove_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping the first line of each connected component.

    The first line is the earliest in the document with the lowest id. Null ids sort last, and ties
    on id are broken by fingerprint. Rows with the same id and text are treated as one document and
    get the same result. Lines are split on line feeds and may be of any length; lines with no words
    are always kept. Null and empty texts are unchanged.

    Adds ``removed_lines``, the 0-based indices of the removed lines. Other columns pass through.
    """
    return unpack_row(
        _with_remaining_text(docs, rule),
        text=F.coalesce("remainder", "row.text"),
        removed_lines=F.coalesce("removed", F.array()),
    )


def drop_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Like `remove_repeated_lines`, but add no column and drop rows that lose all their words."""
    has_words_left = F.coalesce(F.col("remainder").rlike(WORD_PATTERN), F.lit(True))
    remaining_docs = _with_remaining_text(docs, rule).filter(has_words_left)
    return unpack_row(remaining_docs, text=F.coalesce("remainder", "row.text"))
