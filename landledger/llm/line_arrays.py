"""NumPy shingling and LSH banding for line deduplication, for clusters that run Python workers.

Spark interprets an array lambda once per character, which makes hashing the most expensive step of
line deduplication. This module hashes and sorts whole blocks of lines at once. All later steps are
unchanged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.llm.arrays import (
    BLOCK_BYTES,
    GOLDEN_GAMMA,
    iter_block_slices,
    sizes_to_offsets,
    decode_code_points,
    iter_text_blocks,
    expand_runs,
)
from landledger.llm.line_dedup import LineRule
from landledger.llm.linking import Similarity
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The line's index in its block fills the high bits, so a single sort orders every line's hash ring.
_HASH_BITS = 52
_ROW_BYTES = 2 * BLOCK_BYTES >> (64 - _HASH_BITS)


class _Rings:
    """The distinct shingle hashes of a block of lines, sorted by line and then by hash."""

    def __init__(self, lines: pa.Array, width: int) -> None:
        chars, bounds = decode_code_points(pc.utf8_rpad(lines, width, "\n"))
        hashes = (chars + np.uint64(1)) * GOLDEN_GAMMA
        span = 1
        while span < width:
            step = min(span, width - span)
            hashes ^= hashes >> np.uint64(29)
            hashes = (hashes[:-step] * GOLDEN_GAMMA + hashes[step:]) * GOLDEN_GAMMA
            span = span + step
        self._origins = np.arange(len(lines) + 1, dtype=np.uint64) << np.uint64(
            _HASH_BITS
        )
        hashes >>= np.uint64(64 - _HASH_BITS)
        hashes |= np.repeat(self._origins[:-1], np.diff(bounds))[: len(hashes)]
        # Replace shingles that cross a line boundary with a sentinel that sorts after the last line.
        hashes[bounds[1:-1, None] - np.arange(1, width)] = self._origins[-1]
        hashes.sort()
        self._placed = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        self._hashes = self._placed & np.uint64((1 << _HASH_BITS) - 1)
        self._bounds = np.searchsorted(self._placed, self._origins)

    def shingles(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._bounds, self._hashes.view(np.int64))

    def jaccard(self, other: "_Rings") -> np.ndarray:
        """Return the Jaccard similarity of each line to the line at the same index in ``other``."""
        merged = np.sort(np.concatenate((self._placed, other._placed)))
        intersection = np.diff(
            np.searchsorted(merged[1:][merged[1:] == merged[:-1]], self._origins)
        )
        return intersection / (
            np.diff(self._bounds) + np.diff(other._bounds) - intersection
        )

    def buckets(self, bands: int, rows_per_band: int) -> pa.Array:
        sizes = np.diff(self._bounds)
        is_short = sizes <= bands * rows_per_band
        line, band = expand_runs(np.where(is_short, sizes, bands))
        anchors = self._origins[line] + ((band << _HASH_BITS) // bands).view(np.uint64)
        anchor_offsets = np.searchsorted(self._placed, anchors) - self._bounds[line]
        starts = np.where(is_short[line], band, anchor_offsets % sizes[line])
        distinct = np.unique(self._bounds[line] + starts, return_index=True)[1]
        line = line[distinct]
        starts = starts[distinct]
        keys = np.zeros(len(distinct), np.uint64)
        for row in range(rows_per_band):
            keys = (
                keys + self._hashes[self._bounds[line] + (starts + row) % sizes[line]]
            ) * GOLDEN_GAMMA
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(line)), keys.view(np.int64)
        )


class NumPyLineRule(LineRule):
    """A vectorized `LineRule` with the same semantics and recall, at a fraction of the cost."""

    def similarity(self) -> Similarity:
        width = self.shingle_chars
        bands = self.bands
        rows_per_band = self.rows

        def iter_rings(lines: pa.Array) -> Iterator[_Rings]:
            return (
                _Rings(block, width) for block in iter_text_blocks(lines, _ROW_BYTES)
            )

        @F.arrow_udf("array<bigint>")
        def compute_buckets(lines: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [block.buckets(bands, rows_per_band) for block in iter_rings(lines)]
            )

        @F.arrow_udf("array<bigint>")
        def hash_shingles(lines: pa.Array) -> pa.Array:
            return pa.concat_arrays([block.shingles() for block in iter_rings(lines)])

        @F.arrow_udf("double")
        def compute_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
            slices = iter_block_slices(
                pc.binary_join_element_wise(left, right, ""), BLOCK_BYTES, _ROW_BYTES
            )
            scores = [
                _Rings(left[s], width).jaccard(_Rings(right[s], width)) for s in slices
            ]
            return pa.array(np.concatenate(scores))

        def with_buckets(lines: DataFrame) -> DataFrame:
            return lines.withColumn("buckets", compute_buckets("text"))

        return Similarity(with_buckets, hash_shingles, self.threshold, compute_jaccard)
