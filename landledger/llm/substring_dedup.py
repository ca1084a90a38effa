"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within a document. Merging the suffix arrays of
arbitrary shards would require comparing every pair of shards, so the text is sharded by content:

1. A window's *anchor* is its half-length substring with the smallest hash (a minimizer), so equal
   windows have equal anchors. Adjacent windows with the same anchor form a *piece* of text. A piece
   whose anchor occurs only once cannot contain a duplicate, so its text is never shuffled.
2. The remaining pieces are partitioned into shards by anchor. In each shard's suffix array, a
   window is a duplicate if it shares a prefix of ``min_bytes`` with an adjacent suffix.
3. A skewed anchor is salted across several shards. Each shard emits its distinct windows in suffix
   order, and those sorted runs are merged using binary search.

Anchors only determine where bytes are compared, so hash collisions do not affect the result.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    flatten_bytes,
    iter_row_blocks,
    expand_runs,
)
from landledger.llm.corpus import (
    ROW_KEY,
    pack_and_join,
    bind_once,
    row_key,
    store,
    unpack_row,
)
from landledger.llm.suffix_arrays import build_lcp_array, build_suffix_array
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

SHARD_BYTES = 256 * 1024

_SCAN_WINDOWS = 1 << 16
_OFFSET_MASK = np.uint64((1 << 24) - 1)

# Periodic text repeats one anchor indefinitely, so cap each piece at roughly this many windows.
_PIECE_WINDOWS = 256

# Each piece expands to dozens of windows, so the merge uses more salt buckets than the search.
_MERGES_PER_SHARD = 32

_LOCATION_SCHEMA = ", ".join(f"{name} bigint" for name in (*ROW_KEY, "start", "end"))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _iter_anchored_pieces(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's location, its ``anchor`` and the anchor's count within it (``uses``).

    A scan chunk holds either whole documents or part of a single one, so identical texts are always
    split the same way.
    """
    anchor_bytes = (min_bytes + 1) // 2
    max_chunk_bytes = _SCAN_WINDOWS + min_bytes
    powers = np.cumprod(np.full(max_chunk_bytes, GOLDEN_GAMMA))
    inverse_powers = (
        np.cumprod(
            np.full(max_chunk_bytes, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )
        * GOLDEN_GAMMA
    )
    for block in iter_row_blocks(batches, _SCAN_WINDOWS):
        data, bounds = flatten_bytes(block["text"])
        doc_edges = np.union1d(bounds, bounds - min_bytes + 1)
        for chunk_start in range(0, len(data) - min_bytes + 1, _SCAN_WINDOWS):
            chunk = data[chunk_start : chunk_start + _SCAN_WINDOWS + min_bytes - 1]
            # Use prefix sums to vectorize the polynomial rolling hash over all substrings.
            sums = np.append(np.uint64(0), np.cumsum(chunk * powers[: len(chunk)]))
            hashes = (sums[anchor_bytes:] - sums[:-anchor_bytes]) * inverse_powers[
                : len(sums) - anchor_bytes
            ]
            tagged_hashes = hashes & ~_OFFSET_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _sliding_min(tagged_hashes, min_bytes - anchor_bytes + 1)

            # Group windows with the same minimizer into runs, dropping any that cross documents.
            inner_edges = (
                doc_edges[
                    (doc_edges > chunk_start)
                    & (doc_edges < chunk_start + len(minimizers))
                ]
                - chunk_start
            )
            change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
            splits = np.union1d(change_points, [0, *inner_edges, len(minimizers)])
            anchors = hashes[minimizers[splits[:-1]] & _OFFSET_MASK].view(np.int64)
            rows = np.searchsorted(bounds, chunk_start + splits[:-1], "right") - 1
            starts = chunk_start + splits[:-1] - bounds[rows]
            ends = starts + np.diff(splits) + min_bytes - 1
            runs = np.stack((rows, anchors, starts // _PIECE_WINDOWS, starts, ends))
            runs = runs[:, ends <= np.diff(bounds)[rows]]

            # Merge adjacent runs with the same anchor value into one piece.
            first_runs = np.flatnonzero(np.diff(runs[:3], prepend=-1).any(axis=0))
            run_counts = np.diff(first_runs, append=runs.shape[1])
            rows, anchors, _, starts, _ = runs[:, first_runs]
            location = {"start": starts, "end": runs[4, first_runs + run_counts - 1]}
            keys = {name: block[name].take(rows) for name in ROW_KEY}
            yield pa.record_batch(
                keys | location | {"anchor": anchors, "uses": run_counts}
            )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch pieces sorted by ``group`` into shards without splitting any group."""
    pending = []
    for block in iter_row_blocks(batches, SHARD_BYTES):
        groups = block["group"].to_numpy()
        if last_group_start := np.searchsorted(groups, groups[-1]):
            yield pa.concat_batches([*pending, block[:last_group_start]])
            pending = []
        pending.append(block[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _search_shard(shard: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated within a shard, then its sorted windows for the cross-shard merge."""

    def build_span_columns(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict:
        piece_starts = shard["start"].to_numpy()[rows]
        columns = {
            name: shard[name].take(rows) for name in (*ROW_KEY, "anchor", "shards")
        }
        run_ids = np.full(len(rows), shard["group"][0].as_py())
        return columns | {
            "start": piece_starts + starts,
            "end": piece_starts + ends,
            "run": run_ids,
        }

    # Index each distinct piece once, weighted by its occurrence count.
    encoded = shard["text"].dictionary_encode()
    row_to_piece = encoded.indices.to_numpy()
    _, piece_to_row, piece_counts = np.unique(
        row_to_piece, return_index=True, return_counts=True
    )
    data, bounds = flatten_bytes(encoded.dictionary)
    suffix_array, rank = build_suffix_array(data)
    piece_ids, offsets = expand_runs(np.diff(bounds) - min_bytes + 1)
    positions = bounds[piece_ids] + offsets
    window_ids = np.cumsum(
        build_lcp_array(data, suffix_array, rank, min_bytes) < min_bytes
    )[rank[positions]]
    is_repeated = (np.bincount(window_ids, piece_counts[piece_ids]) > 1)[window_ids]

    extends_span = np.concatenate(
        ([False], is_repeated[1:] & is_repeated[:-1] & (offsets[1:] > 0), [False])
    )
    first_windows = np.flatnonzero(is_repeated & ~extends_span[:-1])
    last_windows = np.flatnonzero(is_repeated & ~extends_span[1:])
    spans_per_piece = np.bincount(piece_ids[first_windows], minlength=len(piece_counts))
    rows, index_in_piece = expand_runs(spans_per_piece[row_to_piece])
    span_ids = sizes_to_offsets(spans_per_piece)[row_to_piece[rows]] + index_in_piece
    yield pa.record_batch(
        build_span_columns(
            rows,
            offsets[first_windows[span_ids]],
            offsets[last_windows[span_ids]] + min_bytes,
        )
        | {
            "repeated": np.ones(len(rows), bool),
            "slot": span_ids,
            "window": pa.nulls(len(rows), pa.binary()),
        }
    )

    salted_idx = np.flatnonzero(
        (shard["shards"].to_numpy()[piece_to_row] > 1)[piece_ids]
    )
    slots, distinct_idx = np.unique(window_ids[salted_idx], return_index=True)
    merge_idx = salted_idx[distinct_idx]
    windows = pa.py_buffer(
        sliding_window_view(data, min_bytes)[positions[merge_idx]].tobytes()
    )
    windows = pa.Array.from_buffers(
        pa.binary(min_bytes), len(merge_idx), [None, windows]
    )
    yield pa.record_batch(
        build_span_columns(
            piece_to_row[piece_ids[merge_idx]],
            offsets[merge_idx],
            offsets[merge_idx] + min_bytes,
        )
        | {
            "repeated": is_repeated[merge_idx],
            "slot": slots,
            "window": windows.cast(pa.binary()),
        }
    )


def _iter_sorted_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[tuple[int, np.ndarray]]:
    fields = [(name, np.int64) for name in (*ROW_KEY, "start", "end")] + [
        ("repeated", bool)
    ]
    for batch in batches:
        records = np.empty(len(batch), [*fields, ("window", f"S{min_bytes}")])
        records["window"] = flatten_bytes(batch["window"])[0].view(f"S{min_bytes}")
        for name, _ in fields:
            records[name] = batch[name].to_numpy(zero_copy_only=False)
        groups = batch["group"].to_numpy()
        runs = batch["run"].to_numpy()
        splits = (
            np.flatnonzero((groups[1:] != groups[:-1]) | (runs[1:] != runs[:-1])) + 1
        )
        for start, stop in pairwise([0, *splits, len(batch)]):
            yield groups[start], records[start:stop]


def _merge_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge each group's sorted runs, similar sizes first, and yield cross-run duplicates."""

    def merge_top_runs(stack: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        newer, older = stack.pop(), stack.pop()
        positions = np.searchsorted(older["window"], newer["window"])
        is_match = (
            older["window"][np.minimum(positions, len(older) - 1)] == newer["window"]
        )
        duplicates = np.concatenate((older[positions[is_match]], newer[is_match]))
        older["repeated"][positions[is_match]] = True
        stack.append(np.insert(older, positions[~is_match], newer[~is_match]))
        if len(new_duplicates := duplicates[~duplicates["repeated"]]):
            yield pa.record_batch(
                {
                    name: new_duplicates[name].copy()
                    for name in (*ROW_KEY, "start", "end")
                }
            )

    for _, runs in groupby(_iter_sorted_runs(batches, min_bytes), lambda item: item[0]):
        stack = []
        for _, run in runs:
            stack.append(run)
            while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
                yield from merge_top_runs(stack)
        while len(stack) > 1:
            yield from merge_top_runs(stack)


def _find_shared_pieces(
    texts_df: DataFrame, min_bytes: int, group_pieces: int
) -> DataFrame:
    pieces_df = texts_df.mapInArrow(
        lambda batches: _iter_anchored_pieces(batches, min_bytes),
        f"{_LOCATION_SCHEMA}, anchor bigint, uses bigint",
    )
    shared_anchors_df = (
        pieces_df.groupBy("anchor")
        .agg(F.sum("uses").alias("all_uses"))
        .filter("all_uses > 1")
    )
    piece_struct = F.struct(
        "start",
        "end",
        "anchor",
        F.ceil(F.col("all_uses") / group_pieces).alias("shards"),
    )
    candidates_df = (
        pieces_df.join(shared_anchors_df.hint("shuffle_hash"), "anchor")
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(piece_struct)).alias("pieces"))
    )

    def extract_pieces(text: Column) -> Column:
        return F.transform(
            "pieces",
            lambda p: p.withField("text", _slice_text(text, p["start"], p["end"])),
        )

    candidate_texts_df = texts_df.join(
        store(candidates_df, "wanted-pieces"), list(ROW_KEY)
    )
    return store(
        candidate_texts_df.select(
            *ROW_KEY, F.inline(bind_once(F.col("text"), extract_pieces))
        ),
        "pieces",
    )


def _find_repeated_spans(
    texts_df: DataFrame, min_bytes: int, group_pieces: int
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows."""

    def partition_by_anchor(df: DataFrame, salt: Column, *sort_cols: str) -> DataFrame:
        salted_df = df.withColumn("group", F.xxhash64("anchor", salt))
        return salted_df.repartition("group").sortWithinPartitions("group", *sort_cols)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            yield from _search_shard(shard, min_bytes)

    # Salt by position in the stored file: it distributes identical rows and is stable on retry.
    salt = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), "shards")
    span_schema = ", ".join(
        f"{name} bigint"
        for name in (*ROW_KEY, "anchor", "shards", "start", "end", "run")
    )
    shard_results_df = partition_by_anchor(
        _find_shared_pieces(texts_df, min_bytes, group_pieces), salt
    ).mapInArrow(
        search_partition, f"{span_schema}, repeated boolean, slot bigint, window binary"
    )
    shard_results_df = store(shard_results_df, "shard-repeats")
    merge_salt = F.pmod(F.xxhash64("window"), F.col("shards") * _MERGES_PER_SHARD)
    cross_shard_df = partition_by_anchor(
        shard_results_df.filter("window IS NOT NULL"), merge_salt, "run", "slot"
    ).mapInArrow(lambda batches: _merge_runs(batches, min_bytes), _LOCATION_SCHEMA)
    return cross_shard_df.unionByName(
        shard_results_df.filter("window IS NULL").select(*cross_shard_df.columns)
    )


def _slice_text(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))


def _to_bytes(column: str) -> Column:
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def remove_repeated_substrings(
    docs_df: DataFrame, min_bytes: int = 200, group_pieces: int = 1024
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 bytes remaining after deduplication.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts at another
    position, in the same or another document. All occurrences are removed, so no tie-breaking is
    needed, and duplicate rows are treated like any other repeat. Substrings never cross document
    boundaries. Spans are the maximal removed ranges, as byte offsets with exclusive ends. They may
    split a multibyte character, so ``kept_bytes`` is binary. Null text is treated as empty, texts
    of any length are searched in full, and other columns pass through unchanged.

    Args:
        docs_df: Documents with a ``text`` column.
        min_bytes: Minimum length of a substring that counts as a duplicate.
        group_pieces: Approximate maximum number of pieces per anchor in one shard. Does not affect
            the result.
    """
    texts_df = docs_df.select(*row_key(), _to_bytes("text").alias("text"))
    span_bounds_df = (
        _find_repeated_spans(texts_df, min_bytes, group_pieces)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select(
            *ROW_KEY,
            F.sort_array("spans.start").alias("starts"),
            F.sort_array("spans.end").alias("ends"),
        )
    )
    # Merge overlapping intervals. With starts and ends sorted independently, a new interval begins
    # wherever a start is greater than the previous end.
    merged_spans_df = span_bounds_df.selectExpr(
        *ROW_KEY,
        "filter(starts, (at, i) -> i = 0 OR at > ends[i - 1]) AS start",
        "filter(ends, (at, i) -> i + 1 = size(ends) OR starts[i + 1] > at) AS end",
    )

    def remove_spans(text: Column) -> Column:
        kept_slices = F.zip_with(
            F.concat(F.array(F.lit(0)), "end"),
            F.concat("start", F.array(F.length(text))),
            lambda start, end: _slice_text(text, start, end).cast("string"),
        )
        return F.coalesce(F.array_join(kept_slices, "").cast("binary"), text)

    return unpack_row(
        pack_and_join(docs_df, store(merged_spans_df, "removed-spans")),
        removed_spans=F.coalesce(F.arrays_zip("start", "end"), F.array()),
        kept_bytes=bind_once(_to_bytes("row.text"), remove_spans),
    )
