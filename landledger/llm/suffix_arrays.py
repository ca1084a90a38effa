"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np

from landledger.llm.arrays import sliding_uint64_view
from landledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_LANE_SIZE = 32


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a byte array and its inverse, the rank array.

    Uses prefix doubling (Larsson and Sadakane, 2007). A suffix's rank is the start index of its
    group, so fully sorted suffixes keep their rank. Each pass refines only the groups that are
    still tied, using the rank of the suffix that starts ``depth`` bytes later.
    """
    size, depth = len(data), 8
    suffix_array = np.arange(size)
    rank = np.empty(size, np.int64)
    unsorted_idx = np.arange(size)
    keys = sliding_uint64_view(data, ">")[:size].astype(np.uint64)
    while len(unsorted_idx):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[unsorted_idx][sort_order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        group_starts = np.maximum.accumulate(unsorted_idx * is_boundary[:-1])
        suffix_array[unsorted_idx], rank[suffixes] = suffixes, group_starts
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        unsorted_idx = unsorted_idx[tied]
        next_pos = suffixes[tied] + depth
        depth = 2 * depth
        # When the lookahead passes the end of the data, the shorter suffix sorts first.
        next_rank = np.where(
            next_pos < size, rank.take(next_pos, mode="clip"), size - 1 - next_pos
        )
        keys = (group_starts[tied] << 32) + next_rank
    return suffix_array, rank


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit`` bytes.

    The LCP decreases by at most one between consecutive text positions (Kasai et al., 2001), so
    each comparison resumes where the previous one stopped. The text is split into short lanes that
    are processed together as a vector, eight bytes per comparison.
    """
    size, words = len(data), sliding_uint64_view(data)
    predecessors = np.append(size, suffix_array)[rank]
    lcp = np.zeros(size, np.int64)
    match_len = np.zeros(size // _LANE_SIZE + 1, np.int64)
    for step in range(min(_LANE_SIZE, size)):
        pos = np.arange(step, size, _LANE_SIZE)
        prev_pos = predecessors[step::_LANE_SIZE]
        max_len = np.minimum(size - np.maximum(pos, prev_pos), limit)
        match_len = np.clip(match_len[: len(pos)] - 1, 0, max_len)
        lanes = np.flatnonzero(match_len < max_len)
        while len(lanes):
            offsets = match_len[lanes]
            diff_bits = words[pos[lanes] + offsets] ^ words[prev_pos[lanes] + offsets]
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            match_len[lanes] = np.minimum(offsets + equal_bytes, max_len[lanes])
            lanes = lanes[(equal_bytes == 8) & (offsets + 8 < max_len[lanes])]
        lcp[step::_LANE_SIZE] = match_len
    return lcp[suffix_array]
