"""Suffix arrays and longest common prefix (LCP) arrays for text that fits in a single task."""

import numpy as np

from tagtally.llm.kernels.batches import sliding_8byte_windows

# Kasai's algorithm is vectorized over lanes of this many text positions, processed in lockstep.
_LANE = 48


def build_suffix_array(text: bytes) -> np.ndarray:
    """Build the suffix array of ``text`` using Larsson-Sadakane prefix doubling.

    Suffixes are initially sorted by their first eight bytes. A suffix's rank is the start index of
    its group of ties. Each pass sorts only the groups that still have ties, by the rank of the
    suffix that starts ``depth`` bytes later, which doubles the depth.
    """
    size = len(text)
    suffix_array = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    indices = suffixes = np.arange(size, dtype=np.int32)
    keys = sliding_8byte_windows(text, ">u8")[:size].astype(np.uint64)
    depth = 8
    while len(indices):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_starts = np.maximum.accumulate(np.where(is_boundary[:-1], indices, 0))
        suffix_array[indices], rank[suffixes] = suffixes, group_starts

        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        indices, suffixes = indices[tied], suffixes[tied]
        # Suffixes that end within the current depth sort before the others, shortest first.
        next_pos = suffixes.astype(np.int64) + depth
        secondary_keys = np.where(
            next_pos < size,
            rank.take(next_pos, mode="clip") + size + 1,
            size - suffixes,
        )
        keys = group_starts[tied].astype(np.int64) << 32 | secondary_keys
        depth = 2 * depth
    return suffix_array


def build_lcp_array(text: bytes, suffix_array: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffix_array``, capped at ``max_lcp``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one byte from one suffix to the
    next, so each comparison resumes from that lower bound.
    """
    size = len(text)
    words = np.ascontiguousarray(sliding_8byte_windows(text))
    predecessors = np.full(size, size, np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int32)
    lower_bounds = np.zeros(-(-size // _LANE), np.int64)
    for step in range(min(_LANE, size)):
        suffixes = np.arange(step, size, _LANE)
        prev_suffixes = predecessors[step::_LANE]
        upper_bounds = np.minimum(size - np.maximum(suffixes, prev_suffixes), max_lcp)
        lengths = np.minimum(lower_bounds[: len(suffixes)], upper_bounds)
        active_lanes = np.arange(len(suffixes))
        while len(active_lanes):
            matched = lengths[active_lanes]
            diff_bits = (
                words[suffixes[active_lanes] + matched]
                ^ words[prev_suffixes[active_lanes] + matched]
            )
            matched += np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            lengths[active_lanes] = matched
            active_lanes = active_lanes[
                (diff_bits == 0) & (matched < upper_bounds[active_lanes])
            ]
        lcp[step::_LANE] = lengths = np.minimum(lengths, upper_bounds)
        lower_bounds = np.maximum(lengths - 1, 0)
    return lcp[suffix_array]
