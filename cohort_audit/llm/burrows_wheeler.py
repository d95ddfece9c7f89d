"""Find repeated fixed-length substrings in a block of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger (2013), capped at that length.
"""

from __future__ import annotations

import numpy as np

from cohort_audit.llm.ragged import RaggedArray, is_run_start, concat_ranges

# The sort key must fit two ranks and a position into 64 bits.
MAX_BLOCK_BYTES = (1 << 21) - 2


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first ``depth`` symbols. Input must end with a unique 0 sentinel."""
    size = len(symbols)
    position_bits = size.bit_length()
    ranks = symbols.astype(np.uint64)
    positions = np.arange(size, dtype=np.uint64)
    sorted_depth = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(sorted_depth, ranks_per_key * sorted_depth, sorted_depth):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        keys = np.sort(keys << position_bits | positions)
        suffix_array = (keys & (1 << position_bits) - 1).view(np.int64)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_run_start(keys >> position_bits))


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Level ``n`` holds the suffix array intervals for substrings of length ``n``. Each interval is extended backwards
    by every symbol in its BWT range. If an extension ends at an unvisited boundary, the LCP at that boundary is
    exactly ``n``. Only those extensions are carried to the next level.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    is_bucket_start = is_run_start(bwt[sort_order])
    lf_mapping, prev_occurrence, next_occurrence = (
        np.empty(size, np.int32) for _ in range(3)
    )
    lf_mapping[sort_order] = np.arange(size)
    prev_occurrence[sort_order] = np.where(is_bucket_start, -1, np.roll(sort_order, 1))
    next_occurrence[sort_order] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(sort_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(max_lcp):
        # LF-mapping a symbol's first and last occurrence in an interval gives the bounds of the extended interval.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = np.compress(
            prev_occurrence.take(rows) < np.repeat(starts, widths), rows
        )
        last_rows = np.compress(
            next_occurrence.take(rows) >= np.repeat(ends, widths), rows
        )
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        is_unvisited = lcp.take(ends) == max_lcp
        starts = np.compress(is_unvisited, starts)
        ends = np.compress(is_unvisited, ends)
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[:size]


def find_repeated_starts(
    segments: RaggedArray, segment_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the flat positions where a repeated substring of ``length`` bytes starts.

    Substrings cannot cross segment boundaries. ``segment_counts`` gives the number of occurrences of each segment.
    """
    if len(segments.values) > MAX_BLOCK_BYTES:
        raise ValueError(f"A block holds at most {MAX_BLOCK_BYTES} bytes")
    symbols = np.append(segments.values.astype(np.uint16) + 1, np.uint16(0))
    suffix_array = build_suffix_array(symbols, length)
    interval_ids = np.cumsum(
        build_lcp_array(symbols[suffix_array - 1], length) < length
    )

    num_substrings = np.maximum(segments.lengths - length + 1, 0)
    weights = np.zeros(len(symbols), np.uint8)
    weights[concat_ranges(segments.offsets[:-1], num_substrings)] = np.repeat(
        np.minimum(segment_counts, 2), num_substrings
    )
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = (np.bincount(interval_ids, weights[suffix_array]) > 1)[
        interval_ids
    ]
    return (is_repeated & (weights > 0))[:-1]
