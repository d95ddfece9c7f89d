"""Compute MinHash signatures for all passages of a text at once using compact windows (Feng and Deng, 2021).

In the Cartesian tree of a text's token hashes, a node at ``centre`` that spans ``[left, right)`` is a compact window:
every passage inside the span that includes the centre has the centre's hash as its MinHash. For ``n`` tokens, only
about ``2n / t`` windows span ``t`` or more tokens, and each passage of at least ``t`` tokens belongs to exactly one.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohort_audit.llm.ragged import RaggedArray, distinct, find_sorted, concat_ranges
from cohort_audit.llm.shingles import mix64

# Break ties between equal tokens by position times this odd constant to keep the tree shallow for repetitive text.
TIE_BREAK_MULTIPLIER = 0x9E3779B1
TIE_BREAK_INVERSE = pow(TIE_BREAK_MULTIPLIER, -1, 2**32)


def compact_windows(
    tokens: RaggedArray, multiplier: np.uint64, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flat ``left``, ``centre`` and ``right`` positions of nodes covering at least ``span`` tokens, in text order.

    The trees for all texts are built together, top-down, one level at a time.
    """
    keys = np.zeros(len(tokens.values) + 1, np.uint64)
    positions = concat_ranges(np.zeros(len(tokens), np.int64), tokens.lengths).astype(
        np.uint32
    )
    keys[:-1] = tokens.values * multiplier >> 32 << 32 | positions * np.uint32(
        TIE_BREAK_MULTIPLIER
    )
    bounds = np.column_stack([tokens.offsets[:-1], tokens.offsets[1:]])
    levels = [np.empty((0, 3), np.int64)]
    while len(bounds := bounds[bounds[:, 1] - bounds[:, 0] >= span]):
        min_keys = np.minimum.reduceat(keys[: bounds[-1, 1] + 1], bounds.ravel())[::2]
        centres = tokens.offsets[tokens.row_at(bounds[:, 0])] + min_keys.astype(
            np.uint32
        ) * np.uint32(TIE_BREAK_INVERSE)
        levels.append(np.column_stack([bounds[:, 0], centres, bounds[:, 1]]))
        bounds = np.column_stack(
            [bounds[:, 0], centres, centres + 1, bounds[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(levels)
    return tuple(nodes[np.argsort(nodes[:, 1])].T)


def signature_runs(
    tokens: RaggedArray, multipliers: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of consecutive ``span``-token passages that share a MinHash for every multiplier.

    This is an interval join of each hash function's compact windows. Returns each run's signature and the flat
    start positions of its first and last passages. A run contains at most ``span`` passages.
    """
    windows = []
    for multiplier in multipliers:
        left, centre, right = compact_windows(tokens, multiplier, span)
        windows.append(
            (
                np.maximum(left, centre - span + 1),
                np.minimum(centre, right - span),
                tokens.values[centre],
            )
        )
    first_starts = distinct(np.concatenate([first for first, _, _ in windows]))
    last_starts = np.full(len(first_starts), len(tokens.values))
    signatures = np.full(len(first_starts), multipliers[0])
    for first, last, min_hash in windows:
        window_indices = np.searchsorted(first, first_starts, "right") - 1
        last_starts = np.minimum(last_starts, last[window_indices])
        signatures = mix64(signatures + min_hash[window_indices])
    return signatures.view(np.int64), first_starts, last_starts


def passage_digests(tokens: RaggedArray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-independent 64-bit hash and the flat start position of every ``span``-token passage."""
    starts = concat_ranges(
        tokens.offsets[:-1], np.maximum(tokens.lengths - span + 1, 0)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens.values))
    return (prefix_sums[starts + span] - prefix_sums[starts]).view(np.int64), starts


def find_similar_passages(
    tokens: np.ndarray,
    source: np.ndarray,
    span: int,
    threshold: Fraction,
    source_limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find ``span``-token passages whose exact Jaccard similarity to a ``source`` passage is at least ``threshold``.

    Token ``i`` can only match the first ``source_limits[i]`` source tokens, which are the ones that precede it. Each
    passage is aligned to the source at the most common shift between matching tokens, then at the shifts of its own
    first, middle and last shared tokens. Returns each verified passage's start, and first and last shared positions.
    """
    vocabulary, first_positions = np.unique(source, return_index=True)
    vocab_indices = find_sorted(vocabulary, tokens)
    shared_positions = np.flatnonzero(
        (vocab_indices >= 0) & (first_positions[vocab_indices] < source_limits)
    )
    max_source_starts = source_limits[: len(tokens) - span + 1] - span
    unmatched_counts = np.zeros(len(tokens) + 1, np.int64)
    unmatched_counts[np.unique(tokens, return_index=True)[1] + 1] = 1
    unmatched_counts[shared_positions + 1] = 0
    unmatched_counts = np.cumsum(unmatched_counts)
    candidates = np.flatnonzero(
        (
            unmatched_counts[span:] - unmatched_counts[:-span]
            <= int((1 - threshold) * span)
        )
        & (max_source_starts >= 0)
    )
    if not len(candidates) or not len(shared_positions):
        return shared_positions[:0], shared_positions[:0], shared_positions[:0]

    shifts = first_positions[vocab_indices[shared_positions]] - shared_positions
    most_common_shift = np.bincount(shifts + len(tokens)).argmax() - len(tokens)
    passages = sliding_window_view(tokens, span)
    source_passages = sliding_window_view(source, span)
    verified_starts = []
    for probe in (None, 0, span // 2, span - 1):
        shift = (
            most_common_shift
            if probe is None
            else shifts.take(
                np.searchsorted(shared_positions, candidates + probe), mode="clip"
            )
        )
        is_similar = _meets_jaccard_threshold(
            passages[candidates],
            source_passages[
                np.clip(candidates + shift, 0, max_source_starts[candidates])
            ],
            threshold,
        )
        verified_starts.append(candidates[is_similar])
        if not len(candidates := candidates[~is_similar]):
            break
    starts = np.concatenate(verified_starts)
    return (
        starts,
        shared_positions[np.searchsorted(shared_positions, starts)],
        shared_positions[np.searchsorted(shared_positions, starts + span) - 1],
    )


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the row-wise Jaccard similarity of two matrices is at least ``threshold``."""
    is_similar = (left == right).all(axis=1)
    left = left[~is_similar]
    right = right[~is_similar]
    union_size = _count_distinct(np.hstack([left, right]))
    intersection_size = _count_distinct(left) + _count_distinct(right) - union_size
    is_similar[~is_similar] = (
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    )
    return is_similar


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows)
    return 1 + (sorted_rows[:, 1:] != sorted_rows[:, :-1]).sum(axis=1)
