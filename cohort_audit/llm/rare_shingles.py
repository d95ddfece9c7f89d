"""Exact Jaccard similarity search over passages using prefix filtering (Xiao et al., 2008).

When tokens are sorted globally by ascending frequency, two similar passages must share a token in their prefixes.
Only passages that share a prefix token need to be compared, and those with too many unique tokens can be pruned.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from cohort_audit.llm.ragged import is_run_start, concat_ranges

# Batch sizes: the number of query passages and earlier source passages compared in one step.
PASSAGES_PER_STEP, SOURCES_PER_STEP = 1024, 128


def min_set_sizes(tokens: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Return, per token, the minimum distinct-token count of the passages at ``starts`` that cover it, or 0 if none."""
    order = np.argsort(tokens, kind="stable")
    repeats = np.flatnonzero(
        (tokens[order[1:]] == tokens[order[:-1]]) & (np.diff(order) < span)
    )
    sizes = (
        span
        - _coverage_counts(
            np.maximum(order[repeats + 1] - span + 1, 0),
            order[repeats] + 1,
            len(tokens),
        )[starts]
    )
    min_sizes = np.where(
        _coverage_counts(starts, starts + span, len(tokens)) > 0, span, 0
    )
    starts = starts[sizes < span]
    sizes = sizes[sizes < span]
    for offset in range(span):
        min_sizes[starts + offset] = np.minimum(min_sizes[starts + offset], sizes)
    return min_sizes


def prefix_tokens(
    tokens: np.ndarray,
    counts: np.ndarray,
    min_sizes: np.ndarray,
    starts: np.ndarray,
    span: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (prefix token, index into ``starts``) pairs, grouped by token.

    Similar, non-overlapping passages share at least one prefix token. ``counts`` and ``min_sizes`` (from
    :func:`min_set_sizes`) are per-token statistics over all passages being searched.
    """
    unique_cumsum = np.append(0, np.cumsum(counts == 1))
    candidates = np.flatnonzero(
        unique_cumsum[starts + span] - unique_cumsum[starts]
        <= int((1 - threshold) * span)
    )
    covered = np.flatnonzero(
        _coverage_counts(starts[candidates], starts[candidates] + span, len(tokens))
    )
    order = covered[np.lexsort((tokens[covered], counts[covered]))]
    is_first = is_run_start(tokens[order])
    ranks = np.zeros(len(tokens), np.int32)
    ranks[order] = np.cumsum(is_first) - 1
    position_by_rank = order[is_first]
    pairs = [np.empty(0, np.int64)]
    for batch in np.split(
        candidates, range(PASSAGES_PER_STEP, len(candidates), PASSAGES_PER_STEP)
    ):
        sorted_ranks, is_distinct = _sort_and_mark_distinct(
            ranks[starts[batch, None] + np.arange(span)]
        )
        sizes = is_distinct.sum(axis=1)
        num_rarer = np.cumsum(is_distinct, axis=1) - 1
        rows, columns = np.nonzero(
            is_distinct
            & _meets_threshold(sizes[:, None] - num_rarer, sizes[:, None], threshold)
        )
        positions = position_by_rank[sorted_ranks[rows, columns]]
        skipped = num_rarer[rows, columns]
        # If this is the first shared token, the union contains the other passage plus this one's rarer tokens.
        mask = (counts[positions] > 1) & _meets_threshold(
            sizes[rows] - skipped, min_sizes[positions] + skipped, threshold
        )
        pairs.append(positions[mask] << 32 | batch[rows[mask]])
    sorted_pairs = np.sort(np.concatenate(pairs))
    return tokens[sorted_pairs >> 32], sorted_pairs % 2**32


def split_long_runs(
    is_start: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run marked by ``is_start``, splitting runs longer than ``max_length``."""
    lengths = np.diff(np.flatnonzero(is_start), append=len(is_start))
    starts = np.flatnonzero(
        concat_ranges(np.zeros_like(lengths), lengths) % max_length == 0
    )
    return starts, np.diff(starts, append=len(is_start))


def find_earlier_matches(
    tokens: np.ndarray,
    starts: np.ndarray,
    queries: np.ndarray,
    num_earlier: np.ndarray,
    span: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare passage ``queries[i]`` with the first ``num_earlier[i]`` passages at ``starts`` until one is similar.

    Returns the indices of the matched passages and the offsets of the first and last shared token in each.
    """
    vocabulary, token_ids = np.unique(tokens, return_inverse=True)
    token_ids = token_ids.astype(np.int32)[starts[:, None] + np.arange(span)]
    sorted_ids, is_distinct = _sort_and_mark_distinct(token_ids)
    token_sets = np.where(is_distinct, sorted_ids, len(vocabulary))
    sizes = is_distinct.sum(axis=1)
    count_dtype = np.min_scalar_type(2 * span)
    # Minimum overlap for two sets to meet the threshold, indexed by the sum of their sizes.
    totals = np.arange(2 * span + 1)
    sizes = sizes.astype(count_dtype)
    min_overlap = (
        -(
            -totals
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
    ).astype(count_dtype)
    matches = [np.empty((3, 0), np.int64)]
    limits = num_earlier.copy()
    for source_start in range(0, len(starts), SOURCES_PER_STEP):
        if not len(pending := np.flatnonzero(limits > source_start)):
            break
        sources = np.arange(
            source_start, min(source_start + SOURCES_PER_STEP, limits.max())
        )
        membership = np.zeros((len(vocabulary) + 1, len(sources)), np.uint8)
        membership[sorted_ids[sources], sources[:, None] - source_start] = 1
        for batch_start in range(0, len(pending), PASSAGES_PER_STEP):
            batch = pending[batch_start : batch_start + PASSAGES_PER_STEP]
            overlaps = membership[token_sets[queries[batch]].T].sum(
                axis=0, dtype=count_dtype
            )
            may_match = (
                overlaps.max(axis=1)
                >= min_overlap[sizes[queries[batch]] + sizes[sources].min()]
            )
            batch, rows = batch[may_match], queries[batch[may_match]]
            similar = (
                overlaps[may_match] >= min_overlap[sizes[rows, None] + sizes[sources]]
            ) & (sources < limits[batch, None])
            matched = similar.any(axis=1)
            shared = membership[
                token_ids[rows[matched]], similar[matched].argmax(axis=1)[:, None]
            ]
            matches.append(
                [
                    rows[matched],
                    shared.argmax(axis=1),
                    span - 1 - shared[:, ::-1].argmax(axis=1),
                ]
            )
            limits[batch[matched]] = 0
    return tuple(np.hstack(matches))


def _sort_and_mark_distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row sorted ascending, with a mask marking the first occurrence of each value."""
    sorted_rows = np.sort(rows)
    is_distinct = np.ones(rows.shape, bool)
    is_distinct[:, 1:] = sorted_rows[:, 1:] != sorted_rows[:, :-1]
    return sorted_rows, is_distinct


def _meets_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return intersection * threshold.denominator >= union * threshold.numerator


def _coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each position below ``size``."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    )[:size]
