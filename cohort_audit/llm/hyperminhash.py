"""HyperMinHash sketches (Yu and Weber, 2020) of sets of 64-bit hashes.

The top bits of a hash select one of ``BUCKETS``. Each bucket stores its minimum hash in a 16-bit register: six bits
for the number of leading zeros, and the ten bits after the first set bit. A register of 0 marks an empty bucket.
"""

from __future__ import annotations

import math

import numpy as np

from cohort_audit.llm.ragged import RaggedArray, is_run_start
from cohort_audit.llm.shingles import odd_multipliers

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Maximum acceptable probability that two sets exactly at the similarity threshold share no band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Pairs whose estimate is up to this many standard errors below the threshold are still verified.
STANDARD_ERROR_TOLERANCE = 5


def build_sketches(sets: RaggedArray) -> np.ndarray:
    """Build one row of registers per set. Each set must be sorted in ascending order."""
    rows = sets.rows
    buckets = sets.values >> (64 - BUCKET_BITS)
    is_min = is_run_start(rows, buckets)
    # A double represents the 53 bits after the bucket exactly, and its exponent gives their leading zero count.
    fraction, exponent = np.frexp(
        ((sets.values[is_min] << BUCKET_BITS) >> 11 | 1).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(sets), BUCKETS), np.uint16)
    registers[rows[is_min], buckets[is_min]] = (
        54 - exponent
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float) -> int:
    """Return the largest band width, in registers, that meets ``MAX_FALSE_NEGATIVE_RATE`` at ``threshold``."""
    valid_widths = (
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


class LshBandHasher:
    """Hashes bands of registers so that similar sets collide in at least one band with high probability.

    Densification (Shrivastava, 2017) fills each empty bucket from the first non-empty one in its fixed random probe
    order. Small sets therefore get the same recall as large ones, and do not collide just by sharing empty buckets.
    """

    def __init__(self, threshold: float):
        self.width = choose_band_width(threshold)
        self.bands = BUCKETS // self.width
        self.lenders = (
            odd_multipliers(BUCKETS**2)
            .reshape(BUCKETS, BUCKETS)
            .argsort()
            .astype(np.uint8)
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one row of band keys per sketch."""
        source_buckets = np.tile(np.arange(BUCKETS), (len(registers), 1))
        rows, buckets = np.nonzero(
            (registers == 0) & registers.any(axis=1, keepdims=True)
        )
        num_probed = 0
        while len(rows):
            probes = self.lenders[buckets, num_probed : 2 * num_probed + 1]
            non_empty = registers[rows[:, None], probes] != 0
            resolved = non_empty.any(axis=1)
            source_buckets[rows[resolved], buckets[resolved]] = probes[
                resolved, non_empty[resolved].argmax(axis=1)
            ]
            rows = rows[~resolved]
            buckets = buckets[~resolved]
            num_probed = 2 * num_probed + 1
        values = (
            source_buckets << 16 | np.take_along_axis(registers, source_buckets, axis=1)
        ).view(np.uint64)
        terms = (values * odd_multipliers(BUCKETS))[:, : self.bands * self.width]
        return (
            terms.reshape(len(registers), self.bands, self.width)
            .sum(axis=2)
            .view(np.int64)
        )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of random register collisions between two disjoint sets.

    A bucket's minimum is approximately exponential, with its load as the rate. Near a value ``v``, a register covers
    an interval of ``v / (2 ln 2) / 2**MANTISSA_BITS`` on average. The result is the integral of their product.
    """
    load = size / BUCKETS
    other_load = other_sizes / BUCKETS
    total_load = load + other_load
    overlap = (
        load * other_load / total_load**2 * (1 - np.exp(-total_load) * (1 + total_load))
    )
    return BUCKETS * overlap / (2 * math.log(2)) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates of a non-empty set against others, and the bucket counts used."""
    num_used = np.count_nonzero(other_registers | registers, axis=1)
    num_matches = np.count_nonzero(other_registers == registers, axis=1) - (
        BUCKETS - num_used
    )
    return (num_matches - expected_collisions(size, other_sizes)) / num_used, num_used


def may_meet_threshold(
    threshold: float, estimates: np.ndarray, num_used: np.ndarray
) -> np.ndarray:
    """Return whether the true similarity could meet ``threshold``, allowing for sampling error plus one register."""
    return (
        estimates
        >= threshold
        - STANDARD_ERROR_TOLERANCE * np.sqrt(threshold * (1 - threshold) / num_used)
        - 1 / num_used
    )
