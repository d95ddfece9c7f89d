"""Vectorised 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from cohort_audit.llm.ragged import RaggedArray, is_run_start, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace)
WHITESPACE_PUNCTUATION_TRANSLATION = _build_translation_table(
    string.whitespace + string.punctuation
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which defines a pseudorandom permutation of hashed values."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


@dataclass(frozen=True)
class HashedWords:
    """The words in a batch of texts: one row of ``hashes`` per text, plus word offsets into the flat byte buffer."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: RaggedArray, translation: bytes = WHITESPACE_TRANSLATION
    ) -> HashedWords:
        """Split UTF-8 texts on the separators in ``translation``, lowercase ASCII letters and hash each word."""
        size = len(texts.values)
        normalized = texts.values.tobytes().translate(translation) + bytes(8)
        in_word = np.frombuffer(normalized, np.uint8, size) != ord(" ")
        continues_word = np.zeros(size + 1, bool)
        continues_word[1:size] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            RaggedArray(
                _hash_spans(normalized, starts, ends),
                np.searchsorted(starts, texts.offsets),
            ),
            starts,
            ends,
        )

    def bounds(self, row: int, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the words in ``texts[row]``, relative to the start of that text."""
        row_slice = slice(*self.hashes.offsets[row : row + 2])
        return (
            self.starts[row_slice] - texts.offsets[row],
            self.ends[row_slice] - texts.offsets[row],
        )

    def shingles(self, width: int) -> RaggedArray:
        """Hash every window of ``width`` consecutive words, in order. Shorter texts produce no shingles."""
        word_hashes = self.hashes.values
        combined = word_hashes[: max(len(word_hashes) - width + 1, 0)].copy()
        for offset in range(1, width):
            combined *= MIX_MULTIPLIERS[1]
            combined += word_hashes[offset : offset + len(combined)]
        counts = np.maximum(self.hashes.lengths - width + 1, 0)
        return RaggedArray.of_lengths(
            mix64(combined[concat_ranges(self.hashes.offsets[:-1], counts)]), counts
        )

    def shingle_sets(self, width: int) -> RaggedArray:
        """Return each text's sorted, distinct shingles. A text with 1 to ``width - 1`` words forms a single shingle."""
        shingles = self.shingles(width)
        lengths = self.hashes.lengths
        short_rows = np.flatnonzero((lengths > 0) & (lengths < width))
        text_hashes = np.full(len(short_rows), GOLDEN_GAMMA)
        for i in range(width - 1):
            mask = lengths[short_rows] > i
            text_hashes[mask] = mix64(
                text_hashes[mask]
                + self.hashes.values[self.hashes.offsets[short_rows[mask]] + i]
            )
        values = np.insert(shingles.values, shingles.offsets[short_rows], text_hashes)
        multisets = RaggedArray.of_lengths(
            values, np.maximum(shingles.lengths, lengths > 0)
        )
        for row in range(len(multisets)):
            multisets[row].sort()
        distinct_indices = np.flatnonzero(is_run_start(values, multisets.rows))
        return RaggedArray(
            values[distinct_indices],
            np.searchsorted(distinct_indices, multisets.offsets),
        )


def _hash_spans(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks. ``padded`` must end with eight bytes of padding."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(long_spans), extra_chunks)
    chunks = (
        uint64_view[starts[span_ids] + offsets]
        & BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, span_ids, mix64(chunks + offsets.view(np.uint64) * MIX_MULTIPLIERS[0])
    )
    return hashes
