"""Variable-length rows stored in one flat NumPy array, so that a task can vectorize over many texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build one row of bytes per text. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each flat position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a run in which all columns are constant."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. For integers, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the first index of each target in an ascending array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.r_[True, has_gap]], ends[np.r_[has_gap, True]]


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop
