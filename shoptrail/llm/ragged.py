"""Ragged arrays: variable-length rows stored in flat arrays, for vectorised processing of a batch of texts."""

from collections.abc import Iterator
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

_MAX_CELLS_PER_CHUNK = 1 << 19


class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Split ``values`` into consecutive rows of the given sizes."""
        return cls(values, np.append(0, np.cumsum(sizes)))

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.per_value(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(len(self.values)) - self.per_value(self.offsets[:-1])

    def reduce(self, per_value: np.ndarray, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce ``per_value`` within each row using ``operation``. Empty rows reduce to 0."""
        non_empty = self.sizes > 0
        reduced = operation.reduceat(per_value, self.offsets[:-1][non_empty])
        totals = np.zeros(len(self), reduced.dtype)
        totals[non_empty] = reduced
        return totals

    def where(self, mask: np.ndarray) -> Self:
        """Keep only the values selected by ``mask``, preserving all rows."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> Self:
        """Select rows by index. Indices may repeat."""
        return self.of_sizes(
            self.values[concat_ranges(self.offsets[rows], self.sizes[rows])],
            self.sizes[rows],
        )

    def as_sets(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = run_starts(values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return type(self)(values, self.offsets).where(is_first)

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split the items into consecutive ``(start, end)`` spans, each weighing at most ``limit`` plus its last item."""
    starts = np.flatnonzero(run_starts((np.cumsum(weights) - weights) // limit))
    return pairwise([*starts.tolist(), len(weights)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every ``(i, j)`` with ``starts[i] <= j < ends[i]``, in chunks to bound memory use."""
    lengths = np.maximum(ends - starts, 0)
    for lo, hi in split_by_weight(lengths, _MAX_CELLS_PER_CHUNK):
        yield np.repeat(np.arange(lo, hi), lengths[lo:hi]), concat_ranges(
            starts[lo:hi], lengths[lo:hi]
        )
