"""Vectorized NumPy helpers for ragged arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers."""
    return mix64(
        first.astype(np.uint64, copy=False) * GOLDEN_GAMMA
        + second.astype(np.uint64, copy=False)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def repeat_indices(sizes: np.ndarray) -> np.ndarray:
    """Repeat each index `i` exactly `sizes[i]` times."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split items into consecutive slices with total weight up to `max_weight`. Oversized items get their own slice."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def range_pairs(
    starts: np.ndarray, sizes: np.ndarray, batch_size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each index with every value in its range, yielding the pairs in bounded batches."""
    for batch in slices_by_weight(sizes, batch_size):
        yield repeat_indices(sizes[batch]) + batch.start, concat_ranges(
            starts[batch], sizes[batch]
        )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each target in a sorted array, and a mask of the targets that were found."""
    if not len(sorted_values):
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def sliding_reduce(values: np.ndarray, window_size: int, merge) -> np.ndarray:
    """Reduce each sliding window of `window_size` values by doubling. `merge` must handle overlapping windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size = current_size + step
    return values


@dataclass(frozen=True)
class Ragged:
    """Ragged array in which row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        return cls.of_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 because Spark longs are signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets, values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return repeat_indices(self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return concat_ranges(0, self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[row_indices]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def part(self, start: np.ndarray | int, end: np.ndarray) -> "Ragged":
        """Return `row[start:end]` for every row."""
        sizes = np.maximum(np.minimum(end, self.sizes) - start, 0)
        return Ragged.of_sizes(
            self.values[concat_ranges(self.offsets[:-1] + start, sizes)], sizes
        )

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values`, which must align with `self.values`, by row. Empty rows reduce to zero."""
        non_empty_rows = np.flatnonzero(self.sizes)
        reduced = ufunc.reduceat(values, self.offsets[non_empty_rows])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty_rows] = reduced
        return result


def lists_by_row(row_indices: np.ndarray, count: int, **fields: np.ndarray) -> pa.Array:
    """Group records into `count` lists of structs, one per row. Records must be sorted by row index."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(count + 1)), records
    )
