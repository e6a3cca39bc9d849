"""Ragged arrays stored as flat values and offsets, so that tasks can be vectorised."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the lists at ``indices``, which may contain duplicates."""
        sizes = self.sizes[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def joined(self, indices: "Ragged") -> "Ragged":
        """For each list of row indices, concatenate the lists at those rows."""
        selected = self.take(indices.values)
        return Ragged(selected.values, selected.offsets[indices.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each list, modulo 2**64."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def count_values_per_list(lists: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (list index, distinct value, count) arrays. Sorts each list in place."""
    bounds = lists.offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        lists.values[start:end].sort()
    list_idx = parent_indices(lists.sizes)
    runs = run_offsets(list_idx, lists.values)
    return list_idx[runs[:-1]], lists.values[runs[:-1]], np.diff(runs)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices with a total weight of at most ``limit``.

    A row that exceeds the limit gets its own slice.
    """
    prefix_sums = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        max_end = (
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1
        )
        end = max(max_end, start + 1)
        yield slice(start, end)
        start = end


def coalesce_batches(
    batches: Iterable[tuple[np.ndarray, ...]], target_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Coalesce small columnar batches into batches of about ``target_rows`` rows."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered >= target_rows:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively using the SplitMix64 finaliser."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)
