"""Ragged arrays backed by flat NumPy arrays, with conversions to and from Arrow."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive list, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most ``limit``, or one oversized item."""
    prefix_sums, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values into well-distributed hashes with the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Lists(NamedTuple):
    """A ragged array in which list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: type = np.uint8) -> "Lists":
        """Create a zero-copy view of a string or binary column as packed ``dtype`` values."""
        _, offsets, data = column.buffers()
        is_large = column.type in (pa.large_string(), pa.large_binary())
        bounds = np.frombuffer(
            offsets, "<i8" if is_large else "<i4", column.offset + len(column) + 1
        )
        bounds = bounds[column.offset :].astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.ListArray) -> "Lists":
        """Convert an Arrow list array, which must not contain nulls."""
        bounds = column.offsets.to_numpy().astype(np.int64)
        return cls(column.flatten().to_numpy(), bounds - bounds[0])

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the lists as views."""
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def part(self, list_slice: slice) -> "Lists":
        """Return a contiguous slice of the lists without copying their values."""
        bounds = self.offsets[list_slice.start : list_slice.stop + 1]
        return Lists(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def take(self, indices: np.ndarray) -> "Lists":
        """Select the lists at ``indices``, which may contain duplicates."""
        sizes = self.sizes[indices]
        return Lists(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list using a boolean ``mask`` over the flat values."""
        positions = np.flatnonzero(mask)
        return Lists(self.values[positions], np.searchsorted(positions, self.offsets))

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array with one packed list per element."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
