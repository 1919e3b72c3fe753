"""NumPy utilities for vectorised operations on batches of rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows in a flat array, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype=np.uint8) -> "Ragged":
        """View a binary Arrow column as rows of `dtype` values. The column must have no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_rows(cls, values: np.ndarray, rows: np.ndarray, num_rows: int) -> "Ragged":
        """Group values by row index. `rows` must be sorted in ascending order."""
        return cls(values, np.searchsorted(rows, np.arange(num_rows + 1)))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of every value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each row's integer values."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Copy the given ranges of `values` into a new ragged array, one row per range."""
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        return self.excerpts(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of maximal runs of true values, split at row boundaries."""
        continues_run = np.zeros(len(self.values) + 1, bool)
        continues_run[1:-1] = self.values[1:] & self.values[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(self.values & ~continues_run[:-1])
        return starts, np.flatnonzero(self.values & ~continues_run[1:]) + 1

    def to_binary(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int64, copy=False)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(
    size: int, starts: np.ndarray, stops: np.ndarray, weights=1
) -> np.ndarray:
    """Return a mask of length `size`, true where the covering ranges have positive total weight."""
    deltas = np.zeros(size + 1, np.int32)
    weights = np.asarray(weights, np.int32)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, stops, weights)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def balanced_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices with at most `max_values` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset 0..len(data) as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def leading_bytes(windows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the first `num_bytes` bytes of each value from `uint64_windows` and zero the rest."""
    return windows & _LOW_BYTE_MASKS[np.clip(num_bytes, 0, 8)]
