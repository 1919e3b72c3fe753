"""Anchor selection by winnowing, which guarantees that identical windows get the same anchor.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003.
The units of a row may be bytes or word fingerprints.
"""

from collections.abc import Callable

import numpy as np
import xxhash

from platewatch.llm.arrays import Ragged, group_offsets

# Number of windows processed per chunk, chosen so the working arrays fit in the CPU cache.
_STRETCH = 1 << 15


def winnow(
    rows: Ragged, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the sliding windows of each row into runs that share an anchor.

    A window's anchor is its minimum-hash span of `anchor_size` units; ties go to the leftmost.
    Returns each run's start position, window count and anchor position.
    """
    empty = np.zeros(0, np.int64)
    run_starts, anchor_starts = [empty], [empty]
    n_windows = len(rows.values) - window_size + 1
    boundaries = np.union1d(rows.offsets, rows.offsets - window_size + 1)
    for start in range(0, n_windows, _STRETCH):
        chunk_anchors = _window_min_hashes(
            rows.values[start : start + _STRETCH + window_size - 1],
            window_size,
            anchor_size,
        )
        local_boundaries = (
            boundaries[
                slice(*np.searchsorted(boundaries, [start, start + len(chunk_anchors)]))
            ]
            - start
        )
        split_points = np.union1d(group_offsets(chunk_anchors)[:-1], local_boundaries)
        run_starts.append(split_points + start)
        anchor_starts.append(chunk_anchors[split_points].astype(np.int64) + start)

    run_starts = np.concatenate(run_starts)
    anchor_starts = np.concatenate(anchor_starts)
    row_idx = rows.row_at(run_starts)
    fits_in_row = run_starts + window_size <= rows.offsets[row_idx + 1]
    group_starts = group_offsets(anchor_starts, row_idx, fits_in_row)[:-1]
    run_starts = run_starts[group_starts]
    anchor_starts = anchor_starts[group_starts]
    fits_in_row = fits_in_row[group_starts]
    return (
        run_starts[fits_in_row],
        np.diff(run_starts, append=n_windows)[fits_in_row],
        anchor_starts[fits_in_row],
    )


def fingerprints(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a signed 64-bit hash of each slice of `values` given by `starts` and `lengths`."""
    raw_bytes = values.tobytes()
    item_size = values.itemsize
    hash_fn = xxhash.xxh3_64_digest
    bounds = zip(
        (starts * item_size).tolist(), ((starts + lengths) * item_size).tolist()
    )
    return np.frombuffer(
        b"".join([hash_fn(raw_bytes[start:stop]) for start, stop in bounds]), np.int64
    )


def _window_min_hashes(
    values: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left ^ (left >> 15)) * 0x9E3779B1 + right) * 0x85EBCA6B

    hashes = _sliding_reduce(values.astype(np.uint32), anchor_size, combine_hashes)
    sort_keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    return _sliding_reduce(sort_keys, window_size - anchor_size + 1, np.minimum).astype(
        np.uint32
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values
