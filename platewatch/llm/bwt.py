"""Column-wise construction of the Burrows-Wheeler transform and LCP array of a string collection.

See Bauer, Cox and Rosone, "Lightweight Algorithms for Constructing and Inverting the BWT of String
Collections", 2013, and Cox et al., "Lightweight LCP Construction for Very Large Collections of
Strings", 2016. Two files describe the suffixes inserted so far, in sorted order: one stores each
suffix's preceding symbol (BWT), the other the length of its longest common prefix with the previous
row (LCP). Each pass copies the files sequentially, inserts one more symbol per string and computes
the insert positions for the next pass. Only one block of each file is held in memory at a time.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem, SubTreeFileSystem

from platewatch.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# Sentinel prepended to every string. This byte never occurs in valid UTF-8.
BOUNDARY = 0xFF

_SYMBOLS = np.arange(BOUNDARY + 1, dtype=np.uint8)

_StreamPair = tuple[NativeFile, NativeFile]


class _Edits(NamedTuple):
    """Inserts and LCP updates for the next pass, sorted by output row.

    A nonzero cursor marks an insert of the suffix at that text offset. Updates have cursor 0.
    """

    rows: np.ndarray
    lcp: np.ndarray
    cursors: np.ndarray


def transform(
    strings: Ragged, max_lcp: int, scratch_dir: str, block_rows: int = 1 << 17
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (BWT, LCP) blocks for all suffixes of the strings, with LCP capped at `max_lcp`.

    Empty suffixes sort first, and equal suffixes are ordered by string index. Temporary files are
    written to a new folder under `scratch_dir`, which can be any URI that PyArrow can write to.
    """
    text = np.insert(strings.values, strings.offsets[:-1], BOUNDARY)
    lengths = strings.lengths
    ends = lengths_to_offsets(strings.lengths + 1)[1:]
    num_passes = lengths.max(initial=0) + 1
    lcp_type = np.min_scalar_type(max_lcp)

    with _temp_folder(scratch_dir) as temp_fs:
        # Create two empty input files for the first pass.
        for name in _file_names(0):
            temp_fs.open_output_stream(name).close()
        scanner, num_rows = _PassScanner(max_lcp), 0
        for pass_idx in range(num_passes):
            # Start shorter strings later so all finish together and the files stay small longer.
            is_starting = lengths == num_passes - 1 - pass_idx
            edits = scanner.edits(
                (ends * is_starting)[lengths >= num_passes - 1 - pass_idx], lcp_type
            )
            scanner, num_rows = _PassScanner(max_lcp), num_rows + np.count_nonzero(
                edits.cursors
            )
            with (
                _open_streams(temp_fs.open_input_stream, pass_idx) as sources,
                _open_streams(temp_fs.open_output_stream, pass_idx + 1) as (
                    bwt_file,
                    lcp_file,
                ),
            ):
                for start in range(0, num_rows, block_rows):
                    stop = min(start + block_rows, num_rows)
                    bwt, lcp, inserted_rows, cursors = _merge(
                        sources, edits, text, start, stop
                    )
                    bwt_file.write(bwt)
                    lcp_file.write(lcp)
                    scanner.add(bwt, lcp, inserted_rows, cursors)
            for name in _file_names(pass_idx):
                temp_fs.delete_file(name)

        with _open_streams(temp_fs.open_input_stream, num_passes) as sources:
            for start in range(0, num_rows, block_rows):
                yield _read_block(sources, min(block_rows, num_rows - start), lcp_type)


def find_repeated_suffixes(
    strings: Ragged, min_length: int, scratch_dir: str
) -> np.ndarray:
    """Return a mask of the positions whose next `min_length` symbols also occur elsewhere.

    Suffixes with a common prefix are adjacent in sorted order. Traversing the BWT backwards from
    the end of each string maps every position to its row, which recovers the suffix array.
    """
    bwt, lcp = map(np.concatenate, zip(*transform(strings, min_length, scratch_dir)))
    shares_prefix = lcp >= min_length
    shares_prefix[:-1] |= shares_prefix[1:].copy()
    lf_mapping = _last_to_first(bwt, len(strings))

    is_repeated = np.zeros(len(strings.values), bool)
    rows = np.argsort(strings.lengths)
    lengths = strings.lengths[rows]
    positions = strings.offsets[rows + 1]
    for num_finished in np.bincount(lengths)[:-1]:
        rows = lf_mapping[rows[num_finished:]]
        positions = positions[num_finished:] - 1
        is_repeated[positions] = shares_prefix[rows]
    return is_repeated


class _PassScanner:
    """Scans the blocks of one pass to compute the edits for the next.

    The n-th row with symbol c maps to the n-th suffix that starts with c (LF mapping). The LCP of
    that suffix is 1, for c itself, plus the minimum LCP since the previous row with c.
    """

    def __init__(self, max_lcp: int):
        self._max_lcp = max_lcp
        self._seen = np.zeros(BOUNDARY, np.int64)
        # Minimum LCP since each symbol's last occurrence, or -1 if it hasn't occurred yet.
        self._least = np.full(BOUNDARY, -1)
        self._found = [(_SYMBOLS[:0], *np.zeros((3, 0), np.int64))]

    def add(
        self,
        bwt: np.ndarray,
        lcp: np.ndarray,
        inserted_rows: np.ndarray,
        cursors: np.ndarray,
    ) -> None:
        symbol_order = np.argsort(bwt, kind="stable")
        bounds = np.searchsorted(bwt, _SYMBOLS, sorter=symbol_order)
        block_symbols = np.flatnonzero(np.diff(bounds))

        # An insert also affects the next row with the same symbol, which may be in a later block,
        # so always recompute the first row of each symbol in a block.
        is_inserted = np.zeros(len(bwt), bool)
        is_inserted[inserted_rows] = True
        needs_update = is_inserted.take(symbol_order[: bounds[-1]])
        needs_update[1:] |= needs_update[:-1].copy()
        needs_update[bounds[block_symbols]] = True
        update_idx = np.flatnonzero(needs_update)

        rows = symbol_order[update_idx]
        symbols = bwt[rows]
        ranks = update_idx - bounds[symbols]
        min_lcp = _range_minima(
            lcp, np.where(ranks, symbol_order[update_idx - 1] + 1, 0), rows + 1
        )
        min_lcp = np.where(ranks, min_lcp, np.minimum(min_lcp, self._least[symbols]))
        next_cursors = np.zeros(len(rows), np.int64)
        is_new = is_inserted[rows]
        next_cursors[is_new] = cursors[np.searchsorted(inserted_rows, rows[is_new])] - 1
        self._found.append(
            (symbols, self._seen[symbols] + ranks, min_lcp + 1, next_cursors)
        )

        tail_starts = symbol_order[bounds[block_symbols + 1] - 1] + 1
        self._least = np.minimum(self._least, lcp.min())
        self._least[block_symbols] = _range_minima(
            lcp, tail_starts, np.full(len(block_symbols), len(lcp))
        )
        self._seen += np.diff(bounds)

    def edits(self, empty_suffixes: np.ndarray, lcp_type: np.dtype) -> _Edits:
        """Return the edits for the next pass.

        `empty_suffixes` holds a cursor for each string that starts in that pass, and 0 for each
        string that started earlier.
        """
        symbols, ranks, lcp, cursors = map(np.concatenate, zip(*self._found))
        rows = len(empty_suffixes) + lengths_to_offsets(self._seen)[symbols] + ranks
        order = np.argsort(symbols, kind="stable")
        new_string_rows = np.flatnonzero(empty_suffixes)
        lcp = np.append(
            np.zeros_like(new_string_rows), np.minimum(lcp[order], self._max_lcp)
        )
        cursors = np.append(empty_suffixes[new_string_rows], cursors[order])
        return _Edits(
            np.append(new_string_rows, rows[order]), lcp.astype(lcp_type), cursors
        )


def _merge(
    sources: _StreamPair, edits: _Edits, text: np.ndarray, start: int, stop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Apply the edits to one block and return its BWT, LCP, inserted rows and their cursors."""
    edit_slice = slice(*np.searchsorted(edits.rows, [start, stop]))
    rows = edits.rows[edit_slice] - start
    cursors = edits.cursors[edit_slice]
    inserted_rows = rows[cursors > 0]
    cursors = cursors[cursors > 0]
    copy_mask = np.ones(stop - start, bool)
    copy_mask[inserted_rows] = False

    bwt = np.empty(len(copy_mask), np.uint8)
    lcp = np.empty(len(copy_mask), edits.lcp.dtype)
    bwt[copy_mask], lcp[copy_mask] = _read_block(
        sources, len(copy_mask) - len(inserted_rows), lcp.dtype
    )
    bwt[inserted_rows], lcp[rows] = text[cursors - 1], edits.lcp[edit_slice]
    return bwt, lcp, inserted_rows, cursors


def _read_block(
    sources: _StreamPair, num_rows: int, lcp_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bwt_file, lcp_file = sources
    bwt = np.frombuffer(bwt_file.read(num_rows), np.uint8)
    return bwt, np.frombuffer(lcp_file.read(num_rows * lcp_type.itemsize), lcp_type)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range. Empty ranges are only allowed at the end of `values`."""
    values = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    # Reverse the ranges: `reduceat` also reduces from each stop to the next start if that is later.
    bounds = np.column_stack([starts, stops])[::-1].ravel()
    return np.minimum.reduceat(values, bounds)[::2][::-1].astype(np.int64)


def _last_to_first(
    bwt: np.ndarray, num_strings: int, block_rows: int = 1 << 17
) -> np.ndarray:
    """Compute the LF mapping from each row to the row of the suffix that is one symbol longer."""
    blocks = [
        slice(start, start + block_rows) for start in range(0, len(bwt), block_rows)
    ]
    counts = [np.bincount(bwt[block], minlength=len(_SYMBOLS)) for block in blocks]
    next_rows = num_strings + lengths_to_offsets(sum(counts))[:-1]
    lf_mapping = np.empty(len(bwt), np.uint32)
    for block, count in zip(blocks, counts):
        lf_mapping[block][np.argsort(bwt[block], kind="stable")] = concat_ranges(
            next_rows, count
        )
        next_rows += count
    return lf_mapping


def _file_names(number: int) -> tuple[str, str]:
    return f"{number}.bwt", f"{number}.lcp"


@contextmanager
def _open_streams(
    open_stream: Callable[[str], NativeFile], number: int
) -> Iterator[_StreamPair]:
    bwt_name, lcp_name = _file_names(number)
    with open_stream(bwt_name) as bwt_file, open_stream(lcp_name) as lcp_file:
        yield bwt_file, lcp_file


@contextmanager
def _temp_folder(parent: str) -> Iterator[FileSystem]:
    """Create a temporary folder unique to this task attempt and delete it on exit."""
    file_system, path = FileSystem.from_uri(parent)
    folder = f"{path}/{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    try:
        yield SubTreeFileSystem(folder, file_system)
    finally:
        file_system.delete_dir(folder)
