"""Wu-Manber multi-pattern matching over bytes.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching", 1994. A window as long as the
shortest pattern slides over the text. A shift table maps the window's suffix block to the distance
it can advance without skipping a match. When the shift is zero, the block's hash selects a bucket
of candidate patterns, which are verified against the text.
"""

import numpy as np

from platewatch.llm.arrays import (
    Ragged,
    balanced_slices,
    leading_bytes,
    uint64_windows,
    lengths_to_offsets,
)

# Patterns are grouped by length so that short patterns don't limit the shifts of long ones.
_LENGTH_CLASSES = (8, 16, 32)
_MAX_FRAME = 64
_MAX_TABLE_BITS = 24

# The text is split into lanes, whose windows all advance in one vectorised step.
_LANE_BYTES = 256
_MAX_BATCH_COMPARISONS = 1 << 18


class PatternSet:
    """A searchable set of patterns, each given as a non-empty slice of `source`."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._source = source
        self._starts = starts
        self._lengths = lengths
        length_classes = np.searchsorted(_LENGTH_CLASSES, lengths, "right")
        self._tables = [
            _MatchTables(
                uint64_windows(source),
                starts,
                lengths,
                np.flatnonzero(length_classes == class_id),
            )
            for class_id in np.unique(length_classes)
        ]

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping matches."""
        text = uint64_windows(data)
        source = uint64_windows(self._source)
        matches = [np.zeros((2, 0), np.int64)]
        for tables in self._tables:
            positions, buckets = tables.scan(text)
            bucket_sizes = (
                tables.buckets.offsets[buckets + 1] - tables.buckets.offsets[buckets]
            )
            for batch in balanced_slices(
                lengths_to_offsets(bucket_sizes), _MAX_BATCH_COMPARISONS
            ):
                pattern_ids = tables.buckets.take(buckets[batch])
                candidates = np.stack(
                    [positions[batch][pattern_ids.rows()], pattern_ids.values]
                )
                matches += self._confirm(text, source, candidates)
        positions, pattern_ids = np.concatenate(matches, axis=1)
        return positions, pattern_ids

    def _confirm(
        self, text: np.ndarray, source: np.ndarray, candidates: np.ndarray
    ) -> list[np.ndarray]:
        """Verify candidates eight bytes at a time; nearly all fail on the first comparison."""
        candidates = candidates[
            :, candidates[0] + self._lengths[candidates[1]] < len(text)
        ]
        matches, offset = [], 0
        while candidates.size:
            positions, pattern_ids = candidates
            remaining = self._lengths[pattern_ids] - offset
            differences = (
                text[positions + offset] ^ source[self._starts[pattern_ids] + offset]
            )
            is_equal = leading_bytes(differences, remaining) == 0
            matches.append(candidates[:, is_equal & (remaining <= 8)])
            candidates = candidates[:, is_equal & (remaining > 8)]
            offset = offset + 8
        return matches


class _MatchTables:
    """Shift table and hash buckets for patterns of similar length."""

    def __init__(
        self,
        source: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        pattern_ids: np.ndarray,
    ):
        self._frame = min(int(lengths[pattern_ids].min()), _MAX_FRAME)
        self._block = min(8, self._frame // 2 + 1)
        self._bits = min(
            (len(pattern_ids) * self._frame * 8).bit_length(), _MAX_TABLE_BITS
        )

        suffix_offset = self._frame - self._block
        starts = starts[pattern_ids]
        self._shifts = np.full(1 << self._bits, suffix_offset + 1, np.uint8)
        for offset in range(suffix_offset + 1):
            self._shifts[self._hash(source[starts + offset])] = suffix_offset - offset
        self._suffixes, bucket_ids = np.unique(
            self._hash(source[starts + suffix_offset]), return_inverse=True
        )
        self.buckets = Ragged(
            pattern_ids[np.argsort(bucket_ids)],
            lengths_to_offsets(np.bincount(bucket_ids)),
        )

    def scan(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions with a zero shift and the bucket index for each."""
        suffix_offset = self._frame - self._block
        limit = len(text) - self._frame
        window_starts = np.arange(0, limit, _LANE_BYTES)
        lane_ends = np.minimum(window_starts + _LANE_BYTES, limit)
        candidates = [window_starts[:0]]
        while len(window_starts):
            shifts = self._shifts[self._hash(text[window_starts + suffix_offset])]
            candidates.append(window_starts[shifts == 0])
            window_starts = window_starts + np.maximum(shifts, 1)
            is_active = window_starts < lane_ends
            window_starts = window_starts[is_active]
            lane_ends = lane_ends[is_active]
        positions = np.concatenate(candidates)
        return positions, np.searchsorted(
            self._suffixes, self._hash(text[positions + suffix_offset])
        )

    def _hash(self, packed_bytes: np.ndarray) -> np.ndarray:
        blocks = leading_bytes(packed_bytes, self._block)
        return ((blocks * 0x9E3779B97F4A7C15) >> (64 - self._bits)).view(np.int64)
