"""Word-level substring deduplication using seed-and-extend.

Documents are joined on winnowed anchors. Each anchor match is extended word by word in both
directions, and matches that reach the length threshold are merged into maximal repeats.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewatch.llm.arrays import (
    Ragged,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
)
from platewatch.llm.frames import Columns
from platewatch.llm.repeats import (
    SPANS_TYPE,
    RepeatSearch,
    remove_repeats,
    mask_to_spans,
)
from platewatch.llm.words import split_words


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 8, max_group: int = 128
) -> DataFrame:
    """Remove from `text` every passage of at least `min_words` words that occurs more than once.

    All occurrences are removed, including repeats within a document. Words are split on ASCII
    whitespace and compared exactly. A passage's trailing whitespace is removed with it, and the
    rest of the text is unchanged. Adds `n_words`, `n_removed` and `spans`, the maximal repeats
    measured in words. `anchor_words` and `max_group` affect performance only, not the result.

    Null text becomes an empty string, and text shorter than `min_words` is unchanged. Every row is
    treated as a document, even if its `doc_id` is null or not unique, so duplicate rows count as
    repeats. Other columns are preserved unless their name collides with a result column.
    """
    return remove_repeats(docs, SeedAndExtend(min_words, anchor_words, max_group))


class SeedAndExtend(RepeatSearch):
    unit_type = np.uint64
    result_schema = f"text string, n_words long, n_removed long, spans {SPANS_TYPE}"

    def units(self, texts: Ragged) -> Ragged:
        return split_words(texts).fingerprints()

    def match(
        self, segments: Ragged, group_bounds: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        # Align the segments so that all anchors start in the same column.
        anchor_col = self.window - self.anchor
        right_lengths = segments.lengths - leads
        aligned = np.zeros((len(segments), anchor_col + self.window), np.uint64)
        aligned[
            segments.rows(), concat_ranges(anchor_col - leads, segments.lengths)
        ] = segments.values
        anchor_starts = segments.offsets[:-1] + leads
        group_ends = np.repeat(group_bounds[1:], np.diff(group_bounds))

        # Track the longest right extension for each segment and left extension length.
        max_right = np.zeros((len(segments), anchor_col + 1), np.int64)
        idx_a = np.arange(len(segments))
        for distance in range(1, np.diff(group_bounds).max()):
            idx_a = idx_a[idx_a + distance < group_ends[idx_a]]
            idx_b = idx_a + distance
            is_equal = aligned[idx_a] == aligned[idx_b]
            left = _extend_matches(
                is_equal[:, :anchor_col][:, ::-1],
                np.minimum(leads[idx_a], leads[idx_b]),
            )
            right = _extend_matches(
                is_equal[:, anchor_col:],
                np.minimum(right_lengths[idx_a], right_lengths[idx_b]),
            )
            for idx in (idx_a, idx_b):
                max_right[idx, left] = np.maximum(max_right[idx, left], right)

        segment_idx, left = np.nonzero(
            max_right + np.arange(anchor_col + 1) >= self.window
        )
        last_window_starts = (
            anchor_starts[segment_idx] + max_right[segment_idx, left] - self.window
        )
        return coverage_mask(
            len(segments.values),
            anchor_starts[segment_idx] - left,
            last_window_starts + 1,
        )

    def cut(self, texts: Ragged, removal_mask: Ragged) -> Columns:
        word_starts = np.append(split_words(texts).starts, len(texts.values))
        run_starts, run_stops = removal_mask.runs()
        text_ends = texts.offsets[removal_mask.row_at(run_starts) + 1]
        byte_starts = word_starts[run_starts]
        byte_stops = np.minimum(word_starts[run_stops], text_ends)
        cumulative_removed = lengths_to_offsets(byte_stops - byte_starts)[
            np.searchsorted(byte_starts, texts.offsets)
        ]
        deduped = texts.values[
            ~coverage_mask(len(texts.values), byte_starts, byte_stops)
        ]
        deduped = (
            Ragged(deduped, texts.offsets - cumulative_removed)
            .to_binary()
            .cast(pa.large_string())
        )
        return (
            deduped,
            removal_mask.lengths,
            removal_mask.sums(),
            mask_to_spans(removal_mask),
        )


def _extend_matches(is_equal: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
    """Count the matching words before each row's first mismatch, capped at `max_lengths`."""
    return np.minimum(
        np.logical_and.accumulate(is_equal, axis=1).sum(axis=1), max_lengths
    )
