"""Byte-level substring deduplication using suffix sorting.

All occurrences of a byte string share an anchor, so the corpus is partitioned into collections of
excerpts that can be sorted independently. Each task builds the Burrows-Wheeler transform and the
longest common prefixes of its collections column by column. Excerpts are short, so this takes few
passes.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from platewatch.llm.arrays import (
    Ragged,
    coverage_mask,
    mix64,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
)
from platewatch.llm.bwt import find_repeated_suffixes
from platewatch.llm.frames import Columns
from platewatch.llm.repeats import (
    SPANS_TYPE,
    RepeatSearch,
    remove_repeats,
    mask_to_spans,
)
from platewatch.scratch import new_scratch_path
from platewatch.sources import folders

_PROBE_BYTES, _PROBE_SPACING = 8, 16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    anchor_bytes: int = 48,
    max_group: int = 512,
    collection_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove from `text` every substring of at least `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches
    never cross document boundaries. A removal may split a multibyte character, so `text` is replaced
    by the binary column `kept`. Adds `n_bytes`, `n_removed` and the maximal removed `spans`. The
    other arguments affect performance only, not the result. Temporary sort files are written under
    `spark.checkpoint.dir`, which must be accessible to PyArrow on the executors.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Every row is
    treated as a document, even if its `doc_id` is null or not unique, so duplicate rows count as
    repeats. Other columns are preserved unless their name collides with a result column.
    """
    scratch_uri = folders.get_qualified_uri(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "suffixes")
    )
    search = SuffixSort(
        min_bytes, anchor_bytes, max_group, collection_bytes, folder=scratch_uri
    )
    return remove_repeats(docs, search)


@dataclass(frozen=True, kw_only=True)
class SuffixSort(RepeatSearch):
    folder: str

    unit_type = np.uint8
    result_schema = f"kept binary, n_bytes long, n_removed long, spans {SPANS_TYPE}"

    def units(self, texts: Ragged) -> Ragged:
        return texts

    def match(
        self, segments: Ragged, group_bounds: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        starts, stops = Ragged(
            self._may_repeat(segments, group_bounds, leads), segments.offsets
        ).runs()
        lengths = stops - starts + self.window - 1
        is_repeated = np.zeros(len(segments.values), bool)
        if len(starts):
            matches = find_repeated_suffixes(
                segments.excerpts(starts, lengths), self.window, self.folder
            )
            is_repeated[concat_ranges(starts, lengths)[matches]] = True
        return is_repeated

    def cut(self, texts: Ragged, removal_mask: Ragged) -> Columns:
        n_removed = removal_mask.sums()
        deduped = Ragged(
            texts.values[~removal_mask.values],
            lengths_to_offsets(texts.lengths - n_removed),
        )
        return (
            deduped.to_binary(),
            texts.lengths,
            n_removed,
            mask_to_spans(removal_mask),
        )

    def _may_repeat(
        self, segments: Ragged, group_bounds: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidate windows to sort, since sort cost is quadratic in string length.

        Identical windows have their anchor at the same offset. A window is therefore unique if it
        contains a probe that no other segment in its group has at the same offset from the anchor.
        """
        first_probe_offsets = leads % _PROBE_SPACING
        n_probes = np.maximum(
            (segments.lengths - first_probe_offsets - _PROBE_BYTES) // _PROBE_SPACING
            + 1,
            0,
        )
        segment_idx = np.repeat(np.arange(len(segments)), n_probes)
        segment_starts = segments.offsets[segment_idx]
        probe_offsets = first_probe_offsets[
            segment_idx
        ] + _PROBE_SPACING * concat_ranges(0, n_probes)
        position_keys = (
            (np.repeat(group_bounds[:-1], np.diff(group_bounds))[segment_idx] << 32)
            + probe_offsets
            - leads[segment_idx]
        )
        probe_hashes = uint64_windows(segments.values)[
            segment_starts + probe_offsets
        ] ^ mix64(position_keys)
        _, inverse, counts = np.unique(
            probe_hashes, return_inverse=True, return_counts=True
        )

        segment_starts = segment_starts[counts[inverse] == 1]
        probe_offsets = probe_offsets[counts[inverse] == 1]
        starts = segment_starts + np.maximum(
            probe_offsets + _PROBE_BYTES - self.window, 0
        )
        stops = np.maximum(segment_starts + probe_offsets + 1, starts)
        segment_ends = segments.offsets[1:]
        tail_starts = segment_ends - self.window + 1
        return ~coverage_mask(
            len(segments.values),
            np.append(starts, tail_starts),
            np.append(stops, segment_ends),
        )
