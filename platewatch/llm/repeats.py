"""Grouping of candidate duplicate segments across a corpus.

This is the distributed stage of exact substring deduplication. A window is a fixed number of
consecutive units (words or bytes). Winnowing selects the same anchor for identical windows, so a
segment (a run of windows with one anchor) only needs to be compared with other segments of that
anchor. A `RepeatSearch` defines the units and finds the repeats within each group of segments.

Group size is bounded regardless of corpus size. Identical segments are deduplicated into one row
with a copy count. If an anchor still has too many distinct segments, e.g. at the boundary of a very
common passage, they are split into strips of a few windows, and the anchor is extended to the core
shared by a strip's windows. If a core occurs in only one strip, all of that strip's windows are
unique. Windows in the remaining strips are checked by counting their copies. Both paths are exact.

Anchors, segments and words are identified by 64-bit fingerprints. Segment and word fingerprints
are only compared within an anchor, so the collision probability stays that of a small table.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import Ragged, coverage_mask, group_offsets, concat_ranges
from platewatch.llm.frames import (
    BATCH_BYTES,
    TEXT_KEY_COLUMNS,
    Batches,
    Columns,
    split_batches_by_bytes,
    join_counted,
    map_batches,
    columns_to_numpy,
    text_bytes,
    text_key,
    unnest,
    rebatch_by_key,
)
from platewatch.llm.winnowing import fingerprints, winnow
from platewatch.scratch import materialize_narrow

SPANS_TYPE = "array<struct<start: long, length: long>>"

# A seed represents one or more consecutive `copies` of a segment. The segment has `windows`
# windows, starts at offset `first` in its document, and has `lead` units before its anchor.
_LOCATION_FIELDS = "id long, check int, first int"
_SEEDS_SCHEMA = (
    f"anchor long, segment long, copies long, {_LOCATION_FIELDS}, windows int, lead int"
)
_SEGMENTS_SCHEMA = (
    f"anchor long, units binary, copies long, {_LOCATION_FIELDS}, lead int"
)
_STRIPS_SCHEMA = (
    f"anchor long, core long, windows array<long>, copies long, {_LOCATION_FIELDS}"
)


@dataclass(frozen=True)
class RepeatSearch(ABC):
    """Strategy for finding repeated windows in groups of at most `max_group` distinct segments."""

    window: int
    anchor: int
    max_group: int
    batch_bytes: int = BATCH_BYTES

    unit_type: ClassVar[type]
    result_schema: ClassVar[str]

    def __post_init__(self):
        if not 0 < self.anchor <= self.window:
            raise ValueError(
                "an anchor must have at least one unit and fit in the window"
            )

    @abstractmethod
    def units(self, texts: Ragged) -> Ragged:
        """Convert each text to a row of units."""

    @abstractmethod
    def match(
        self, segments: Ragged, group_bounds: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """Return a mask over the segments' units that is true where a repeated window starts.

        `group_bounds` holds the offsets that delimit each anchor's segments.
        """

    @abstractmethod
    def cut(self, texts: Ragged, removal_mask: Ragged) -> Columns:
        """Remove the masked units from each text and return the `result_schema` columns."""


def remove_repeats(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Find repeated windows and replace `text` with the columns returned by `search.cut`.

    A window with a shared anchor is treated as repeated unless verification shows it is unique.
    """
    seeds = map_batches(
        docs.select(*text_key(), text_bytes()),
        _SEEDS_SCHEMA,
        partial(_generate_seeds, search),
    )
    anchor_counts = seeds.groupBy("anchor").agg(F.sum("copies").alias("count"))
    shared_anchors = materialize_narrow(anchor_counts.where(F.col("count") > 1))
    candidates = materialize_narrow(
        join_counted(seeds, shared_anchors, "anchor").drop("count")
    )

    # Every join below uses this same projection, so Spark shuffles the texts only once.
    other_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.drop("text").columns
    ]
    texts = docs.select(*text_key(), text_bytes(), F.struct(*other_cols).alias("row"))
    stop = F.col("first") + F.col("windows") * F.col("copies")
    weighted_ranges = candidates.select(
        *TEXT_KEY_COLUMNS, "first", stop.alias("stop"), F.lit(1).alias("weight")
    ).union(
        _find_unique_windows(texts, candidates, search).withColumn("weight", F.lit(-1))
    )
    schema = f"{texts.select('row').schema.toDDL()}, {search.result_schema}"
    result = map_batches(
        _with_annotations(texts, weighted_ranges),
        schema,
        partial(_remove_repeated_spans, search),
    )
    result_cols = result.columns[1:]
    passthrough_cols = [
        name for name in docs.drop("text").columns if name.lower() not in result_cols
    ]
    return result.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def mask_to_spans(removal_mask: Ragged) -> pa.Array:
    """Return each text's maximal runs of removed units as a column of type `SPANS_TYPE`."""
    starts, stops = removal_mask.runs()
    relative_starts = starts - removal_mask.offsets[removal_mask.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [relative_starts, stops - starts], ["start", "length"]
    )
    return Ragged(spans, np.searchsorted(starts, removal_mask.offsets)).to_list()


def _find_unique_windows(
    texts: DataFrame, candidates: DataFrame, search: RepeatSearch
) -> DataFrame:
    """Return the `[first, stop)` ranges of candidate windows that occur only once."""
    segments = materialize_narrow(_count_copies(candidates, "segment"))
    anchor_counts = materialize_narrow(segments.groupBy("anchor").count())
    segments = join_counted(segments, anchor_counts, "anchor")

    def annotate_texts(condition: Column) -> DataFrame:
        return _with_annotations(
            texts, segments.where(condition).drop("segment", "count")
        )

    group_size = F.col("count")
    unskewed = annotate_texts(group_size.between(2, search.max_group))
    groups = map_batches(unskewed, _SEGMENTS_SCHEMA, partial(_extract_segments, search))
    # Duplicate input rows share a join key and each emit the requested segment, so deduplicate.
    groups = groups.repartition("anchor").distinct().sortWithinPartitions("anchor")
    unmatched = map_batches(
        groups,
        f"{_LOCATION_FIELDS}, stop long",
        partial(_find_unmatched_windows, search),
    )

    skewed = annotate_texts(group_size > max(search.max_group, 1))
    strips = map_batches(
        skewed, _STRIPS_SCHEMA, partial(_split_into_strips, search)
    ).distinct()
    return unmatched.union(_find_unique_strip_windows(strips))


def _find_unique_strip_windows(strips: DataFrame) -> DataFrame:
    """Return the ranges of strip windows that occur only once."""
    location_cols = [*TEXT_KEY_COLUMNS, "first"]
    first = F.col("first")
    is_unique = F.col("copies") == 1
    cores = strips.groupBy("anchor", "core").agg(
        F.sum("copies").alias("copies"),
        *(F.first(name).alias(name) for name in location_cols),
        F.first(first + F.size("windows")).alias("stop"),
    )
    unique_strips = cores.where(is_unique).select(*location_cols, "stop")

    # Join on location rather than core, so the strips of a frequent core don't skew one task.
    unresolved = _count_copies(
        strips.drop("core").join(unique_strips, location_cols, "left_anti"), "windows"
    )
    # An inner explode would add a filter to this branch, causing the strips to be computed twice.
    windows = unresolved.select(
        "*", F.posexplode_outer("windows").alias("skipped", "window")
    )
    windows = windows.withColumn("first", first + F.col("skipped")).drop(
        "windows", "skipped"
    )
    return unique_strips.union(
        _count_copies(windows, "window")
        .where(is_unique)
        .select(*location_cols, first + 1)
    )


def _count_copies(rows: DataFrame, fingerprint_col: str) -> DataFrame:
    """Deduplicate rows by anchor and fingerprint, summing their `copies`."""
    other_cols = rows.drop("anchor", fingerprint_col, "copies").columns
    return rows.groupBy("anchor", fingerprint_col).agg(
        F.sum("copies").alias("copies"),
        *(F.first(name).alias(name) for name in other_cols),
    )


def _with_annotations(texts: DataFrame, annotations: DataFrame) -> DataFrame:
    """Add each text's distinct annotations as `notes`; their count is bounded by text length."""
    annotation = F.struct(*annotations.drop(*TEXT_KEY_COLUMNS).columns)
    return texts.join(
        annotations.groupBy(*TEXT_KEY_COLUMNS).agg(
            F.collect_set(annotation).alias("notes")
        ),
        TEXT_KEY_COLUMNS,
        "left",
    )


def _generate_seeds(search: RepeatSearch, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        units = search.units(Ragged.from_binary(batch["text"]))
        starts, n_windows, anchor_starts = winnow(units, search.window, search.anchor)
        row_idx = units.row_at(starts)
        segment_hashes = fingerprints(
            units.values, starts, n_windows + search.window - 1
        )
        run_offsets = group_offsets(segment_hashes, row_idx)
        starts, n_windows, anchor_starts, row_idx, segment_hashes = (
            column[run_offsets[:-1]]
            for column in (starts, n_windows, anchor_starts, row_idx, segment_hashes)
        )
        yield (
            fingerprints(units.values, anchor_starts, search.anchor),
            segment_hashes,
            np.diff(run_offsets),
            *(batch[name].take(row_idx) for name in TEXT_KEY_COLUMNS),
            starts - units.offsets[row_idx],
            n_windows,
            anchor_starts - starts,
        )


def _iter_requested_segments(
    search: RepeatSearch, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, Ragged]]:
    """Yield each batch's segment annotations, their text keys, and the units of those segments."""
    for batch in split_batches_by_bytes(
        batch.filter(batch["notes"].is_valid()) for batch in batches
    ):
        units = search.units(Ragged.from_binary(batch["text"]))
        row_idx, annotations = unnest(batch["notes"])
        first, n_windows = columns_to_numpy(annotations, "first", "windows")
        segments = units.excerpts(
            units.offsets[row_idx] + first, n_windows + search.window - 1
        )
        yield annotations, batch.select(TEXT_KEY_COLUMNS).take(row_idx), segments


def _extract_segments(search: RepeatSearch, batches: Batches) -> Iterator[Columns]:
    for annotations, keys, segments in _iter_requested_segments(search, batches):
        location_cols = (*keys.columns, annotations["first"])
        yield annotations["anchor"], segments.to_binary(), annotations[
            "copies"
        ], *location_cols, annotations["lead"]


def _split_into_strips(search: RepeatSearch, batches: Batches) -> Iterator[Columns]:
    """Split each segment where its windows' lead (anchor offset) crosses a multiple of strip width.

    Identical windows have the same lead, so their strips have the same core. The width is chosen so
    that the number of strips in a full segment roughly equals the number of windows per strip.
    """
    strip_width = isqrt(search.window - search.anchor + 1)
    for annotations, keys, segments in _iter_requested_segments(search, batches):
        anchor_hashes, copies, first = columns_to_numpy(
            annotations, "anchor", "copies", "first"
        )
        n_windows, leads = columns_to_numpy(annotations, "windows", "lead")
        segment_idx, window_idx = np.repeat(
            np.arange(len(segments)), n_windows
        ), concat_ranges(0, n_windows)
        starts = segments.offsets[segment_idx] + window_idx
        lead_buckets, core_offsets = np.divmod(
            leads[segment_idx] - window_idx, strip_width
        )
        strip_offsets = group_offsets(segment_idx, lead_buckets)
        strips = Ragged(
            fingerprints(segments.values, starts, search.window), strip_offsets
        )

        segment_idx, window_idx, core_starts = (
            column[strip_offsets[:-1]]
            for column in (segment_idx, window_idx, starts + core_offsets)
        )
        core_hashes = fingerprints(
            segments.values, core_starts, search.window - strip_width + 1
        )
        location_cols = (
            *keys.take(segment_idx).columns,
            first[segment_idx] + window_idx,
        )
        yield anchor_hashes[segment_idx], core_hashes, strips.to_list(), copies[
            segment_idx
        ], *location_cols


def _find_unmatched_windows(
    search: RepeatSearch, batches: Batches
) -> Iterator[Columns]:
    for batch, group_bounds in rebatch_by_key(
        batches, "anchor", "units", search.batch_bytes
    ):
        segments = Ragged.from_binary(batch["units"], search.unit_type)
        copies, first, leads = columns_to_numpy(batch, "copies", "first", "lead")
        is_repeated = search.match(segments, group_bounds, leads)

        # Unique windows exist only in segments that occur once, and no window starts in the last
        # `window - 1` units of a segment.
        n_windows = np.where(copies == 1, segments.lengths - search.window + 1, 0)
        run_lengths = np.column_stack([n_windows, segments.lengths - n_windows]).ravel()
        is_unique = (
            np.repeat(np.tile([True, False], len(segments)), run_lengths) & ~is_repeated
        )
        starts, stops = Ragged(is_unique, segments.offsets).runs()
        row_idx = segments.row_at(starts)
        shift = first[row_idx] - segments.offsets[row_idx]
        yield *(
            batch[name].take(row_idx) for name in TEXT_KEY_COLUMNS
        ), starts + shift, stops + shift


def _remove_repeated_spans(search: RepeatSearch, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_bytes(batches):
        texts = Ragged.from_binary(batch["text"])
        offsets = search.units(texts).offsets
        row_idx, annotations = unnest(batch["notes"])
        first, stop, weight = columns_to_numpy(annotations, "first", "stop", "weight")
        is_repeated = coverage_mask(
            offsets[-1], offsets[row_idx] + first, offsets[row_idx] + stop, weight
        )
        starts, stops = Ragged(is_repeated, offsets).runs()
        removal_mask = coverage_mask(offsets[-1], starts, stops + search.window - 1)
        yield batch["row"], *search.cut(texts, Ragged(removal_mask, offsets))
