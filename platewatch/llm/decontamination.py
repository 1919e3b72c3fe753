"""Benchmark decontamination: detect n-gram overlap between benchmarks and training documents."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.llm.arrays import Ragged, coverage_mask, concat_ranges
from platewatch.llm.frames import (
    TEXT_KEY_COLUMNS,
    Columns,
    annotate,
    broadcast_model,
    text_bytes,
    text_key,
)
from platewatch.llm.winnowing import fingerprints
from platewatch.llm.words import ASCII_NON_ALPHANUMERIC, SPACE, lower_ascii, split_words
from platewatch.llm.wu_manber import PatternSet
from platewatch.scratch import materialize

_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Search each document's full `text` for word n-grams from the benchmark's `text`.

    Text is ASCII-lowercased and split into words on non-alphanumeric ASCII characters. An n-gram
    is `ngram_size` consecutive words of a benchmark item, or the whole item if it is shorter.
    Adds `n_words`, `hit_words` (positions of matched words), `n_hit` (their count) and `item_ids`
    (matched items, as sorted strings). A document is flagged `contaminated` if it has a match
    and at least `min_hit_percent` percent of its words are matched.

    A benchmark of up to `block_bytes` is broadcast, with no shuffle. A larger one is split into
    blocks of roughly that size, and the documents are scanned once per block.

    Null and empty texts have no words in either input. Items with a null `item_id` still match
    but are omitted from `item_ids`, which is deduplicated. All rows and other columns are preserved.
    """
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes())
    item_bytes = (
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 8
    )
    num_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes)
    if num_blocks > 1:
        annotated = _search_in_blocks(docs, items, ngram_size, num_blocks)
    else:
        annotated = _search(docs, items, ngram_size)
    n_hit = F.size("hit_words").cast("long")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return annotated.withColumns({"n_hit": n_hit, "contaminated": contaminated})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving the input schema."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    annotated = find_contamination(packed, benchmark, **options)
    return annotated.where(~F.col("contaminated")).select("row.*")


class _WindowIndex:
    """Index of the distinct n-grams in benchmark items, stored as space-delimited byte patterns."""

    def __init__(self, items: pa.Table, ngram_size: int):
        data, spaces, item_offsets = _normalise_texts(
            Ragged.from_binary(items["text"].combine_chunks())
        )
        word_counts = np.diff(item_offsets)
        ngram_counts = np.where(
            word_counts > 0, np.maximum(word_counts - ngram_size + 1, 1), 0
        )
        item_indices = np.repeat(np.arange(len(word_counts)), ngram_counts)
        start_words = concat_ranges(item_offsets[:-1], ngram_counts)
        widths = np.minimum(word_counts, ngram_size)[item_indices]
        starts = spaces[start_words]
        lengths = spaces[start_words + widths] - spaces[start_words] + 1

        _, unique_indices, pattern_ids = np.unique(
            fingerprints(data, starts, lengths), return_index=True, return_inverse=True
        )
        self._patterns = PatternSet(
            data, starts[unique_indices], lengths[unique_indices]
        )
        self._widths = widths[unique_indices]

        item_ids = items["item_id"].to_pylist()
        self._names = sorted(set(item_ids) - {None})
        code_by_id = {item_id: code for code, item_id in enumerate(self._names)}
        item_codes = np.array(
            [code_by_id.get(item_id, -1) for item_id in item_ids], np.int64
        )[item_indices]
        self._names_of = _distinct_per_row(
            pattern_ids[item_codes >= 0],
            item_codes[item_codes >= 0],
            len(unique_indices),
        )

    def search(self, texts: Ragged) -> Columns:
        data, spaces, text_offsets = _normalise_texts(texts)
        words = Ragged(spaces[:-1], text_offsets)
        positions, pattern_ids = self._patterns.find(data)
        start_words = np.searchsorted(spaces, positions)
        text_indices = words.row_at(start_words)
        end_words = start_words + self._widths[pattern_ids]
        within_text = end_words <= text_offsets[text_indices + 1]

        hit_indices = np.flatnonzero(
            coverage_mask(
                text_offsets[-1], start_words[within_text], end_words[within_text]
            )
        )
        hit_rows = words.row_at(hit_indices)
        hit_words = Ragged.from_rows(
            hit_indices - text_offsets[hit_rows], hit_rows, len(texts)
        )
        matched_patterns = _distinct_per_row(
            text_indices[within_text], pattern_ids[within_text], len(texts)
        )
        item_codes = self._names_of.take(matched_patterns.values)
        item_codes = _distinct_per_row(
            matched_patterns.rows()[item_codes.rows()], item_codes.values, len(texts)
        )
        item_ids = [[self._names[code] for code in row.tolist()] for row in item_codes]
        return words.lengths, hit_words.to_list(), item_ids


def _search(docs: DataFrame, items: DataFrame, ngram_size: int) -> DataFrame:
    load_index = broadcast_model(
        docs.sparkSession, _WindowIndex(items.toArrow(), ngram_size)
    )

    def search_batches(batches: Iterator[Ragged]) -> Iterator[Columns]:
        return map(load_index().search, batches)

    return annotate(docs, _HITS_SCHEMA, search_batches)


def _search_in_blocks(
    docs: DataFrame, items: DataFrame, ngram_size: int, num_blocks: int
) -> DataFrame:
    """Materialize the hits for every block but the first, then join them to the first block's."""
    items, block_id = materialize(items.distinct()), F.pmod(
        F.xxhash64("item_id", "text"), num_blocks
    )
    array_columns = ["hit_words", "item_ids"]
    texts = docs.select(*text_key(), "text")
    scans = (
        _search(texts, items.where(block_id == i), ngram_size)
        for i in range(1, num_blocks)
    )
    hits = [
        materialize(
            scan.where(F.size("hit_words") > 0).select(
                *TEXT_KEY_COLUMNS, *array_columns
            )
        )
        for scan in scans
    ]
    other_hits = reduce(DataFrame.union, hits).groupBy(*TEXT_KEY_COLUMNS)
    other_hits = other_hits.agg(
        *(F.flatten(F.collect_set(name)).alias(name) for name in array_columns)
    )
    other_hits = other_hits.select(F.struct("*").alias("_more_hits"))

    first_hits = _search(docs, items.where(block_id == 0), ngram_size)
    other_struct = other_hits["_more_hits"]
    join_condition = [
        key == other_struct[name] for key, name in zip(text_key(), TEXT_KEY_COLUMNS)
    ]
    merged_columns = {
        name: F.array_sort(F.array_union(name, F.coalesce(other_struct[name], name)))
        for name in array_columns
    }
    return (
        first_hits.join(other_hits, join_condition, "left")
        .withColumns(merged_columns)
        .drop(other_struct)
    )


def _normalise_texts(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased, space-delimited words, the space positions and per-text word offsets."""
    words = split_words(lower_ascii(texts), ASCII_NON_ALPHANUMERIC)
    delimited = words.spaced()
    return (
        np.append(np.uint8(SPACE), delimited.values),
        delimited.offsets,
        words.offsets,
    )


def _distinct_per_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> Ragged:
    """Group values by row index and return the sorted distinct values for each of `num_rows` rows."""
    pairs = np.unique(row_indices.astype(np.int64) << 32 | values)
    return Ragged.from_rows(pairs & 0xFFFFFFFF, pairs >> 32, num_rows)
