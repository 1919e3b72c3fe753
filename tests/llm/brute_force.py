"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_sliding_windows(units: Sequence, window_size: int) -> list[Sequence]:
    return [
        units[start : start + window_size]
        for start in range(len(units) - window_size + 1)
    ]


def mark_repeated_units(texts: list[Sequence], window_size: int) -> list[list[bool]]:
    """Return one mask per text, marking units in any window that occurs more than once in the corpus."""
    counts = Counter(
        window for units in texts for window in get_sliding_windows(units, window_size)
    )
    masks = [[False] * len(units) for units in texts]
    for units, mask in zip(texts, masks):
        for start, window in enumerate(get_sliding_windows(units, window_size)):
            if counts[window] > 1:
                mask[start : start + window_size] = [True] * window_size
    return masks


def mask_to_spans(mask: list[bool]) -> tuple[tuple[int, int], ...]:
    runs = (
        list(run)
        for is_masked, run in groupby(range(len(mask)), mask.__getitem__)
        if is_masked
    )
    return tuple((run[0], len(run)) for run in runs)


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        sum(mark_repeated_units([words], 8)[0]),
    )


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of(lower_ascii(text))
    return (
        set(get_sliding_windows(words, min(shingle_size, len(words))))
        if words
        else set()
    )


def find_connected_components(
    sets: list[set], min_jaccard_percent: int = 80
) -> list[int]:
    """Link sets by Jaccard similarity and return the lowest index in each set's component."""
    parents = list(range(len(sets)))

    def find_root(index: int) -> int:
        while parents[index] != index:
            index = parents[index]
        return index

    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if min_size and 100 * min_size >= min_jaccard_percent * max_size:
            intersection_size = len(left & right)
            if 100 * intersection_size >= min_jaccard_percent * (
                min_size + max_size - intersection_size
            ):
                min_root, max_root = sorted([find_root(i), find_root(j)])
                parents[max_root] = min_root
    return [find_root(index) for index in range(len(sets))]


def contamination(
    texts: list[str | None], benchmark_items: list[tuple], ngram_size: int = 13
) -> list[tuple[int, list[int], list[str]]]:
    """Return each text's word count, matched word positions and matched benchmark item IDs."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for ngram in (
            get_sliding_windows(words, min(ngram_size, len(words))) if words else []
        ):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)

    results = []
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start, ngram in enumerate(get_sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results
