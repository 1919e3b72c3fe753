"""The building blocks that work inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm import winnowing
from platewatch.llm.arrays import balanced_slices, lengths_to_offsets
from platewatch.llm.frames import rebatch_by_key
from platewatch.llm.words import split_words
from tests.llm.brute_force import words_of
from tests.llm.corpora import make_ragged_array


@settings(deadline=None)
@given(st.lists(st.text("ab é\n\x00", max_size=40), max_size=6))
def test_words_and_their_fingerprints(texts):
    words = split_words(make_ragged_array(texts))
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [row.tobytes().decode()[:-1] for row in words.spaced()] == expected
    hashes = words.fingerprints().values.tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_batches_are_balanced_by_size():
    slices = balanced_slices(lengths_to_offsets(np.array([3, 3, 3, 50, 0, 7, 1])), 7)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5), st.integers(1, 40))
def test_no_group_is_cut_between_batches(keys, batch_rows, limit):
    table = pa.table({"key": sorted(keys), "data": [b"abcd"] * len(keys)})
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, offsets in rebatch_by_key(
            iter(table.to_batches(batch_rows)), "key", "data", limit
        )
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_every_window_has_one_anchor_and_equal_windows_agree(monkeypatch):
    monkeypatch.setattr(winnowing, "_STRETCH", 37)
    random = np.random.default_rng(0)
    window = 7
    anchor = 3
    rows = make_ragged_array(
        [bytes(random.integers(2, size=size, dtype="u1")) for size in range(0, 90, 3)]
    )
    data = rows.values.tobytes()
    chosen = {}
    starts = []
    for first, count, position in zip(*winnowing.winnow(rows, window, anchor)):
        for start in range(first, first + count):
            lead = chosen.setdefault(data[start : start + window], position - start)
            assert 0 <= lead == position - start <= window - anchor
            starts.append(start)
    bounds = zip(rows.offsets, rows.offsets[1:] - window + 1)
    assert starts == [start for first, stop in bounds for start in range(first, stop)]
