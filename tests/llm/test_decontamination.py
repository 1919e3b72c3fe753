"""Tests for multi-pattern search and contamination detection against brute-force references."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm import queries
from platewatch.llm.decontamination import drop_contaminated, find_contamination
from platewatch.llm.wu_manber import PatternSet
from tests.helpers import (
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.llm.brute_force import contamination, sha256
from tests.llm.corpora import (
    SCHEMAS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_ragged_array,
    with_conflicting_columns,
)


@settings(deadline=None)
@given(st.randoms(use_true_random=True), st.sampled_from([b"a", b"ab", b"ab\x00\xff"]))
def test_finds_all_pattern_occurrences(rng, alphabet):
    text = bytes(rng.choices(alphabet, k=rng.randrange(900)))
    starts = [rng.randrange(len(text) + 1) for _ in range(12)]
    patterns = [(text[start:] + b"b\x00")[: rng.randint(1, 90)] for start in starts]
    pattern_array = make_ragged_array(patterns)
    data = make_ragged_array([text]).values
    matches = PatternSet(
        pattern_array.values, pattern_array.offsets[:-1], pattern_array.lengths
    ).find(data)
    assert sorted(zip(*matches)) == [
        (position, pattern_index)
        for position in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text.startswith(pattern, position)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_handles_edge_cases_and_conflicting_columns(spark, block_bytes):
    rng = Random(8)
    long_item = generate_text(rng, 40)
    short_item = generate_text(rng, 14)
    items = [
        (10, long_item),
        (9, long_item[30:]),
        (2, "Two Words"),
        (2, "Émoji"),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (None, "padded with"),
        (5, "la " * 20),
        (6, short_item),
        (6, short_item),
        (7, "x"),
    ]
    words = short_item.split()
    injected_texts = [
        long_item.upper(),
        f"so:{long_item.replace(' ', '--')}",
        " ".join(words[:12]),
    ]
    injected_texts += [
        " ".join(words[:7]),
        " ".join(words[7:]),
        f"pre{short_item}post",
        "émoji",
    ]
    rows = make_edge_case_rows() + list(enumerate(injected_texts, start=200))

    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], items)
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=block_bytes)
    expected = contamination([text for _, text in rows], items)
    actual = collect_rows(result_df, "doc_id", "n_words", "hit_words", "item_ids", "id")
    assert Counter(map(str, actual)) == Counter(
        str((doc_id, *hits, "mine")) for (doc_id, _), hits in zip(rows, expected)
    )


def test_drops_documents_at_five_percent_overlap(spark):
    benchmark_df = make_df(spark, SCHEMAS["benchmark"], [(1, "the answer")])
    rows = [
        (1, "the answer" + " x" * 38),
        (2, "the answer" + " x" * 39),
        (3, None),
        (4, "the x"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_rows(clean_df) == collect_rows(docs_df.where("doc_id > 1"))
    plan = get_physical_plan(clean_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(sample_dir, "benchmark")
    ]
    expected = Counter(
        (
            doc["doc_id"],
            n_words,
            len(hit_words),
            len(item_ids),
            sha256(",".join(item_ids)),
            0 < n_words <= 20 * len(hit_words),
        )
        for doc, (n_words, hit_words, item_ids) in zip(
            docs, contamination([doc["text"] for doc in docs], items)
        )
    )
    assert any(row[-1] for row in expected)
    assert collect_multiset(queries.decontamination(spark, sample_dir)) == expected
