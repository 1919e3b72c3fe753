"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from platewatch.llm import near_duplicates, queries
from platewatch.llm.minhash import (
    Banding,
    parity_bitmap,
    shingle_sets,
    similarity_bounds,
)
from platewatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from platewatch.operators import skew
from tests.helpers import collect_multiset, collect_rows, read_table_rows
from tests.llm.brute_force import find_connected_components, get_shingles
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    make_ragged_array,
    with_conflicting_columns,
)


def compute_expected_groups(rows: list[tuple], shingle_size: int) -> Counter:
    doc_shingles = [get_shingles(text, shingle_size) for _, text in rows]
    roots = find_connected_components(doc_shingles)
    min_id_by_root = {}
    for (doc_id, _), root in zip(rows, roots):
        if doc_id is not None:
            min_id_by_root[root] = min(doc_id, min_id_by_root.get(root, doc_id))
    return Counter(
        (
            doc_id,
            len(shingles),
            min_id_by_root.get(root),
            doc_id == min_id_by_root.get(root),
        )
        for (doc_id, _), shingles, root in zip(rows, doc_shingles, roots)
    )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def test_half_key_collision_rate_matches_theoretical_probability():
    banding, texts = Banding(), []
    for start in range(0, 100_000, 200):
        texts += [
            make_numbered_words(start, start + 90),
            make_numbered_words(start + 10, start + 100),
        ]
    keys = banding.half_keys(shingle_sets(make_ragged_array(texts), 1)).values.reshape(
        len(texts), -1
    )
    assert np.mean(keys[::2] == keys[1::2]) == pytest.approx(0.8**4, abs=0.015)
    assert not np.any(keys[1:-1:2] == keys[2::2])
    assert banding.miss_probability(0.8) < 1e-4


def test_bitmaps_give_tight_upper_bound_on_jaccard_similarity():
    rng = Random(9)
    base_text = generate_text(rng, 260)
    texts = [
        replace_random_words(rng, base_text[: rng.randint(1200, 1600)], n_edits)
        for n_edits in range(30)
    ]
    doc_shingles = list(shingle_sets(make_ragged_array([*texts, "tiny"]), 2))
    bitmaps = [
        np.frombuffer(parity_bitmap(shingles), np.uint64) for shingles in doc_shingles
    ]
    assert len({len(bitmap) for bitmap in bitmaps}) == 3
    bounds = similarity_bounds(
        bitmaps, np.array([len(shingles) for shingles in doc_shingles]), 20
    )
    jaccard = [
        [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for b in doc_shingles]
        for a in doc_shingles[:20]
    ]
    assert np.all(bounds >= np.array(jaccard) - 1e-12) and np.all(
        bounds < np.array(jaccard) + 0.12
    )


@pytest.mark.parametrize(
    "allowance, expected",
    [
        (1, {2: -1}),
        (2, {2: 7, 4: None}),
        (3, {2: 7, 3: 7, 4: None}),
        (4, {1: None, 2: None, 3: None, 4: None}),
    ],
)
def test_candidate_selection_flags_deferred_candidates(allowance, expected):
    bounds = np.array([0.8, 0.95, 0.9, 0.81])
    roots = np.array([0, 7, 7, 7, 8])
    pairs = np.zeros(4, int), np.arange(1, 5)
    _, *selected = near_duplicates._select_top_candidates(
        *pairs, bounds, roots, allowance
    )
    assert {
        candidate: None if is_complete else root
        for candidate, root, is_complete in zip(*selected)
    } == expected


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    texts = [make_numbered_words(start, start + 90) for start in (20, 10, 0, 31)]
    texts += ["ONE Word", "one\n word", "one", "ONE", "É", "é"]
    result_df = near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), shingle_words=1
    )
    assert [row[2] for row in sorted(collect_rows(result_df))] == [
        0,
        0,
        0,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
    ]


def test_skewed_buckets_near_threshold_match_reference(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", 40)
    monkeypatch.setattr(near_duplicates, "_FIRST_ALLOWANCE", 1)
    rng = Random(10)
    base_text = generate_text(rng, 100)
    cluster_seeds = [replace_random_words(rng, base_text, 11) for _ in range(25)]
    texts = [
        replace_random_words(rng, base_text, rng.randint(3, 12)) for _ in range(200)
    ] + [cluster_seeds[0]] * 220
    texts += [
        replace_random_words(rng, seed_text, 2)
        for seed_text in cluster_seeds
        for _ in range(4)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    # Short LSH keys force all documents into a few buckets, whose first node matches almost no others.
    result_df = near_duplicate_groups(
        make_documents_df(spark, rows), 2, banding=Banding(7, 1)
    )
    assert collect_multiset(result_df) == compute_expected_groups(rows, 2)


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = make_edge_case_rows()
    longest_text = max(rows, key=lambda row: len(row[1] or ""))[1]
    rows += [(None, longest_text + " more"), (300, "TWO  words"), (1, "")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    assert collect_multiset(near_duplicate_groups(docs_df)) == compute_expected_groups(
        rows, 5
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        set(rows[:-3])
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert collect_multiset(
        queries.near_duplicates(spark, sample_dir)
    ) == compute_expected_groups(rows, 2)
