"""Tests for toxicity accuracy, normalization and edge cases. "Grawlix" is a placeholder insult."""

import zlib
from random import Random

import numpy as np
import pytest

from platewatch.llm import queries, toxicity
from platewatch.llm.kneser_ney import SHARED_HASH_BUCKETS, hash_bigrams
from platewatch.llm.toxicity import score_toxicity, train_toxicity_model
from tests.helpers import (
    collect_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    make_ragged_array,
    with_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_rows() -> list[tuple[int, str, int]]:
    """Build labelled rows whose toxic texts contain a distinctive unigram or bigram."""
    rng = Random(11)
    suffixes = ["grawlix", "go away", *["away go", "go on, away"] * 3]
    return [
        (n, f"{generate_text(rng, 30)} {suffixes[n % 8]}", int(n % 8 < 2))
        for n in range(800)
    ]


def make_documents_and_labels(spark, rows: list[tuple]):
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    return make_documents_df(spark, [row[:2] for row in rows]), make_df(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "grawlix", 0),
        (900, None, 1),
        (901, "grawlix", None),
        (0, "kalo", 0),
    ]
    docs, labels = make_documents_and_labels(spark, make_labelled_rows() + edge_cases)
    return train_toxicity_model(with_conflicting_columns(docs), labels)


def test_held_out_accuracy(spark, large_dir):
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_table_rows(large_dir, "labels")
    }
    rows = collect_rows(queries.toxicity(spark, large_dir))
    assert len(rows) == len(read_table_rows(large_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    actual, predicted = np.array(
        [(labels[r[0]], r[3]) for r in rows if r[1] and r[0] in labels]
    ).T
    assert (actual & predicted).sum() > 0.85 * max(actual.sum(), predicted.sum())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip: int):
        rows = make_labelled_rows()
        docs = [(n, text, None, None, None) for n, text, _ in rows]
        held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n, *_ in rows]
        labels = [(n, 1, toxic ^ (flip & held_out[n])) for n, _, toxic in rows]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return collect_multiset(queries.toxicity(spark, corpus_dir))

    assert compute_scores(flip=0) == compute_scores(flip=1)


def test_score_depends_on_words_and_word_order(spark, model):
    rng = Random(12)
    suffixes = ["GRAWLIX!", "go away", "away go", "unheard-of"]
    docs = make_documents_df(
        spark, [(0, f"{generate_text(rng, 30)} {suffix}") for suffix in suffixes]
    )
    scores = collect_rows(score_toxicity(docs, model), "score")
    assert [score >= 0.5 for (score,) in scores] == [True, True, False, False]


def test_duplicate_toxic_documents_do_not_bias_neutral_words(spark):
    rows = make_labelled_rows()
    toxic_text = rows[0][1]
    model = train_toxicity_model(
        *make_documents_and_labels(
            spark, rows + [(1000 + n, toxic_text, 1) for n in range(400)]
        )
    )
    docs = make_documents_df(
        spark, [(0, toxic_text), (1, toxic_text.removesuffix("grawlix"))]
    )
    [(toxic_score,), (neutral_score,)] = collect_rows(
        score_toxicity(docs, model), "score"
    )
    assert neutral_score < 0.5 < toxic_score


@pytest.mark.parametrize("context", ["go", "grawlix", "unheard"])
def test_probabilities_sum_to_one_per_class(model, context):
    vocab_hashes = (
        hash_bigrams(
            make_ragged_array([text for _, text, _ in make_labelled_rows()])
        ).values
        & 0xFFFFFFFF
    )
    suffix_hashes = (
        hash_bigrams(make_ragged_array(["grawlix go away on"])).values & 0xFFFFFFFF
    )
    hash_by_bucket = np.arange(SHARED_HASH_BUCKETS)
    for hashes in vocab_hashes, suffix_hashes:
        hash_by_bucket[hashes % SHARED_HASH_BUCKETS] = hashes
    bigrams = hash_bigrams(make_ragged_array([context])).values << 32 | hash_by_bucket
    assert model.classes.probabilities(bigrams).sum(axis=0) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = make_edge_case_rows()
    result = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    actual = collect_rows(result, "doc_id", "text", "toxic", "score")
    assert [row[:3] for row in actual] == [(*row, "mine") for row in rows]
    assert all(0 <= score < 0.5 for *_, score in actual)
    assert {score for _, text, _, score in actual if not (text or "").strip()} == {0}
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_uniform_labels_produce_constant_score(spark, label):
    docs, labels = make_documents_and_labels(
        spark, [(*row[:2], label) for row in make_labelled_rows()[:40]]
    )
    assert (
        len(
            collect_multiset(
                score_toxicity(docs, train_toxicity_model(docs, labels)), "score"
            )
        )
        == 1
    )


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_EXPRESSIONS", 1)
    with pytest.raises(ValueError, match="too many"):
        train_toxicity_model(*make_documents_and_labels(spark, make_labelled_rows()))
