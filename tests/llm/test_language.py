"""Tests for language identification: held-out accuracy, gradients and edge cases."""

import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from platewatch.llm import queries
from platewatch.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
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
    with_conflicting_columns,
    write_corpus,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri vo",
    "bb": "sch ung ber ei ch st",
    "cc": "ци на ко ра ль",
}


def make_labelled_rows(n_rows: int = 90) -> list[tuple]:
    rng = Random(2)
    languages = list(SYLLABLES) * n_rows
    return [
        (n, generate_text(rng, 80, SYLLABLES[languages[n]]), languages[n])
        for n in range(n_rows)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "aa"),
        (1, "", "bb"),
        (2, "123", "dd"),
        (3, "kalo", None),
    ]
    labelled_df = with_conflicting_columns(
        make_df(spark, LABELLED_SCHEMA, make_labelled_rows() + invalid_rows)
    )
    return train_language_model(labelled_df, steps=150)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(queries.language_id(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(labels)
    for doc_id, held_out, _, score in rows:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1
        )
    assert (
        np.mean(
            [labels[doc_id] == lang for doc_id, held_out, lang, _ in rows if held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (
            doc_id,
            text,
            "leak" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang,
            None,
            None,
        )
        for doc_id, text, lang in make_labelled_rows()
    ]
    result_df = queries.language_id(spark, write_corpus(tmp_path, documents=rows))
    assert {lang for (lang,) in collect_multiset(result_df, "lang_pred")} == set(
        SYLLABLES
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weight_names = ("embedding", "filters", "output", "bias")
    float64_model = replace(
        model, **{name: getattr(model, name).astype(float) / 2 for name in weight_names}
    )
    windows = rng.integers(256, size=(3, 132), dtype=np.uint8)
    labels = np.arange(3)

    def compute_loss() -> float:
        probabilities = float64_model._classify(
            float64_model._convolve(windows)[1].max(axis=0)
        )
        return -np.log(probabilities[labels, labels]).mean()

    for weights, gradient in zip(
        float64_model.weights, float64_model.gradients(windows, labels)
    ):
        delta = 1e-7 * rng.normal(size=weights.shape) * (weights != 0)
        loss_before = compute_loss()
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_prediction_uses_full_text(spark, model):
    rng = Random(3)
    text = f"{generate_text(rng, 3000, SYLLABLES['aa'])} {generate_text(rng, 9000, SYLLABLES['bb'])}"
    [(*_, lang, score)] = collect_rows(
        identify_languages(make_documents_df(spark, [(1, text)]), model)
    )
    assert lang == "bb" and 0.7 < score < 0.85


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = identify_languages(docs_df, model)
    assert model.languages == list(SYLLABLES) and "Exchange" not in get_physical_plan(
        result_df
    )
    predictions = collect_rows(result_df, "doc_id", "text", "lang_pred", "score")
    assert [row[:2] for row in predictions] == rows
    for _, text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)

    filtered_df = filter_known_languages(docs_df, model, min_score=0.9)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "text", "score") == [
        (row[1], "mine") for row in predictions if row[3] >= 0.9
    ]


def test_training_is_independent_of_partitioning(spark):
    rows = make_labelled_rows()
    baseline = train_language_model(
        make_df(spark, LABELLED_SCHEMA, rows), max_documents=30, steps=5
    )
    repartitioned = make_df(spark, LABELLED_SCHEMA, rows[::-1]).repartition(7)
    repartitioned = train_language_model(repartitioned, max_documents=30, steps=5)
    assert all(map(np.array_equal, baseline.weights, repartitioned.weights))


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("aa", ("aa", 1.0))])
def test_trains_with_zero_or_one_language(spark, lang, expected):
    docs_df = make_df(spark, LABELLED_SCHEMA, [(1, "kalo", lang), (2, "42", lang)])
    model = train_language_model(docs_df)
    assert collect_rows(identify_languages(docs_df, model), "lang_pred", "score") == [
        expected,
        ("und", 0),
    ]
    assert collect_rows(filter_known_languages(docs_df, model), "doc_id") == [(1,)]
