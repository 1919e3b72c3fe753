"""Tests that multi-stage operators return the same result when tasks fail and are retried."""

from random import Random

import pytest
from pyspark import TaskContext

from platewatch.llm import frames, near_duplicates, packing, queries, repeats
from platewatch.llm.suffixes import remove_repeated_bytes
from tests.helpers import collect_multiset
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text


def map_batches_and_fail_once(rows, schema, process):
    def fail_on_first_attempt(batches):
        yield from process(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return frames.map_batches(rows, schema, fail_on_first_attempt)


@pytest.mark.parametrize(
    "module, operator",
    [
        (near_duplicates, near_duplicates.near_duplicate_groups),
        (repeats, remove_repeated_bytes),
        (packing, queries.packed_pieces),
    ],
)
def test_result_is_unchanged_when_tasks_fail_after_emitting_output(
    spark, monkeypatch, module, operator
):
    rng = Random(14)
    base_texts = [generate_text(rng, 200) for _ in range(8)]
    texts = [
        replace_random_words(rng, text, n_edits)
        for text in base_texts
        for n_edits in (0, 1, 2, 30)
    ]
    docs_df = make_documents_df(spark, enumerate(texts)).coalesce(2)
    expected = collect_multiset(operator(docs_df).drop("spans"))
    monkeypatch.setattr(module, "map_batches", map_batches_and_fail_once)
    assert collect_multiset(operator(docs_df).drop("spans")) == expected
