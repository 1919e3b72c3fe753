"""Tests for the pipeline stages on injected cases, and for every query on empty and all-null tables."""

from random import Random

import pytest

import corpus_pipeline
from platewatch.llm import queries
from platewatch.llm.tables import read_table
from platewatch.scratch import materialize
from tests.helpers import collect_multiset, collect_rows
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

RESULT_SCHEMAS = {
    queries.token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    queries.language_id: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.substring_dedup: "doc_id long, n_words long, n_removed long, kept_sha256 string",
    queries.toxicity: "doc_id long, held_out boolean, score double, predicted integer",
    queries.suffix_dedup: (
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ),
    queries.host_quality: (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean, kept boolean, rule_failed boolean,"
        " host_failure_rate double"
    ),
    queries.html_main_text: "page_id long, url string, text string, n_chars long",
    queries.near_duplicates: "doc_id long, n_shingles long, component_id long, kept boolean",
    queries.decontamination: (
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string,"
        " contaminated boolean"
    ),
    queries.packing: (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long,"
        " offset long"
    ),
}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="module")
def null_corpus(tmp_path_factory) -> str:
    column_counts = {"documents": 5, "labels": 3, "pages": 3, "benchmark": 2}
    tables = {
        name: [(None,) * n_columns] * 2 for name, n_columns in column_counts.items()
    }
    return write_corpus(tmp_path_factory.mktemp("null-corpus"), **tables)


@pytest.mark.parametrize("query", RESULT_SCHEMAS, ids=lambda query: query.__name__)
def test_query_handles_empty_and_all_null_tables(
    spark, empty_corpus, null_corpus, query
):
    result_df = query(spark, empty_corpus)
    actual_schema = ", ".join(
        f"{field.name} {field.dataType.typeName()}" for field in result_df.schema
    )
    assert actual_schema == RESULT_SCHEMAS[query] and collect_rows(result_df) == []
    first_row, second_row = collect_rows(query(spark, null_corpus).drop("offset"))
    assert first_row == second_row


def test_all_null_corpus_produces_empty_output(spark, null_corpus):
    assert collect_rows(corpus_pipeline.run(spark, null_corpus)) == []


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = Random(13)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(30)}
    passage = generate_text(rng, 60)
    question = generate_text(rng, 30)
    texts |= {
        100: None,
        101: "12 34 !",
        110: texts[3],
        111: replace_random_words(rng, texts[4], 2),
    }
    texts[120] = f"A beginning of its own.\n{passage} {generate_text(rng, 90)}"
    texts[121] = f"{generate_text(rng, 30)} {passage} And an\tend of its own."
    texts[130] = f"{generate_text(rng, 100)} {question.upper()}"
    rows = [
        (doc_id, text, "xx", "site", len(text or "")) for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, question)])

    docs_df = materialize(
        with_conflicting_columns(read_table(spark, data_dir, "documents"))
    )
    dropped_ids = {
        "language_id": [100, 101],
        "near_dedup": [110, 111],
        "decontamination": [130],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in dropped_ids.get(name, [])
        }
        if name == "substring_dedup":
            texts = {
                doc_id: text.replace(f"{passage} ", "")
                for doc_id, text in texts.items()
            }
        actual = sorted(
            collect_rows(output_df, "doc_id", "text", "n_chars", "n_words", "score")
        )
        assert actual == [
            (doc_id, text, len(text), "mine", "mine") for doc_id, text in texts.items()
        ]
        docs_df = output_df

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert set(collect_multiset(packed_df, "doc_id")) == {(doc_id,) for doc_id in texts}
    assert collect_multiset(packed_df) == collect_multiset(
        corpus_pipeline.packing(spark, docs_df, data_dir)
    )


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    rows = [(doc_id, text, "xx", None, None) for doc_id, text in make_edge_case_rows()]
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    doc_counts = collect_multiset(packed_df.where("start = 0"), "doc_id")
    expected = {0: 0, 8: 0, -5: 1, 100: 1, 101: 2, None: 2, 102: 0}
    assert {doc_id: doc_counts[(doc_id,)] for doc_id in expected} == expected
