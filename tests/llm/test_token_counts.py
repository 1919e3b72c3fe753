"""Tests for token counts against the tokenizer libraries' output on unsplit texts."""

from functools import cache
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.llm import queries
from platewatch.llm.encoders import SentencePieceEncoder, TokenizersEncoder
from platewatch.llm.tables import tokenizer_path
from platewatch.llm.token_counts import count_tokens
from tests.helpers import (
    collect_multiset,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_ragged_array,
    with_conflicting_columns,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [*" \n\r\t  　\u0085▁é漢😀.,'s1", " ", " ", "the", "'ll", "<|endoftext|>"]


@cache
def library(name: str):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str):
    encoder_cls = SentencePieceEncoder if name.endswith(".model") else TokenizersEncoder
    return encoder_cls(Path(tokenizer_path(name)).read_bytes())


def test_only_tokenizers_with_safe_split_points_are_splittable():
    assert [encoder(name).splittable for name in TOKENIZER_FILES] == [True, True, False]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4)
)
def test_splitting_preserves_token_ids(name, texts):
    segments, is_continuation, segment_offsets = encoder(name).split(
        make_ragged_array(texts)
    )
    token_ids = encoder(name).encode(segments, is_continuation)
    bounds = token_ids.offsets[segment_offsets]
    actual = [
        token_ids.values[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])
    ]
    assert actual == [library(name)(text) for text in texts]


def test_splits_long_text_into_even_segments():
    segments, _, _ = encoder(TOKENIZER_FILES[0]).split(
        make_ragged_array(["some words " * 5000]), 256
    )
    assert len(segments) > 200 and segments.lengths.max() < 270


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_cases_and_conflicting_columns(spark, name):
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows)), tokenizer_path(name)
    )
    assert collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "id") == [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")), "mine")
        for doc_id, text in rows
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_invalid_utf8_counts_as_replacement_character(spark):
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    counts_df = count_tokens(invalid_utf8_df, tokenizer_path(TOKENIZER_FILES[0]))
    assert collect_rows(counts_df, "n_bytes", "n_tokens") == [
        (5, len(library(TOKENIZER_FILES[0])("a�b")))
    ]


def test_rejects_unsupported_tokenizer_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(make_documents_df(spark, []), "vocabulary.txt")


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected_counts = [len(library(TOKENIZER_FILES[0])(doc["text"])) for doc in docs]
    assert sorted(
        collect_multiset(queries.token_counts(spark, sample_dir)).elements()
    ) == [
        (doc["doc_id"], len(doc["text"].encode()), count, count > 4096)
        for doc, count in zip(docs, expected_counts)
    ]
