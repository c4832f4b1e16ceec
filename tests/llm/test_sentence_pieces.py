"""Tests for encoding parity with the sentencepiece package and for round-trip decoding."""

import os
from math import inf
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.piece_trie import PieceTrie, make_unigram_scorer
from shoptrail.llm.queries import document_pieces
from shoptrail.llm.sentence_pieces import (
    DEFAULT_MODEL,
    MODEL_DIR_ENV_VAR,
    PieceModel,
    detokenize,
    tokenize,
)
from tests.llm.support import documents, read_parquet_rows
from tests.support.results import get_executed_plan, rows

deterministic_settings = settings(
    max_examples=200, database=None, derandomize=True, deadline=None
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL).read_bytes())


def test_corpus_encoding_matches_sentencepiece_without_shuffle(spark, corpus, model):
    expected_ids = {
        doc_id: model.processor.encode(text)
        for doc_id, text in read_parquet_rows(corpus, "documents", "doc_id", "text")
    }
    result_df = document_pieces(spark, corpus)
    assert rows(result_df) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in sorted(expected_ids.items())
    ]
    plan = get_executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("Arrow") == 1


@deterministic_settings
@given(
    st.lists(
        st.text(" ▁\n\r\taeht=.<s>é😀\0", max_size=40) | st.text(max_size=10),
        max_size=5,
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(model, texts):
    encoded = model.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(model.processor.encode, texts))
    assert model.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@deterministic_settings
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.sets(st.text("ab", max_size=8)),
)
def test_unigram_segmentation_is_optimal(piece_scores, words):
    def compute_best_score(word):
        return (
            max(
                scores.get(word[:split], -inf) + compute_best_score(word[split:])
                for split in range(1, len(word) + 1)
            )
            if word
            else 0
        )

    scores = {"a": -5, "b": -6} | piece_scores
    for word, segmentation in zip(
        sorted(words),
        PieceTrie(scores, make_unigram_scorer(scores)).segment(sorted(words)),
    ):
        assert "".join(segmentation) == word and sum(
            map(scores.get, segmentation)
        ) == compute_best_score(word)


def test_shared_prefix_is_scored_once():
    scored_pieces = []
    list(
        PieceTrie("abcd", lambda _, piece: scored_pieces.append(piece) or -1.0).segment(
            ["abc", "abcd", "abd"]
        )
    )
    assert scored_pieces == list("abcdd")


def test_handles_edge_cases(spark, model):
    texts = [
        (1, None),
        (2, ""),
        (3, " " * 40),
        (4, "ab" * 50_000),
        (5, "word " * 300_000),
        (6, "x"),
        (6, "x"),
    ]
    texts.append((None, "y"))
    encoded_df = tokenize(documents(spark, texts))
    assert rows(encoded_df.drop("n_tokens")) == [
        (doc_id, model.processor.encode(text or "")) for doc_id, text in texts
    ]
    assert rows(detokenize(encoded_df)) == [
        (doc_id, text or "") for doc_id, text in texts
    ]


def test_decodes_null_control_and_invalid_ids(model):
    hello_ids = model.processor.encode("hello")
    utf8_lead_byte_id = model.byte_ids[0xC3]
    id_lists = pa.array(
        [
            None,
            [],
            [1, *hello_ids, 2],
            [*hello_ids, None, -5, 10**6],
            [utf8_lead_byte_id],
        ],
        pa.list_(pa.int32()),
    )
    assert model.decode(id_lists).to_pylist() == [
        "",
        "",
        "hello",
        "hello" + " ⁇ " * 3,
        "�",
    ]
