"""Tests for benchmark leak detection against a dynamic programming edit distance reference."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import decontamination
from shoptrail.llm.decontamination import (
    find_benchmark_leaks,
    find_closest_match,
    flag_contamination,
)
from shoptrail.llm.queries import benchmark_contamination
from tests.llm.support import (
    documents,
    apply_random_edits,
    random_words,
    shingle_set,
    read_parquet_rows,
    table,
)
from tests.support.results import records, rows

ITEM_COLUMNS = {"item_id": pa.int64(), "text": pa.string()}


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_token != text_token),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=300, database=None, derandomize=True, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_edit_distance(pattern, text)


def test_candidate_filter_misses_no_matches_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 250)
    rng = random.Random(5)
    items = [random_words(rng, length, 9) for length in (3, 5, 9, 14, 20, 33, 70)]
    texts = [
        random_words(rng, rng.randrange(9), 9)
        + apply_random_edits(rng, item, rng.randrange(len(item) // 2), 9)
        for item in items * 15
    ]
    distances = [
        (d, i, *reference_edit_distance(item, text))
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    ]
    doc_rows, benchmark_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    actual = rows(
        find_benchmark_leaks(
            documents(spark, doc_rows), table(spark, ITEM_COLUMNS, benchmark_rows)
        )
    )
    assert actual == [row for row in distances if row[2] <= len(items[row[1]]) // 5]


def test_flags_corpus_leaks_without_false_positives(spark, corpus):
    texts, items = (
        dict(read_parquet_rows(corpus, *table_and_key, "text"))
        for table_and_key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    actual = records(benchmark_contamination(spark, corpus))
    leaks = {
        (row["doc_id"], leak["item_id"])
        for row in actual
        if row["contaminated"]
        for leak in row["leaks"]
    }
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id in items
        if items[item_id] in text
    }
    assert len(actual) == len(texts) and exact_matches and exact_matches <= leaks
    assert all(
        len(shingle_set(texts[doc_id], 3) & shingle_set(items[item_id], 3)) >= 5
        for doc_id, item_id in leaks
    )


def test_handles_edge_cases(spark):
    item = "What is the capital of Österreich?"
    benchmark_df = table(
        spark,
        ITEM_COLUMNS,
        [(1, item), (1, item), (2, None), (3, "?!"), (None, "an item without id")],
    )
    texts = [
        (1, None),
        (2, ""),
        (3, "WHAT is... the\ncapital of ÖSTERREICH"),
        (4, "what is the"),
        (5, "capital of it"),
    ]
    texts += [
        (6, "filler " * 400_000 + f"{item} " * 999),
        (None, "an item without id"),
        (2, ""),
    ]
    result_df = flag_contamination(documents(spark, texts), benchmark_df).select(
        "doc_id", "n_items", "leaks.end_word"
    )
    assert rows(result_df.where("n_items > 0")) == [
        (3, 1, [6]),
        (6, 1, [400_006]),
        (None, 1, [4]),
    ]
    assert rows(result_df.where("n_items = 0")) == [
        (doc_id, 0, []) for doc_id in (1, 2, 4, 5)
    ]


def test_detects_leaks_in_text_with_invalid_utf8(spark):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    docs_df = spark.sql(
        "SELECT 1 AS doc_id, concat(string(X'FF'), ' some item') AS text"
    )
    assert rows(
        find_benchmark_leaks(docs_df, table(spark, ITEM_COLUMNS, [(7, "Some item")]))
    ) == [(1, 7, 0, 3)]
