"""Tests for line deduplication against a brute-force comparison of each line with all preceding lines."""

import random

import pytest

from shoptrail.llm import line_dedup, set_cells
from shoptrail.llm.line_dedup import drop_duplicate_lines, repeated_lines
from tests.llm.support import (
    are_similar,
    documents,
    apply_random_edits,
    random_words,
    shingle_set,
    read_parquet_rows,
)
from tests.support.results import rows


def expected_duplicate_lines(texts, threshold_percent, shingle_size):
    lines = [
        (i, n, shingle_set(line, shingle_size))
        for i, text in sorted(texts)
        for n, line in enumerate(text.split("\n"))
    ]
    return [
        (doc_id, line_number)
        for index, (doc_id, line_number, shingles) in enumerate(lines)
        if any(
            are_similar(shingles, prev_shingles, threshold_percent)
            for *_, prev_shingles in lines[:index]
        )
    ]


def make_near_duplicate_lines():
    rng = random.Random(3)
    base_lines = [random_words(rng, length, 300) for length in (4, 12, 40, 40, 40, 400)]
    lines = [
        " ".join(apply_random_edits(rng, rng.choice(base_lines), rng.randrange(9), 300))
        for _ in range(300)
    ]
    return [(-i, "\n".join(lines[i::40])) for i in range(1, 40)]


def test_matches_reference_on_corpus_and_synthetic_near_duplicates(spark, corpus):
    texts = (
        read_parquet_rows(corpus, "documents", "doc_id", "text")[::8]
        + make_near_duplicate_lines()
    )
    assert rows(repeated_lines(documents(spark, texts))) == expected_duplicate_lines(
        texts, 80, 1
    )


@pytest.mark.usefixtures("many_tasks")
def test_list_and_cell_size_limits_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(set_cells, "SETS_PER_CHUNK", 8)
    for name, value in {
        "COUNT_SLOTS": 512,
        "LEAST_CROWD": 6,
        "LONGEST_SCREENED_LEVEL": 30,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    assert rows(
        repeated_lines(documents(spark, make_near_duplicate_lines()), 0.7, 2)
    ) == expected_duplicate_lines(make_near_duplicate_lines(), 70, 2)


def test_handles_edge_cases_and_threshold_boundary(spark):
    long_line = " ".join(f"t{i}" for i in range(100_000))
    texts = [
        (1, "a b c d e\n\n \nA  b c d\r\na b c\n"),
        (2, None),
        (3, ""),
        (4, "e d c b a"),
        (4, "e d c b a"),
    ]
    texts += [
        (None, "x"),
        (5, f"x\n{long_line}\n\n{long_line} more"),
        (6, "\n".join(["y"] * 30_000)),
    ]
    assert rows(drop_duplicate_lines(documents(spark, texts))) == [
        (1, 6, 1, [3], "a b c d e\n\n \na b c\n"),
        (2, 1, 0, [], ""),
        (3, 1, 0, [], ""),
        (4, 1, 1, [0], ""),
        (5, 4, 1, [3], f"x\n{long_line}\n"),
        (6, 30_000, 29_999, list(range(1, 30_000)), "y"),
    ]
