"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from shoptrail.definitions import get_sql_definition
from shoptrail.llm import set_cells
from shoptrail.llm.jaccard_join import group_near_duplicates, find_similar_pairs
from shoptrail.llm.queries import near_copy_components
from tests.llm.support import (
    are_similar,
    documents,
    query_documents,
    apply_random_edits,
    random_words,
    shingle_set,
)
from tests.support.results import assert_same_rows, rows


def make_near_duplicate_corpus():
    """Generate texts keyed by document ID.

    Includes a large cluster with many pairs just below the similarity threshold, a chain of
    successive edits, exact duplicates, and otherwise unrelated texts that share a passage.
    """
    rng = random.Random(7)
    base = random_words(rng, 90)
    passage = random_words(rng, 60)
    edit_chain = [random_words(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    cluster = [apply_random_edits(rng, base, rng.randrange(1, 5)) for _ in range(120)]
    shared_passage_docs = [
        passage + random_words(rng, rng.randrange(25)) for _ in range(40)
    ]
    texts = [
        " ".join(words)
        for words in cluster + edit_chain + shared_passage_docs + cluster[:5] * 3
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.fixture
def small_chunks(monkeypatch, many_tasks):
    monkeypatch.setattr(set_cells, "SETS_PER_CHUNK", 8)


def test_query_matches_sql_definition(spark, corpus):
    expected = query_documents(corpus, get_sql_definition("near_copy_components"))
    assert rows(near_copy_components(spark, corpus)) == expected
    assert any(
        doc_id != component for doc_id, _, component in expected
    ), "the input should have near copies"


@pytest.mark.usefixtures("small_chunks")
def test_connected_components_match_reference_with_oversized_cells(spark):
    texts = make_near_duplicate_corpus()
    shingle_sets = {doc_id: shingle_set(text, 4) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        if are_similar(shingle_sets[left_id], shingle_sets[right_id], 85):
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    result_df = group_near_duplicates(documents(spark, texts.items()), 4, 0.85).drop(
        "set_id"
    )
    assert rows(result_df) == [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


@pytest.mark.usefixtures("small_chunks")
def test_similar_pairs_match_reference_with_oversized_cells(spark):
    texts = make_near_duplicate_corpus()
    canonical_ids = {}
    for doc_id, text in texts.items():
        canonical_ids.setdefault(frozenset(shingle_set(text, 5)), doc_id)
    pairs_df, members_df = find_similar_pairs(documents(spark, texts.items()))
    similar_pairs = [
        (a, b) for a, b in combinations(canonical_ids, 2) if are_similar(a, b, 80)
    ]
    expected = [
        (canonical_ids[b], canonical_ids[a], len(a & b) / len(a | b))
        for a, b in similar_pairs
    ]
    assert_same_rows(rows(pairs_df), sorted(expected))
    assert rows(members_df.drop("n_shingles")) == [
        (i, canonical_ids[frozenset(shingle_set(t, 5))]) for i, t in texts.items()
    ]


def test_handles_edge_cases_and_threshold_boundary(spark):
    words = [f"t{i}" for i in range(23)]
    long_doc_words = random_words(random.Random(1), 200_000)
    texts = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two words"),
        (5, "two\x0bWORDS "),
        (6, "two words more"),
    ]
    texts += [
        (7, "É"),
        (8, "é"),
        (9, " ".join(words)),
        (10, " ".join(words[:20])),
        (11, " ".join(words[4:])),
    ]
    texts += [
        (12, " ".join(long_doc_words)),
        (13, " ".join(long_doc_words[9:])),
        (None, "é"),
        (8, "é"),
        (14, "a"),
        (14, "é"),
    ]
    assert rows(
        group_near_duplicates(documents(spark, texts), 4, 0.85).drop("set_id")
    ) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[
            (9, 20, 9),
            (10, 17, 9),
            (11, 16, 11),
            (12, 199_997, 12),
            (13, 199_988, 12),
            (14, 1, 8),
        ],
    ]
