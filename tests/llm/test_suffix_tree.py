"""Tests for the suffix tree against a reference implementation, and against its unigram baseline on held-out texts."""

import random
from collections import Counter
from functools import cache
from itertools import pairwise
from math import log, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf

from shoptrail.definitions import get_sql_definition
from shoptrail.llm import suffix_tree
from shoptrail.llm.batches import shard_count
from shoptrail.llm.queries import language_model_scores
from shoptrail.llm.suffix_tree import fit_suffix_tree, score_texts
from tests.llm.support import documents, query_documents, random_words, tokenize
from tests.support.results import assert_same_rows, rows
from tests.support.shuffles import measure_shuffle_bytes

START, END = "THE START", "THE END"


def build_reference_suffix_tree(texts, depth=3, min_count=3, min_gain=3.0):
    """Return a function that computes P(token | history), and the training vocabulary."""
    sequences = [(START, *tokenize(text), END) for text in texts]
    ngram_orders = range(1, depth + 2)
    counts = Counter(
        seq[i : i + n]
        for seq in sequences
        for n in ngram_orders
        for i in range(len(seq) - n + 1)
    )
    vocabulary = {token for seq in sequences for token in seq[1:]}
    smoothed_total = sum(len(seq) - 1 for seq in sequences) + len(vocabulary) + 1

    @cache
    def get_discounted_probs(context):
        next_tokens = [
            token for token in vocabulary if counts[*context, token] >= min_count
        ]
        return {
            token: (counts[*context, token] - 0.75) / counts[context]
            for token in next_tokens
        }

    @cache
    def get_smoothed_prob(context, token):
        if not context:
            return (counts[(token,)] + 1) / smoothed_total
        discounted_probs = get_discounted_probs(context)
        backoff_weight = (1 - sum(discounted_probs.values())) / (
            1
            - sum(
                get_smoothed_prob(context[1:], next_token)
                for next_token in discounted_probs
            )
        )
        return discounted_probs.get(
            token, backoff_weight * get_smoothed_prob(context[1:], token)
        )

    def meets_min_gain(context):
        prob_pairs = [
            (get_smoothed_prob(context, token), get_smoothed_prob(context[1:], token))
            for token in {*vocabulary, "UNSEEN"}
        ]
        return (
            counts[context] * sum(p * log(p / q) for p, q in prob_pairs)
            >= min_gain * len(get_discounted_probs(context))
            > 0
        )

    informative_contexts = [
        context
        for context in counts
        if len(context) <= depth and meets_min_gain(context)
    ]
    retained_contexts = {
        context[start:]
        for context in informative_contexts
        for start in range(len(context))
    } | {()}

    def get_prob(history, token):
        return get_smoothed_prob(
            next(
                history[i:]
                for i in range(len(history) + 1)
                if history[i:] in retained_contexts
            ),
            token,
        )

    return get_prob, vocabulary


def test_unigram_baseline_matches_sql_definition_and_tree_outperforms_it(spark, corpus):
    scored_rows = rows(language_model_scores(spark, corpus))
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, held_out, *_ in scored_rows
    )
    train_ids = pa.table({"doc_id": [row[0] for row in scored_rows if not row[1]]})
    expected = query_documents(
        corpus, get_sql_definition("add_one_scores"), training=train_ids
    )
    assert_same_rows([(row[0], *row[2:6]) for row in scored_rows], expected)
    gains = [
        score - baseline_score
        for _, held_out, *_, baseline_score, score in scored_rows
        if held_out
    ]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.8 * len(gains)


@pytest.mark.usefixtures("many_tasks")
def test_scores_match_normalized_reference_distribution(spark):
    rng = random.Random(4)
    phrases = ["a b c d", "x b c e", "y z c f", "A b"]
    texts = [
        " ".join(rng.choice([*phrases, *random_words(rng, 3, 40)]) for _ in range(12))
        for _ in range(80)
    ]
    get_prob, vocabulary = build_reference_suffix_tree(texts[:60])
    for history in [(START,), ("a", "b", "c"), ("z", "c"), ("never",)]:
        assert sum(
            get_prob(history, token) for token in {*vocabulary, "UNSEEN"}
        ) == pytest.approx(1)
    assert get_prob(("a", "b", "c"), "d") > 0.9 > 0.6 > get_prob(("b", "c"), "d")

    texts += ["", None, "never seen a b c"]
    sequences = [(START, *tokenize(text), END) for text in texts]
    expected = [
        sum(log10(get_prob(seq[:i], seq[i])) for i in range(1, len(seq)))
        for seq in sequences
    ]
    docs_df = documents(spark, enumerate(texts))
    tree = fit_suffix_tree(docs_df.where("doc_id < 60"))
    for hot_key_fraction in (1e-9, 0.05):
        result_df = score_texts(docs_df, tree, hot_key_fraction).select(
            "doc_id", "score"
        )
        assert_same_rows(rows(result_df), list(enumerate(expected)))


def test_handles_edge_cases(spark):
    docs_df = documents(
        spark, [(1, None), (2, "a A"), (2, "a A"), (None, "b"), (3, "new " * 700_000)]
    )
    tree = fit_suffix_tree(docs_df.where("doc_id IS DISTINCT FROM 3"))
    assert (tree.train_tokens, tree.distinct_tokens) == (9, 3)
    expected = [(1, 1, 1, log10(5 / 13)), *[(2, 3, 3, 3 * log10(5 / 13))] * 2]
    expected += [
        (3, 700_001, 1, log10(5) - 700_001 * log10(13)),
        (None, 2, 2, log10(2 / 13 * 5 / 13)),
    ]
    assert_same_rows(rows(score_texts(docs_df, tree).drop("score")), expected)
    assert (
        rows(
            score_texts(docs_df.where("doc_id = 2"), fit_suffix_tree(docs_df.limit(0)))
        )
        == [(2, 3, 0, 0.0, 0.0)] * 2
    )


@pytest.mark.usefixtures("many_tasks")
def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark):
    texts = ["one rare", "two rare words", "three quite rare words", "never seen"]
    unique_id_df = documents(spark, enumerate(texts))
    tree = fit_suffix_tree(unique_id_df.where("doc_id < 3"))
    expected = rows(score_texts(unique_id_df, tree).drop("doc_id"))
    result_df = score_texts(documents(spark, zip([7, 7, None, None], texts)), tree)
    assert_same_rows(rows(result_df.drop("doc_id")), expected)


def test_scoring_reads_each_text_once_across_ngram_orders(spark):
    docs_df = documents(spark, enumerate(["a b c d e"] * 5))
    read_count = spark.sparkContext.accumulator(0)
    tree = fit_suffix_tree(docs_df)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    assert (
        len(tree.levels) == 4
        and len(
            rows(score_texts(docs_df.withColumn("text", count_reads("text")), tree))
        )
        == 5
    )
    assert read_count.value == 5


def test_counting_does_not_shuffle_both_hashes_of_every_bigram(spark):
    rng = random.Random(1)
    num_docs = 400
    words_per_doc = 1000
    docs_df = documents(
        spark,
        enumerate(" ".join(random_words(rng, words_per_doc)) for _ in range(num_docs)),
    )
    assert (
        measure_shuffle_bytes(spark, lambda: fit_suffix_tree(docs_df, depth=1))
        < 13 * num_docs * words_per_doc
    )


@pytest.mark.parametrize("listed", [16, 1 << 16])
def test_shard_size_is_bounded_under_skew_regardless_of_broadcast_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(suffix_tree, "_COMMON_SUFFIXES", listed)
    rng = np.random.default_rng(1)
    num_tokens = 1_000_000
    suffixes = rng.integers(1 << 63, size=50_000)[rng.zipf(1.4, num_tokens) % 50_000]
    distinct_suffixes, counts = np.unique(suffixes, return_counts=True)
    assert counts.max() > 0.3 * num_tokens
    suffix_counts_df = spark.createDataFrame(
        pa.table({"suffix": distinct_suffixes, "suffix_count": counts})
    )
    keys = rng.integers(1 << 63, size=num_tokens, dtype=np.uint64)
    _, shard_sizes = np.unique(
        suffix_tree._SuffixPartitioner(suffix_counts_df, num_tokens).of(keys, suffixes),
        return_counts=True,
    )
    assert shard_sizes.max() < num_tokens / shard_count(num_tokens)


@pytest.mark.usefixtures("many_tasks")
def test_bigram_counts_are_exact_with_edge_cases_and_hot_key(spark):
    rng = random.Random(2)
    texts = [" the ".join(random_words(rng, 30, vocabulary=25)) for _ in range(30)] + [
        None,
        "",
        " ",
    ]
    docs_df = documents(spark, [(rng.choice([None, 1, 2]), text) for text in texts] * 2)
    tree = fit_suffix_tree(docs_df, depth=1, min_gain=float("-inf"))
    bigram_counts = Counter(
        bigram
        for text in texts * 2
        for bigram in pairwise((START, *tokenize(text), END))
    )
    assert sorted(rows(tree.levels[1].select("count"))) == sorted(
        (count,) for count in bigram_counts.values() if count >= 3
    )
