"""Tests for executor-side array kernels against pure Python reference implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.batches import (
    pack_by_shard,
    split_batches,
    unpack_array,
    rebatch_by_key,
)
from shoptrail.llm.ragged import Ragged
from shoptrail.llm.set_filters import (
    JaccardThreshold,
    generate_candidate_pairs,
    distinct_pairs,
    count_overlaps,
)
from shoptrail.llm.words import shingles, tokenize_whitespace
from tests.llm.support import are_similar, shingle_set

deterministic_settings = settings(
    max_examples=150, database=None, derandomize=True, deadline=None
)

FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\xa0",
    "eightchr",
    "x" * 63,
    "y" * 200,
]
texts = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    max_size=6,
)
similar_sets = st.lists(
    st.sets(st.integers(0, 25), max_size=5).map(set(range(3, 20)).symmetric_difference),
    max_size=12,
)


def to_ragged_array(sets):
    values = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    return Ragged.of_sizes(values, np.array(list(map(len, sets)), np.int64))


@deterministic_settings
@given(texts, st.integers(1, 3))
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, shingle_size):
    actual = shingles(
        tokenize_whitespace(pa.array(["cut off", *texts], pa.string())[1:]),
        shingle_size,
    ).as_sets()
    hashed_sets = [set(actual[row]) for row in range(len(actual))]
    expected_sets = [shingle_set(text, shingle_size) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected_sets))
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(expected_sets, 2)
    ]


@deterministic_settings
@given(similar_sets, st.sampled_from([50, 80, 85, 100]))
def test_block_skipping_keeps_all_similar_pairs(sets, threshold_percent):
    threshold = JaccardThreshold(threshold_percent / 100)
    ragged_sets = to_ragged_array(sets)
    prefixes = ragged_sets.where(
        ragged_sets.positions()
        < ragged_sets.per_value(threshold.prefix_length(ragged_sets.sizes))
    )
    candidate_batches = generate_candidate_pairs(
        prefixes.values,
        prefixes.per_value(ragged_sets.sizes),
        prefixes.positions(),
        threshold,
    )
    expected_pairs = {
        (b, a)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b], threshold_percent)
    }
    assert expected_pairs <= set(
        zip(*distinct_pairs(candidate_batches, prefixes.owners()))
    )


def test_position_and_length_filters_prune_candidates():
    sizes = np.array([100, 100, 100, 79])
    positions = np.array([0, 11, 12, 0])
    candidate_batches = generate_candidate_pairs(
        np.zeros(4), sizes, positions, JaccardThreshold(0.8)
    )
    assert list(zip(*distinct_pairs(candidate_batches, np.arange(4)))) == [(1, 0)]


@deterministic_settings
@given(similar_sets)
def test_pivot_based_overlap_counts_are_exact(sets):
    sets = [*sets, {1, 99}]
    left_indices, right_indices = np.tril_indices(len(sets), -1)
    assert count_overlaps(
        to_ragged_array(sets), left_indices, right_indices
    ).tolist() == [len(sets[a] & sets[b]) for a, b in zip(left_indices, right_indices)]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="85"):
        JaccardThreshold(85)


def test_rebatching_preserves_rows_and_key_groups():
    batch = pa.record_batch(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["aaaa", None, "b" * 50, "", "ccc", "dd"]}
    )
    output_batches = list(
        rebatch_by_key(split_batches([batch, batch[:0]], limit=4), "key")
    )
    assert pa.concat_batches(output_batches) == batch and len(output_batches) > 1
    assert all(
        left["key"][-1] != right["key"][0]
        for left, right in zip(output_batches, output_batches[1:])
    )


def test_packing_assigns_each_entry_to_one_shard():
    packed = pack_by_shard(np.array([300, 2, 300]), value=np.array([7, 8, 9]))
    assert packed.to_pydict() == {"shard": [2, 300], "value": [[8], [7, 9]]}
    assert unpack_array(packed, "value").tolist() == [8, 7, 9]
