"""Tests comparing skew-resistant operators with naive implementations on input spread over many tasks."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lead, rank, spark_partition_id

from shoptrail.operators import ordering, similarity
from shoptrail.operators.ordering import (
    split_skewed_blocks,
    with_lag_lead,
    with_rank,
    with_running_total,
)
from shoptrail.operators.patterns import (
    count_sequences,
    mine_frequent_patterns,
    compact_sequences,
)
from shoptrail.operators.skew import skew_join
from shoptrail.operators.temporal import asof_join_forward, with_lookback_summary
from shoptrail.workspace import materialize
from tests.support.results import (
    assert_same_rows,
    normalize_and_sort_rows,
    records,
    rows,
)
from tests.support.shop import create_df_from_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def chance():
    return random.Random(1)


@pytest.fixture
def skewed(spark, chance):
    """Return a DataFrame with key 0 in about half of the rows and many tied values."""
    values = [
        (max(chance.randrange(-20, 20), 0), row_id, chance.randrange(30))
        for row_id in range(2000)
    ]
    return materialize(create_df_from_tuples(spark, "key id value", values), "skewed")


def subsequences(items, max_length=4):
    return {
        pattern
        for length in range(1, max_length + 1)
        for pattern in combinations(items, length)
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_without_partition_skew(skewed, how):
    key_counts_df = materialize(
        skewed.groupBy("key").count().where("key % 5 != 4"), "facts"
    )
    joined_df = skew_join(skewed, key_counts_df, ["key"], "count", how, heavy_keys=2)
    assert rows(joined_df) == rows(skewed.join(key_counts_df, "key", how))
    assert (
        max(size for _, size in rows(joined_df.groupBy(spark_partition_id()).count()))
        < 500
    )


def test_running_totals_and_ranks_match_window_functions(skewed):
    window = Window.partitionBy("key")
    order_by = [desc("value"), "id"]
    preceding_total = F.sum("value").over(window.orderBy(*order_by)) - col("value")
    assert rows(with_running_total(skewed, ["key"], order_by, "value")) == rows(
        skewed.select("*", preceding_total, F.sum("value").over(window))
    )
    assert rows(with_rank(skewed, ["key"], ["value"])) == rows(
        skewed.select(
            "*", rank().over(window.orderBy("value")) - 1, F.count("*").over(window)
        )
    )


@pytest.mark.parametrize("block_length", [1, 7, 10_000])
def test_lag_lead_crosses_block_boundaries(skewed, block_length):
    offsets = {"a": -2, "b": 1, "c": 3}
    blocked_df = skewed.withColumn("block", floor(col("id") / block_length))
    lag_lead_df = with_lag_lead(blocked_df, ["key"], ["id"], "block", ["id"], **offsets)
    window = Window.partitionBy("key").orderBy("id")
    expected_cols = [
        lead("id", offset).over(window).alias(name) for name, offset in offsets.items()
    ]
    assert rows(
        lag_lead_df.selectExpr("id", "a.id AS a", "b.id AS b", "c.id AS c")
    ) == rows(skewed.select("id", *expected_cols))


def test_splitting_skewed_blocks_preserves_order(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_CUT", 20)
    blocked_df = skewed.withColumn("block", floor(col("id") / 1500))
    split_rows = rows(
        split_skewed_blocks(blocked_df, ["key"], ["id"], "block")
        .where("key = 0")
        .select("id", "block")
    )
    blocks = [block for _, block in split_rows]
    assert blocks == sorted(blocks) and max(Counter(blocks).values()) < len(blocks) / 5
    assert not {block for row_id, block in split_rows if row_id < 1500} & {
        block for row_id, block in split_rows if row_id >= 1500
    }


def test_time_range_bounds_are_inclusive(spark, chance):
    left_rows = [(chance.randrange(3), chance.randrange(1, 400)) for _ in range(300)]
    right_rows = [
        (chance.randrange(2), ts, ts) for ts in chance.choices(range(1, 400), k=90)
    ]
    input_dfs = create_df_from_tuples(
        spark, "key time_stamp", left_rows
    ), create_df_from_tuples(spark, "key time_stamp at", right_rows)

    def get_timestamps_between(key, start, end):
        return [
            ts
            for right_key, ts, _ in right_rows
            if right_key == key and start <= ts <= end
        ]

    expected_asof = [
        (key, ts, min(get_timestamps_between(key, ts, ts + 10), default=None))
        for key, ts in left_rows
    ]
    assert rows(asof_join_forward(*input_dfs, ["key"], 10)) == normalize_and_sort_rows(
        expected_asof
    )
    lookback_matches = [
        (key, ts, get_timestamps_between(key, ts - 10, ts)) for key, ts in left_rows
    ]
    expected_summaries = [
        (key, ts, len(matches), min(matches, default=None), max(matches, default=None))
        for key, ts, matches in lookback_matches
    ]
    assert rows(
        with_lookback_summary(*input_dfs, ["key"], "at", 10)
    ) == normalize_and_sort_rows(expected_summaries)


def test_compaction_preserves_all_short_subsequences(spark, chance):
    words = ["".join(letters) for letters in product("abc", repeat=6)]
    words += [
        "".join(chance.choices("abcd", [20, 8, 1, 1], k=28)) for _ in range(40)
    ] + ["ab" * 200]
    letters_df = create_df_from_tuples(
        spark,
        "word at letter",
        [
            (word, *indexed_letter)
            for word in words
            for indexed_letter in enumerate(word)
        ],
    )
    compacted = dict.fromkeys(words, "")
    for word, _, letter in rows(
        compact_sequences(letters_df, ["word"], ["at"], "letter")
    ):
        compacted[word] += letter
    assert len(compacted.pop("ab" * 200)) <= 2 * 2 + 3 * 2
    assert [
        word
        for word in compacted
        if subsequences(compacted[word]) != subsequences(word)
    ] == []


def test_finds_all_frequent_patterns(spark, chance):
    sequences = [
        chance.choices("abcdef", [9, 5, 3, 2, 1, 0.1], k=chance.randrange(9))
        for _ in range(200)
    ]
    counts = Counter(pattern for items in sequences for pattern in subsequences(items))
    levels = mine_frequent_patterns(
        count_sequences(
            create_df_from_tuples(spark, "items", [(items,) for items in sequences])
        ),
        12,
        4,
    )
    actual = {
        tuple(row["pattern"]): row["count"]
        for level in levels
        for row in records(level)
    }
    assert actual == {
        pattern: count for pattern, count in counts.items() if count >= 12
    }


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(3, 4)])
def test_finds_all_similar_sets_when_sharded(spark, chance, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "_SETS_PER_SHARD", 8)
    monkeypatch.setattr(similarity, "_MEMBERS_PER_SHARD", 3)
    sets = {
        set_id: {-1, *chance.sample(range(14), chance.randrange(1, 12))}
        for set_id in range(80)
    }
    membership_rows = [(set_id, member) for set_id in sets for member in sets[set_id]]
    memberships_df = create_df_from_tuples(spark, "set_id member", membership_rows * 2)
    eligible_ids = [set_id for set_id in sets if len(sets[set_id]) >= 3]
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_ids, 2)
    ]
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection >= threshold * union
    ]
    assert_same_rows(
        rows(similarity.find_similar_sets(memberships_df, threshold, min_size=3)),
        expected,
    )
