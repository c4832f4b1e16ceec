"""Tests for sharded lookups against an in-memory dictionary."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import lookups
from shoptrail.llm.lookups import KeyFilter, lookup_and_sum
from shoptrail.llm.ragged import Ragged
from tests.llm.support import table
from tests.support.results import assert_same_rows, rows


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("hot_count", [0, 30, 100])
def test_sums_do_not_depend_on_broadcast_threshold(spark, hot_count):
    def parse_keys(texts):
        key_lists = pa.array(
            [list(map(int, text.split())) for text in texts.to_pylist()],
            pa.list_(pa.int64()),
        )
        return Ragged(
            key_lists.values.to_numpy(), key_lists.offsets.to_numpy().astype(np.int64)
        )

    rng = random.Random(5)
    keys_per_row = [
        [rng.randrange(-60, 60) for _ in range(length)] for length in range(30)
    ]
    # The first of the three shards has no lookup entries.
    values_by_key = {key: rng.random() for key in range(-40, 40) if key % 3}
    schema = {"key": pa.int64(), "count": pa.int64(), "value": pa.float64()}
    lookup_df = table(
        spark, schema, [(key, abs(key), value) for key, value in values_by_key.items()]
    ).select(*schema)
    texts = [
        (row_id, " ".join(map(str, keys))) for row_id, keys in enumerate(keys_per_row)
    ]
    docs_df = table(spark, {"row": pa.int64(), "text": pa.string()}, texts)
    expected = [
        (row_id, len(keys), sum((values_by_key.get(key, 0) for key in keys), 0.0))
        for row_id, keys in enumerate(keys_per_row)
    ]
    assert_same_rows(
        rows(lookup_and_sum(docs_df, parse_keys, lookup_df, hot_count, shards=3)),
        expected,
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    present_keys, absent_keys = np.random.default_rng(6).integers(
        -(1 << 63), 1 << 63, (2, 5000)
    )
    key_filter = KeyFilter(spark.createDataFrame(pa.table({"key": present_keys})))
    assert (
        key_filter.may_hold(present_keys).all()
        and key_filter.may_hold(absent_keys).sum() < 10
    )


def test_key_filter_scales_with_key_count(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BITMAP_BITS", 1 << 10)
    present_keys, absent_keys = np.random.default_rng(7).integers(
        -(1 << 63), 1 << 63, (2, 20_000)
    )
    key_filter = KeyFilter(
        spark.createDataFrame(pa.table({"key": present_keys})), len(present_keys)
    )
    assert (
        key_filter.may_hold(present_keys).all()
        and key_filter.may_hold(absent_keys).mean() < 0.125
    )
