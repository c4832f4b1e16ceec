"""Tests for topic compaction output and shuffle volume."""

import random

import pytest

from shoptrail.operators import skew
from shoptrail.plans.topic.upkeep import save_compacted
from tests.support.results import rows
from tests.support.shop import create_dataset_df, message
from tests.support.shuffles import measure_shuffle_bytes


def test_unique_payloads_are_not_shuffled(spark, tmp_path):
    rng = random.Random(1)
    events = [
        {"_id": f"e{number}", "current_url": rng.randbytes(500).hex()}
        for number in range(1000)
    ]
    messages = [message(event) for event in events + events[:20]]
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: save_compacted(
            create_dataset_df(spark, "topic_messages", messages), str(tmp_path)
        ),
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(events)
    assert shuffle_bytes < 0.25 * sum(len(msg["msg_value"]) for msg in messages)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("bitmap_bits", [1, skew.BITMAP_BITS])
def test_writes_latest_payloads_regardless_of_bitmap_saturation(
    spark, tmp_path, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(skew, "BITMAP_BITS", bitmap_bits)
    empty_id_msg = message({"_id": ""})
    uppercase_id_msg = message(
        {"_id": "A", "time_stamp": 7, "collection": "search"}, msg_key=b"k"
    )
    earlier = [message({"_id": "a", "time_stamp": 1}, partition_id=3) for _ in range(2)]
    latest = message({"_id": "a"}, partition_id=1, at=5)
    tied = message(b'{"_id":"a"}', at=5)
    redelivered = message({"_id": "b", "time_stamp": 2})
    # The malformed payloads are synthetic test data.
    missing_id_msgs = [
        message(payload)
        for payload in (None, b"", b"\xff", b'{"_id": "a"', {"_id": None}, {})
    ]
    messages = [
        empty_id_msg,
        uppercase_id_msg,
        *earlier,
        latest,
        tied,
        redelivered,
        redelivered,
        *missing_id_msgs,
        *missing_id_msgs,
    ]

    compacted_df = save_compacted(
        create_dataset_df(spark, "topic_messages", messages), str(tmp_path)
    )

    assert rows(
        compacted_df.select("_id", "time_stamp", "collection", "copies", "versions")
    ) == [
        ("", None, None, 1, 1),
        ("A", 7, "search", 1, 1),
        ("a", None, None, 4, 3),
        ("b", 2, None, 2, 1),
    ]
    expected_df = create_dataset_df(
        spark, "topic_messages", [empty_id_msg, uppercase_id_msg, latest, redelivered]
    )
    assert rows(compacted_df.select(*expected_df.columns)) == rows(expected_df)


def test_empty_topic_produces_empty_table(spark, tmp_path):
    assert (
        rows(
            save_compacted(
                create_dataset_df(spark, "topic_messages", []), str(tmp_path)
            )
        )
        == []
    )
