"""Tests for stream restarts and out-of-order events."""

import pytest
from shoptrail.schemas import EVENT_FIELDS
from shoptrail.streaming.runner import RunConfig, replay
from tests.support.results import rows
from tests.support.shop import append_parquet_file, make_event, make_order


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_each_row_once_across_micro_batches(spark, tmp_path, files):
    for _ in range(files):
        append_parquet_file(
            tmp_path / "events", "shop_events", [make_event() for _ in range(4)]
        )
    batch_sizes = []
    stream_df = replay(spark, str(tmp_path / "events"), EVENT_FIELDS)
    RunConfig(str(tmp_path / "checkpoint")).start(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).awaitTermination()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 4 * files


def test_small_replay_reduces_shuffle_partitions_without_changing_parent_session(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", "5000")
    stream_df = replay(
        spark,
        append_parquet_file(tmp_path, "shop_events", [make_event()]),
        EVENT_FIELDS,
    )
    assert (
        int(stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
