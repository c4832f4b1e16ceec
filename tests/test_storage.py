"""Tests for folders, tables, topics, the database and the shared workspace."""

import json
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from shoptrail import workspace
from shoptrail.errors import FolderInUseError, MissingSettingError
from shoptrail.sources.datasets import read_dataset
from shoptrail.sources.files import export_json, write_folder
from shoptrail.sources.paths import StoragePath
from shoptrail.sources.tables import DailyTable, FolderTable, KeyedTable
from shoptrail.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support.failures import SimulatedCrash, inject_crash
from tests.support.results import read_json_lines, rows
from tests.support.shop import append_parquet_file, message

FIELDS = {"id": "bigint", "amount": "int"}


def create_amounts_df(spark, *values):
    return spark.sql(f"FROM VALUES {', '.join(map(str, values))} AS pairs(id, amount)")


def create_failing_df(spark):
    return spark.range(2).selectExpr(
        "id", "int(raise_error('stopped on purpose')) AS amount"
    )


class TestFolders:
    def test_overwrite_backs_up_previous_output(self, spark, tmp_path):
        write_folder(create_amounts_df(spark, (1, 1)), str(tmp_path / "out"))
        assert (
            write_folder(
                create_amounts_df(spark, (2, 2), (3, 3)), str(tmp_path / "out")
            )
            == 2
        )
        [backup_path] = tmp_path.glob("out.replaced-*")
        assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(2, 2), (3, 3)]
        assert rows(spark.read.parquet(str(backup_path))) == [(1, 1)]

    def test_failed_write_preserves_previous_output(self, spark, tmp_path):
        write_folder(create_amounts_df(spark, (1, 1)), str(tmp_path / "out"))
        with pytest.raises(PySparkException):
            write_folder(create_failing_df(spark), str(tmp_path / "out"))
        assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(1, 1)]

    def test_rejects_folder_with_unrelated_files(self, spark, tmp_path):
        (tmp_path / "notes.txt").write_text("keep me")
        with pytest.raises(FolderInUseError):
            write_folder(create_amounts_df(spark, (1, 1)), str(tmp_path))
        with pytest.raises(FolderInUseError):
            FolderTable(spark, str(tmp_path), FIELDS).append(
                create_amounts_df(spark, (1, 1))
            )
        assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]

    def test_exports_timestamps_as_iso_8601_utc(self, spark, tmp_path):
        export_json(spark.sql("SELECT timestamp_millis(1500) AS at"), str(tmp_path))
        assert read_json_lines(tmp_path) == [{"at": "1970-01-01T00:00:01.500000Z"}]


class TestTables:
    def test_shallow_clone_does_not_modify_source(self, spark, tmp_path):
        create_amounts_df(spark, (1, 1)).write.parquet(str(tmp_path / "source"))
        source_files = set((tmp_path / "source").iterdir())
        table = FolderTable(spark, str(tmp_path / "copy"), FIELDS).create_if_absent(
            copy_of=str(tmp_path / "source")
        )
        table.append(create_amounts_df(spark, (2, 2)))
        snapshot_df = table.read()
        table.replace(table.read().where("id = 2"))
        assert (rows(snapshot_df), rows(table.read())) == ([(1, 1), (2, 2)], [(2, 2)])
        assert set((tmp_path / "source").iterdir()) == source_files

    def test_rows_and_progress_are_committed_atomically(self, spark, tmp_path):
        table = FolderTable(spark, str(tmp_path), FIELDS)
        table.replace(create_amounts_df(spark, (1, 1)), {"batch": 1})
        with inject_crash(StoragePath, "rename"), pytest.raises(SimulatedCrash):
            table.replace(create_amounts_df(spark, (2, 2)), {"batch": 2})
        assert (rows(table.read()), table.progress()) == ([(1, 1)], {"batch": 1})
        table.append(create_amounts_df(spark, (3, 3)))
        assert (rows(table.read()), table.progress()) == (
            [(1, 1), (3, 3)],
            {"batch": 1},
        )

    def test_reader_sees_commits_from_another_writer(self, spark, tmp_path):
        reader = FolderTable(spark, str(tmp_path), FIELDS)
        writer = FolderTable(spark, str(tmp_path), FIELDS)
        for row_count in (1, 2):
            writer.append(create_amounts_df(spark, (row_count, row_count)))
            assert reader.read().count() == row_count

    @pytest.mark.parametrize("max_segments", [1, 32])
    def test_upsert_keeps_latest_row_per_key(self, spark, tmp_path, max_segments):
        table = KeyedTable(spark, str(tmp_path), FIELDS, ["id"], max_segments)
        table.upsert(create_amounts_df(spark, (1, 1), (2, 1), (3, 1)))
        table.upsert(create_amounts_df(spark, (1, 2), (3, 2)), {"batch": 2})
        table.upsert(create_amounts_df(spark, (3, 3)))
        assert rows(table.read()) == [(1, 2), (2, 1), (3, 3)]
        assert rows(read_dataset(spark, str(tmp_path), {"amount": "int"})) == [
            (1,),
            (2,),
            (3,),
        ]
        assert table.progress() == {"batch": 2}
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            <= max_segments
        )

    def test_replace_days_overwrites_or_clears_only_listed_partitions(
        self, spark, tmp_path
    ):
        table = DailyTable(spark, str(tmp_path), FIELDS)
        table.replace_days(
            create_amounts_df(spark, (1, 1), (2, 1), (3, 1)).withColumn(
                "day", col("id")
            ),
            [1, 2, 3],
        )
        untouched_files = table.read_days([3]).inputFiles()
        table.replace_days(
            create_amounts_df(spark, (1, 2)).withColumn("day", col("id")), [1, 2]
        )
        assert (rows(table.read()), table.days()) == ([(1, 2), (3, 1)], {1, 3})
        assert table.read_days([3]).inputFiles() == untouched_files


class TestTopics:
    def test_append_continues_from_end_offsets(self, spark, tmp_path):
        topic = FolderTopic(
            spark,
            append_parquet_file(
                tmp_path, "topic_messages", [message(b"old", 0), message(b"old", 9)]
            ),
        )
        end_offsets = topic.end_offsets()
        assert (
            topic.append(
                spark.range(0, 6, numPartitions=2).selectExpr(
                    "binary('new') AS msg_value"
                )
            )
            == 6
        )
        appended_df = topic.read(after=end_offsets).select(
            "partition_id", "msg_offset", "msg_key", "msg_value"
        )
        expected_offsets = [
            (0, end_offsets[0] + 1),
            (0, end_offsets[0] + 2),
            (0, end_offsets[0] + 3),
            (1, 0),
            (1, 1),
            (1, 2),
        ]
        assert rows(appended_df) == [
            (*partition_offset, None, b"new") for partition_offset in expected_offsets
        ]
        assert rows(topic.read(through=end_offsets).select("msg_value")) == [
            (b"old",),
            (b"old",),
        ]

    def test_kafka_uri_is_parsed_into_connector_options(self, spark):
        topic = open_topic(
            spark,
            "kafka://one:9092,two:9092/clicks?partitions=2&kafka.security.protocol=SSL",
        )
        assert isinstance(topic, KafkaTopic)
        assert topic.reader_options({}) == {
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "kafka.security.protocol": "SSL",
            "subscribe": "clicks",
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        assert json.loads(topic.reader_options({1: 41})["startingOffsets"]) == {
            "clicks": {"0": -2, "1": 42}
        }

    def test_kafka_append_writes_unkeyed_values_with_acks_all(self, spark):
        with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
            assert (
                KafkaTopic(spark, "one:9092").append(
                    spark.sql("SELECT binary('{}') AS msg_value")
                )
                == 1
            )
        assert mock_save.call_args.args[0]._df.columns == ["value"]
        assert mock_save.call_args.kwargs == {
            "format": "kafka",
            "mode": "append",
            "topic": "product_views",
            "kafka.acks": "all",
            "kafka.bootstrap.servers": "one:9092",
        }

    def test_kafka_append_counts_and_writes_without_recomputing_input(self, spark):
        udf_calls = spark.sparkContext.accumulator(0)
        sent = []
        messages_df = spark.range(3).select(
            udf(lambda _: udf_calls.add(1) or b"{}", "binary")("id").alias("msg_value")
        )
        with mock.patch.object(
            DataFrameWriter,
            "save",
            lambda writer, **_: sent.extend(writer._df.collect()),
        ):
            assert (
                KafkaTopic(spark, "one:9092").append(messages_df.distinct())
                == len(sent)
                == 1
            )
        assert udf_calls.value == 3

    def test_payload_and_line_id_round_trip_through_kafka_records(self, spark):
        sent_df = to_kafka_records(
            spark.sql("SELECT binary('{}') AS msg_value, 7L AS line_id")
        )
        broker_cols = [
            "0 AS partition",
            "5L AS offset",
            "'t' AS topic",
            "now() AS timestamp",
            "NULL AS key",
        ]
        received_df = sent_df.selectExpr("*", *broker_cols)
        assert rows(
            from_kafka_records(received_df).select("msg_offset", "msg_value", "line_id")
        ) == [(5, b"{}", 7)]


class TestWorkspace:
    def test_intermediates_use_shared_folder_and_are_deleted_on_scope_exit(self, spark):
        outer = workspace.materialize(spark.range(2), "outer")
        with workspace.scope(spark):
            inner = workspace.write_intermediate(
                spark.range(4), "inner", total=F.sum("id")
            )
            assert (inner.size, inner.measures) == (4, {"total": 6})
            assert inner.folder.startswith(workspace.get_shared_folder(spark))
        assert not StoragePath(spark, inner.folder).exists()
        assert outer.count() == 2

    def test_discard_does_not_delete_unmanaged_folders(self, spark, tmp_path):
        workspace.Stored(spark.range(1), 1, {}, str(tmp_path)).discard()
        assert tmp_path.exists()

    def test_cluster_requires_shared_folder_config(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        configured_session = SimpleNamespace(
            conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
        )
        assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
        with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
