"""Helpers for starting streaming queries and replaying stored datasets as streams."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.skew import estimate_size_bytes
from shoptrail.schemas import EVENT_FIELDS, TOPIC_FIELDS, Fields, to_ddl
from shoptrail.sources.datasets import (
    EVENTS,
    MESSAGES,
    dataset_path,
    read_dataset,
    read_files,
)
from shoptrail.sources.tables import open_table_if_exists
from shoptrail.workspace import create_work_folder

REPLAY_BATCHES = 3

_MAX_FILES_PER_BATCH = 10_000
_MIN_BYTES_PER_PARTITION = 32 << 20
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` (e.g. "1 minute"), the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], object]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``write_batch``. The last batch may be retried after a restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.foreachBatch(write_batch).trigger(**trigger).start()


def replay(
    spark: SparkSession, path: str, fields: Fields, min_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet dataset as a stream of at least ``min_batches`` micro-batches, provided it has enough rows.

    Plain files are streamed in place. A table, or a dataset with too few files, is first staged in a work folder.
    """
    df = read_dataset(spark, path, fields)
    num_files = len(df.inputFiles())
    if num_files < min_batches or open_table_if_exists(spark, path, fields):
        path = create_work_folder(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", _rows_per_file(df.count(), min_batches)
        ).parquet(path)
        num_files = len(read_files(spark, path, fields).inputFiles())
    files_per_batch = min(max(num_files // min_batches, 1), _MAX_FILES_PER_BATCH)
    reader = _get_sized_session(spark, estimate_size_bytes(df)).readStream
    return (
        reader.schema(to_ddl(fields))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _get_sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return the session, or a clone with fewer shuffle partitions if it has more than the input needs.

    Each shuffle partition adds state store files to every batch.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_BYTES_PER_PARTITION
    )
    if int(spark.conf.get(_PARTITIONS_SETTING)) <= max_partitions:
        return spark
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(_PARTITIONS_SETTING, max_partitions)
    return cloned_session


def _rows_per_file(num_rows: int, min_batches: int) -> int:
    rows_per_batch = math.ceil(num_rows / min_batches)
    return (
        rows_per_batch
        if rows_per_batch * (min_batches - 1) < num_rows
        else max(num_rows // min_batches, 1)
    )


def replay_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Replay the given columns of the stored events as a stream."""
    return replay(
        spark,
        dataset_path(data_dir, EVENTS),
        {name: EVENT_FIELDS[name] for name in columns},
    )


def replay_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Replay the given columns of the stored topic as a stream."""
    return replay(
        spark,
        dataset_path(data_dir, MESSAGES),
        {name: TOPIC_FIELDS[name] for name in columns},
    )
