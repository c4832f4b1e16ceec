"""Message topic abstraction, backed by either Kafka or a folder of Parquet files."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptrail.errors import MissingSettingError
from shoptrail.schemas import TOPIC_FIELDS, TOPIC_NAME
from shoptrail.sources.datasets import stream_files, read_files, read_files_or_empty
from shoptrail.sources.files import write_and_count
from shoptrail.sources.paths import StoragePath
from shoptrail.workspace import write_intermediate

# Maps each partition to the highest offset reached. A topic has a fixed number of partitions.
Offsets = Mapping[int, int]

# Header identifying the feed line a message originated from; null for other messages.
ORIGIN_COLUMN = "line_id"

_FOLDER_FIELDS = TOPIC_FIELDS | {ORIGIN_COLUMN: "bigint"}
_FOLDER_PARTITIONS = 1024

# Number of bits `monotonically_increasing_id` uses for the row index within a task.
_ROW_BITS = 33


class Topic(ABC):
    """Base class for topics whose messages have the ``TOPIC_FIELDS`` columns and the ``line_id`` header."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the topic exists and can be read."""

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset in micro-batches of bounded size."""

    @abstractmethod
    def append(self, messages: DataFrame) -> int:
        """Publish each ``msg_value`` without a key and return the message count once all are acknowledged."""

    @abstractmethod
    def _scan(self, after: Offsets) -> DataFrame:
        """Read all messages past the ``after`` offsets. The result may also include earlier messages."""

    def read(
        self, after: Offsets | None = None, through: Offsets | None = None
    ) -> DataFrame:
        """Read the available messages, optionally bounded by ``after`` (exclusive) and ``through`` (inclusive).

        Partitions missing from ``after`` are read from the start; those missing from ``through`` are skipped.
        """
        after = after or {}
        messages = self._scan(after)
        if after:
            messages = messages.where(~_end_offset_filter(after))
        return (
            messages if through is None else messages.where(_end_offset_filter(through))
        )

    def end_offsets(self, after: Offsets | None = None) -> dict[int, int]:
        """Return the highest offset of each partition that has messages past ``after``."""
        return dict(
            self.read(after).groupBy("partition_id").agg(F.max("msg_offset")).collect()
        )


def _end_offset_filter(offsets: Offsets) -> Column:
    predicates = [
        f"(partition_id = {partition} AND msg_offset <= {offset})"
        for partition, offset in offsets.items()
    ]
    return expr(" OR ".join(predicates) or "false")


class FolderTopic(Topic):
    """A Parquet-backed topic. If ``copy_of`` is set, that topic's files are included read-only."""

    def __init__(self, spark: SparkSession, path: str, copy_of: str | None = None):
        self.spark = spark
        self.path = path
        self._copy_of = copy_of
        self._ends: dict[int, int] = {}

    def exists(self) -> bool:
        return bool(self._copy_of) or StoragePath(self.spark, self.path).exists()

    def read_stream(self) -> DataFrame:
        stream_df = stream_files(self.spark, self.path, _FOLDER_FIELDS)
        return (
            stream_files(self.spark, self._copy_of, _FOLDER_FIELDS).union(stream_df)
            if self._copy_of
            else stream_df
        )

    def append(self, messages: DataFrame) -> int:
        """Append messages without a shuffle: each task assigns the next offsets of one topic partition."""
        if self.exists():
            self._ends |= self.end_offsets(after=self._ends)
        partition_expr, offset_expr = _next_position(self._ends)
        records = messages.selectExpr(
            f"{partition_expr} AS partition_id",
            f"{offset_expr} AS msg_offset",
            f"'{TOPIC_NAME}' AS topic",
            "current_timestamp() AS broker_time",
            "binary(NULL) AS msg_key",
            "msg_value",
            (
                ORIGIN_COLUMN
                if ORIGIN_COLUMN in messages.columns
                else f"bigint(NULL) AS {ORIGIN_COLUMN}"
            ),
        )
        return write_and_count(
            records, lambda writer: writer.parquet(self.path, mode="append")
        )

    def _scan(self, after: Offsets) -> DataFrame:
        if not self._copy_of:
            return read_files(self.spark, self.path, _FOLDER_FIELDS)
        source_df = read_files(self.spark, self._copy_of, _FOLDER_FIELDS)
        return source_df.union(
            read_files_or_empty(self.spark, self.path, _FOLDER_FIELDS)
        )


def _next_position(end_offsets: Offsets) -> tuple[str, str]:
    """Build SQL for a new message's partition and offset. Tasks sharing a partition get disjoint offset ranges."""
    partition_expr = f"bigint(spark_partition_id() % {_FOLDER_PARTITIONS})"
    next_offsets = ", ".join(
        f"{partition}L, {offset + 1}L" for partition, offset in end_offsets.items()
    )
    base_offset = (
        f"coalesce(map({next_offsets})[{partition_expr}], 0)" if end_offsets else "0"
    )
    task_offset = (
        f"shiftleft(spark_partition_id() DIV {_FOLDER_PARTITIONS}, {_ROW_BITS})"
    )
    row_index = f"monotonically_increasing_id() % {1 << _ROW_BITS}"
    return partition_expr, f"{base_offset} + {task_offset} + {row_index}"


class KafkaTopic(Topic):
    """A Kafka-backed topic. Requires Spark's Kafka connector.

    Seeking to saved offsets requires a starting offset for every partition, so set ``partitions``
    for efficient incremental reads. ``options`` are passed through to the connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str = TOPIC_NAME,
        partitions: int = 0,
        **options: str,
    ):
        self.spark = spark
        self.name = name
        self._partitions = int(partitions)
        self._options = {"kafka.bootstrap.servers": servers, **options}

    def exists(self) -> bool:
        """Check for the topic by attempting a read, since the connector has no existence check."""
        try:
            self._scan({}).isEmpty()
        except (Py4JJavaError, PySparkException) as error:
            if "UnknownTopicOrPartition" in str(error):
                return False
            raise
        return True

    def reader_options(self, after: Offsets) -> dict[str, str]:
        """Build the connector's read options, starting past the ``after`` offsets when possible."""
        starting_offsets = "earliest"
        if after and self._partitions:
            earliest = -2
            offsets = {
                partition: after[partition] + 1 if partition in after else earliest
                for partition in range(self._partitions)
            }
            starting_offsets = json.dumps({self.name: offsets})
        return {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
            **self._options,
        }

    def read_stream(self) -> DataFrame:
        options = {"maxOffsetsPerTrigger": "100000000"} | self.reader_options({})
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def append(self, messages: DataFrame) -> int:
        """Stage and count the messages before publishing them, since the connector reports no count.

        Delivery is at-least-once: a retried task may produce duplicates.
        """
        staged = write_intermediate(to_kafka_records(messages), "kafka-records")
        options = {"topic": self.name, "kafka.acks": "all", **self._options}
        staged.rows.write.save(format="kafka", mode="append", **options)
        staged.discard()
        return staged.size

    def _scan(self, after: Offsets) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options(after))
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the library's message schema."""
    origin_expr = (
        f"get(filter(headers, header -> header.key = '{ORIGIN_COLUMN}'), 0).value"
    )
    return records.selectExpr(
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "topic",
        "timestamp AS broker_time",
        "key AS msg_key",
        "value AS msg_value",
        f"try_cast(string({origin_expr}) AS bigint) AS {ORIGIN_COLUMN}",
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed records for the Kafka sink."""
    headers_expr = f"array(named_struct('key', '{ORIGIN_COLUMN}', 'value', binary(string({ORIGIN_COLUMN})))) AS headers"
    return messages.selectExpr(
        "msg_value AS value",
        *([headers_expr] if ORIGIN_COLUMN in messages.columns else []),
    )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at ``location``, either a ``kafka://SERVERS/NAME?OPTION=VALUE`` URL or a folder path."""
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location)
    url = urlsplit(location)
    if not url.netloc:
        raise MissingSettingError("The topic's location names no Kafka servers")
    return KafkaTopic(
        spark,
        url.netloc,
        url.path.strip("/") or TOPIC_NAME,
        **dict(parse_qsl(url.query)),
    )
