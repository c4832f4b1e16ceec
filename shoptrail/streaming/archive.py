"""Archive the topic to a date-partitioned event table, deduplicating redelivered messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import cart_units
from shoptrail.functions.text import fingerprint
from shoptrail.functions.times import is_epoch_seconds, utc_date
from shoptrail.operators.messages import decode_messages
from shoptrail.schemas import MESSAGE_FIELDS
from shoptrail.sources.datasets import read_partitions
from shoptrail.sources.files import append_partitioned, get_partition_values
from shoptrail.streaming.runner import RunConfig, replay_messages
from shoptrail.workspace import create_work_folder, write_intermediate


def build_archive_rows(messages: DataFrame) -> DataFrame:
    """Decode messages, keep those with an ID and an epoch-seconds timestamp, and add ``event_date`` and ``fingerprint``."""
    events = decode_messages(messages, options=True).where(
        isnotnull("_id") & is_epoch_seconds()
    )
    return events.select(
        *MESSAGE_FIELDS,
        fingerprint(*MESSAGE_FIELDS).alias("fingerprint"),
        utc_date("time_stamp").alias("event_date"),
    )


def start_event_archive(
    messages: DataFrame, archive_path: str, run: RunConfig
) -> StreamingQuery:
    """Start a query that appends previously unseen events to a Parquet archive.

    Duplicates can arrive at any time, so stateful deduplication would need unbounded state. Instead, each
    batch is deduplicated against the archive. Duplicates share an event date, so only the fingerprints in
    the batch's date partitions are read. This also makes batch retries idempotent.
    """
    return run.start(
        messages.select("msg_value"),
        lambda batch_df, _: archive_new_events(batch_df, archive_path),
    )


def archive_new_events(messages: DataFrame, archive_path: str) -> None:
    """Archive a batch's new events, parsing the batch only once. Deduplication and the anti-join share one shuffle."""
    events = write_intermediate(build_archive_rows(messages), "decoded-batch")
    event_dates = get_partition_values(events.rows, "event_date")
    archived_fingerprints = read_partitions(
        messages.sparkSession,
        archive_path,
        {"fingerprint": "binary"},
        "event_date",
        event_dates,
    )
    new_events = events.rows.dropDuplicates(["fingerprint"]).join(
        archived_fingerprints, "fingerprint", "left_anti"
    )
    append_partitioned(new_events, archive_path, "event_date")
    events.discard()


def stream_deduplicated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic into a new archive and return the archived events."""
    work_dir = create_work_folder(spark, "archive-stream")
    messages = replay_messages(spark, data_dir, "msg_value")
    start_event_archive(
        messages, f"{work_dir}/events", RunConfig(f"{work_dir}/checkpoint")
    ).awaitTermination()
    archived_events = spark.read.schema(build_archive_rows(messages).schema).parquet(
        f"{work_dir}/events"
    )
    return archived_events.select(
        "_id",
        "time_stamp",
        "collection",
        "current_url",
        "referrer_url",
        "event_date",
        cart_units().alias("cart_units"),
    )
