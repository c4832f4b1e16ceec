"""Tables built from the topic: decoded events, dead letters and the latest message per event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from shoptrail.functions.events import is_order
from shoptrail.functions.times import epoch_to_timestamp, utc_date
from shoptrail.operators.messages import DELIVERY_ORDER, decode_messages, payload_bytes
from shoptrail.operators.revenue import filter_valid_time
from shoptrail.operators.skew import split_by_bitmap
from shoptrail.schemas import MESSAGE_FIELDS, TOPIC_FIELDS
from shoptrail.sources.datasets import read_messages
from shoptrail.sources.files import save_table
from shoptrail.workspace import create_work_folder, write_intermediate

_DELIVERY_FIELDS = (*DELIVERY_ORDER, "topic", "msg_key", "time_stamp", "collection")


def save_decoded_events(messages: DataFrame, path: str) -> DataFrame:
    """Write messages with a valid timestamp as typed events partitioned by ``event_date``, and return the table."""
    events = (
        filter_valid_time(decode_messages(messages, options=True))
        .select(
            "partition_id",
            "msg_offset",
            *MESSAGE_FIELDS,
            epoch_to_timestamp("time_stamp").alias("event_time")
        )
        .withColumn("event_date", utc_date(unix_seconds("event_time")))
    )
    return save_table(events, path, partition_by=["event_date"])


def quarantine_dead_letters(messages: DataFrame, path: str) -> DataFrame:
    """Write and return the messages that the revenue job silently drops, unmodified and tagged with a ``reason``."""
    reason = (
        when(payload_bytes() == 0, "no_payload")
        .when(~col("decodable"), "undecodable")
        .when(isnull("time_stamp"), "no_time")
        .when(col("time_stamp") <= 0, "bad_time")
        .when(
            is_order() & expr("coalesce(array_size(cart_products), 0) = 0"), "no_cart"
        )
    )
    decoded = decode_messages(
        messages, ["_id", "time_stamp", "collection", "cart_products"]
    )
    return save_table(
        decoded.select(*TOPIC_FIELDS, "_id", reason.alias("reason")).where(
            "reason IS NOT NULL"
        ),
        path,
    )


def save_compacted(messages: DataFrame, path: str) -> DataFrame:
    """Write the latest message for each event ID with its number of ``copies`` and distinct ``versions``.

    The table keeps the topic's columns, so other jobs can read it as a topic. Messages are read and parsed once,
    and a payload is shuffled only if its ID may be duplicated. ID hashes are used only to select those candidates.
    """
    messages_with_id = decode_messages(
        messages, ["_id", "time_stamp", "collection"]
    ).where("_id IS NOT NULL")
    parsed = write_intermediate(
        messages_with_id.select("_id", *_DELIVERY_FIELDS, "msg_value"),
        "identified-messages",
    )
    hashed = parsed.rows.withColumn("id_hash", xxhash64("_id"))
    duplicate_hashes = write_intermediate(
        hashed.groupBy("id_hash").count().where("count > 1").select("id_hash"),
        "repeated-ids",
    )
    duplicate_candidates, unique_messages = split_by_bitmap(
        hashed, duplicate_hashes.rows
    )
    unique_with_counts = unique_messages.selectExpr(
        "* EXCEPT (id_hash)", "1L AS copies", "1L AS versions"
    )
    compacted = save_table(
        _get_latest_messages(duplicate_candidates).unionByName(unique_with_counts), path
    )
    parsed.discard()
    duplicate_hashes.discard()
    return compacted


def _get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each event ID, with copy and version counts.

    Identical payloads are aggregated first, so no single task has to collect all versions of an ID.
    """
    versions = messages.groupBy("_id", "msg_value").agg(
        F.max(struct(*_DELIVERY_FIELDS)).alias("delivery"), count("*").alias("copies")
    )
    latest = versions.groupBy("_id").agg(
        F.max(struct("delivery", "msg_value")).alias("kept"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
    )
    return latest.select(
        "_id", "kept.delivery.*", "kept.msg_value", "copies", "versions"
    )


def decode_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the topic as a typed event table partitioned by date, and return its rows."""
    return save_decoded_events(
        read_messages(spark, data_dir), create_work_folder(spark, "decoded-events")
    ).selectExpr(
        "partition_id",
        "msg_offset",
        "_id",
        "time_stamp",
        "event_time",
        "event_date",
        "current_url",
        "referrer_url",
        "collection",
        "array_size(cart_products) AS cart_items",
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that the revenue job cannot use, and return their rejection reasons."""
    rejected = quarantine_dead_letters(
        read_messages(spark, data_dir), create_work_folder(spark, "dead-letters")
    )
    return rejected.select(
        "partition_id",
        "msg_offset",
        "reason",
        "_id",
        payload_bytes().alias("payload_bytes"),
    )


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages, and return the latest message for each event."""
    compacted = save_compacted(
        read_messages(spark, data_dir), create_work_folder(spark, "compacted-topic")
    )
    return compacted.select(
        "_id",
        "partition_id",
        "msg_offset",
        "time_stamp",
        "collection",
        "copies",
        "versions",
    )
