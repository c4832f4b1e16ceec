"""Topic completeness and delivery latency monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    shiftright,
    unix_millis,
    unix_seconds,
    when,
)

from shoptrail.functions.text import fingerprint
from shoptrail.functions.times import HOUR, is_epoch_seconds, utc_date
from shoptrail.operators.messages import decode_messages, payload_bytes
from shoptrail.operators.ordering import with_lag_lead
from shoptrail.sources.datasets import read_events, read_messages

LATE_THRESHOLD_SECONDS = HOUR

_OFFSET_BLOCK_BITS = 16


def delay_seconds() -> Column:
    """Return a decoded message's delay from event time to broker time, or null if event time is not epoch seconds."""
    return when(is_epoch_seconds(), unix_seconds("broker_time") - col("time_stamp"))


def _broker_date() -> Column:
    return utc_date(unix_seconds("broker_time")).alias("broker_date")


def reconcile(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the IDs that are missing from the store or the topic, or are changed or duplicated on the topic.

    Both sides are fingerprinted, unioned and aggregated, so a heavily duplicated ID does not cause skew.
    """
    amounts = col("cart_products.amount")
    content_hash = fingerprint(
        "time_stamp", "current_url", "referrer_url", "collection", amounts
    ).alias("content")
    stored = events.select("_id", content_hash, lit(True).alias("is_stored"))
    published = (
        decode_messages(messages)
        .where("_id IS NOT NULL")
        .select("_id", content_hash, lit(False))
    )
    versions = (
        stored.union(published)
        .groupBy("_id", "content")
        .agg(
            F.max("is_stored").alias("is_stored"),
            count_if(~col("is_stored")).alias("copies"),
        )
    )
    counts_by_id = versions.groupBy("_id").agg(
        F.max("is_stored").alias("has_event"),
        F.sum("copies").alias("copies"),
        expr("if(max(is_stored), sum(if(is_stored, 0, copies)), 0) AS differing"),
    )
    status_expr = """CASE WHEN copies = 0 THEN 'unpublished' WHEN NOT has_event THEN 'not_stored'
                     WHEN differing > 0 THEN 'changed' WHEN copies > 1 THEN 'repeated' END"""
    return counts_by_id.selectExpr(
        "_id", f"{status_expr} AS status", "copies", "differing"
    ).where("status IS NOT NULL")


def partition_health(
    messages: DataFrame, late_threshold_seconds: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Compute message volume, offset gaps and delivery delay per partition and day.

    An offset gap is attributed to the message that follows it.
    """
    deliveries = decode_messages(messages, ["time_stamp"]).select(
        "partition_id",
        "msg_offset",
        _broker_date(),
        payload_bytes().alias("payload_bytes"),
        delay_seconds().alias("delay"),
        shiftright("msg_offset", _OFFSET_BLOCK_BITS).alias("block"),
    )
    with_previous_offset = with_lag_lead(
        deliveries, ["partition_id"], ["msg_offset"], "block", ["msg_offset"], before=-1
    )
    return with_previous_offset.groupBy("partition_id", "broker_date").agg(
        count("*").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        expr("sum(coalesce(msg_offset - before.msg_offset - 1, 0)) AS skipped_offsets"),
        count_if(col("delay") > late_threshold_seconds).alias("late_messages"),
        F.max("delay").alias("max_delay"),
    )


def delay_percentiles(messages: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p90 and p99 delivery delay in milliseconds per broker date, with ranks within ``rank_error``."""
    timestamped = decode_messages(messages, ["time_stamp"]).where(is_epoch_seconds())
    delay_ms = unix_millis("broker_time") - 1000 * col("time_stamp")
    daily_stats = timestamped.groupBy(_broker_date()).agg(
        count("*").alias("messages"),
        percentile_approx(delay_ms, [0.5, 0.9, 0.99], int(1 / rank_error)).alias(
            "delays"
        ),
        F.max(delay_ms).alias("max_ms"),
    )
    percentiles = ["delays[0] AS p50_ms", "delays[1] AS p90_ms", "delays[2] AS p99_ms"]
    return daily_stats.selectExpr("broker_date", "messages", *percentiles, "max_ms")


def store_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that the publisher lost, duplicated or changed, and messages without a stored event."""
    return reconcile(read_events(spark, data_dir), read_messages(spark, data_dir))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, offset gaps and late messages for each partition and day."""
    return partition_health(read_messages(spark, data_dir))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long events take to reach the topic, to help choose streaming watermarks."""
    return delay_percentiles(read_messages(spark, data_dir))
