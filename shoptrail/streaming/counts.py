"""Streaming event-time aggregations: hourly message counts and most viewed products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_product_view
from shoptrail.functions.text import null_to_empty
from shoptrail.functions.times import DAY, HOUR, is_epoch_seconds, period_index
from shoptrail.operators.messages import decode_messages
from shoptrail.operators.ordering import top_n_per_group
from shoptrail.plans.topic.monitoring import LATE_THRESHOLD_SECONDS, delay_seconds
from shoptrail.sources.tables import FolderTable, KeyedTable
from shoptrail.streaming.runner import RunConfig, replay_events, replay_messages
from shoptrail.workspace import create_work_folder


def hourly_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the counts table: one row per hour and event type."""
    fields = {
        "hour_start": "bigint",
        "event_type": "string",
        "on_time": "bigint",
        "late": "bigint",
    }
    return KeyedTable(spark, path, fields, ["hour_start", "event_type"])


def start_hourly_counts(
    messages: DataFrame,
    table: KeyedTable,
    run: RunConfig,
    late_threshold_seconds: int = LATE_THRESHOLD_SECONDS,
) -> StreamingQuery:
    """Start a query that upserts the hourly counts updated by each batch.

    Late messages are counted separately instead of being dropped by a watermark. State grows by one
    small row per hour and event type, regardless of message volume.
    """
    events = decode_messages(messages, ["time_stamp", "collection"]).where(
        is_epoch_seconds()
    )
    is_late = delay_seconds() > late_threshold_seconds
    counts = events.groupBy(
        (period_index("time_stamp", HOUR) * HOUR).alias("hour_start"),
        null_to_empty("collection").alias("event_type"),
    ).agg(count_if(~is_late).alias("on_time"), count_if(is_late).alias("late"))
    return run.start(counts, lambda batch_df, _: table.upsert(batch_df))


def trending_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the trending products table: one row per window and rank."""
    fields = {
        "period_start": "bigint",
        "place": "int",
        "product_id": "string",
        "view_count": "bigint",
    }
    return FolderTable(spark, path, fields)


def start_trending_products(
    events: DataFrame,
    table: FolderTable,
    run: RunConfig,
    places: int = 5,
    length: int = DAY,
    every: int = 6 * HOUR,
) -> StreamingQuery:
    """Maintain the top ``places`` products by views in windows of ``length`` seconds that slide by ``every`` seconds.

    Counts only increase, so a product can enter a ranking only in a batch that updates its count. New rankings
    can therefore be computed from the previous rankings (a few rows per day) and the updated counts.
    """
    views = events.where(is_product_view() & is_epoch_seconds())
    latest_window_start = period_index("time_stamp", every) * every
    window_starts = sequence(
        latest_window_start, col("time_stamp") - length + 1, lit(-every)
    )
    counts = (
        views.select(explode(window_starts).alias("period_start"), "product_id")
        .groupBy("period_start", "product_id")
        .agg(count("*").alias("view_count"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        candidates = (
            batch_df.unionByName(table.read().drop("place"))
            .groupBy("period_start", "product_id")
            .agg(F.max("view_count").alias("view_count"))
        )
        table.replace(
            top_n_per_group(
                candidates, ["period_start"], [desc("view_count"), "product_id"], places
            )
        )

    return run.start(counts, write_batch)


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic and return message counts per hour and event type."""
    work_dir = create_work_folder(spark, "hourly-stream")
    table = hourly_counts_table(spark, f"{work_dir}/counts")
    messages = replay_messages(spark, data_dir, "broker_time", "msg_value")
    start_hourly_counts(
        messages, table, RunConfig(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return table.read()


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events and return the five most viewed products in each one-day sliding window."""
    work_dir = create_work_folder(spark, "trending-stream")
    table = trending_table(spark, f"{work_dir}/lists")
    events = replay_events(spark, data_dir, "time_stamp", "collection", "product_id")
    start_trending_products(
        events, table, RunConfig(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return table.read()
