"""The session table and landing page performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from shoptrail.functions import evaluate_once
from shoptrail.functions.events import is_order, with_event_order
from shoptrail.functions.text import null_to_empty, empty_to_null
from shoptrail.functions.urls import page_of
from shoptrail.operators.sessions import (
    SESSION_KEYS,
    SESSION_GAP_SECONDS,
    SLOT_KEYS,
    SessionMetric,
    assign_skew_aware_slots,
    assign_session_numbers,
    sessionize,
    aggregate_slots,
)
from shoptrail.sources.datasets import read_events


def build_session_table(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session: time range, event and product counts, landing URL, exit type and purchase flag."""
    slots = aggregate_slots(
        assign_skew_aware_slots(events, gap_seconds).where("slot IS NOT NULL"),
        count("*").alias("event_count"),
        F.min(with_event_order("current_url")).alias("first"),
        F.max(with_event_order("collection")).alias("last"),
        F.max(is_order()).alias("purchased"),
        collect_set(empty_to_null("product_id")).alias("products"),
    )
    # Only slot time ranges are shuffled by device. `evaluate_once` prevents column pruning on that branch,
    # so both uses of `slots` share one scan and one shuffle.
    slots = slots.select(
        *SLOT_KEYS, evaluate_once(struct(*slots.drop(*SLOT_KEYS).columns)).alias("own")
    ).select(*SLOT_KEYS, "own.*")
    session_numbers = assign_session_numbers(
        slots.select(*SLOT_KEYS, "start_time", "end_time"), gap_seconds
    ).select(*SLOT_KEYS, "session_no")
    # Explode each slot into one metrics row plus one row per product, so that the distinct product count
    # is a distributed aggregation instead of collecting a session's products in one task.
    metric_columns = [
        "start_time",
        "end_time",
        "event_count",
        "first",
        "last",
        "purchased",
    ]
    exploded = (
        slots.join(session_numbers, SLOT_KEYS)
        .withColumn("product_id", expr("explode(array_prepend(products, NULL))"))
        .selectExpr(
            *SESSION_KEYS,
            "product_id",
            *[
                f"if(product_id IS NULL, {name}, NULL) AS {name}"
                for name in metric_columns
            ],
        )
    )
    return exploded.groupBy(*SESSION_KEYS).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("event_count").alias("event_count"),
        count_distinct("product_id").alias("product_count"),
        F.min("first")["current_url"].alias("landing_url"),
        F.max("last")["collection"].alias("exit_type"),
        F.max("purchased").alias("purchased"),
    )


def summarize_landing_pages(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute sessions, single-event bounces, sessions with an order and mean duration per landing page."""
    sessions = sessionize(
        events,
        gap_seconds,
        first=SessionMetric(
            F.min, with_event_order(page_of("current_url").alias("page"))
        ),
        event_count=SessionMetric(F.sum, lit(1)),
        purchased=SessionMetric(F.max, is_order()),
    )
    return sessions.groupBy(null_to_empty("first.page").alias("landing_page")).agg(
        count("*").alias("sessions"),
        count_if(col("event_count") == 1).alias("bounces"),
        count_if("purchased").alias("buying_sessions"),
        expr("avg(end_time - start_time) AS mean_seconds"),
    )


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events to build the base table for user flow analysis."""
    return build_session_table(read_events(spark, data_dir))


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, bounces and conversions for each landing page."""
    return summarize_landing_pages(read_events(spark, data_dir))
