"""Active, new and returning device metrics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    sort_array,
    trunc,
)

from shoptrail.functions.events import is_tracked
from shoptrail.functions.text import null_to_empty
from shoptrail.functions.times import utc_date, week_start
from shoptrail.sources.datasets import read_events
from shoptrail.sources.files import save_table
from shoptrail.workspace import create_work_folder


def _collect_active_periods(
    events: DataFrame, period: Column, output_col: str
) -> DataFrame:
    """Collect each device's distinct active periods into a sorted array, whose size is bounded by the date range."""
    return (
        events.where(is_tracked())
        .groupBy("device_id")
        .agg(sort_array(collect_set(period)).alias(output_col))
    )


def retention_by_cohort(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of devices first seen in the same week."""
    devices = _collect_active_periods(events, week_start("time_stamp"), "weeks")
    active_counts = (
        devices.selectExpr("array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week",
            expr("int(date_diff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(count("*").alias("active_devices"))
    )
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_devices").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn("retention", col("active_devices") / col("cohort_size"))


def rolling_active_devices(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """For each day with events, return the new device count and exact active device counts per trailing window.

    Each active day of a device starts an interval that lasts until its next active day. Aggregating these
    non-overlapping intervals by start and length avoids double counting devices or replicating them per window.
    """
    max_window_days = max(window_days)
    devices = _collect_active_periods(events, utc_date("time_stamp"), "days")
    intervals_sql = f"""transform(days, (day, at) -> named_struct(
        'day', day, 'is_first', at = 0, 'holds_for', least(date_diff(get(days, at + 1), day), {max_window_days})))"""
    interval_counts = (
        devices.selectExpr(f"inline({intervals_sql})")
        .groupBy("day", "is_first", "holds_for")
        .agg(count("*").alias("devices"))
    )
    return (
        interval_counts.withColumn("age", expr("explode(sequence(0, holds_for - 1))"))
        .groupBy(expr("day + age AS event_date"))
        .agg(
            F.min("age").alias("least_age"),
            expr("sum(if(is_first AND age = 0, devices, 0)) AS new_devices"),
            *[
                expr(f"sum(if(age < {days}, devices, 0)) AS devices_{days}d")
                for days in window_days
            ],
        )
        .where("least_age = 0")
        .drop("least_age")
    )


def build_daily_visitor_sketches(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of devices per store and day (by default at most 8 KB, with about 1% error)."""
    return (
        events.where(is_tracked())
        .groupBy(
            null_to_empty("store_id").alias("store_id"),
            utc_date("time_stamp").alias("day"),
        )
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("device_id", lg_config_k).alias("sketch"),
        )
    )


def estimate_visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into distinct device estimates per store-day, store-week, store and overall."""
    grouping_sets = [["store_id", "day"], ["store_id", "week"], ["store_id"], []]
    merged = (
        sketches.withColumn("week", trunc("day", "week"))
        .groupingSets(grouping_sets, "store_id", "day", "week")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    return merged.selectExpr(
        """CASE WHEN day IS NOT NULL THEN 'store_day' WHEN week IS NOT NULL THEN 'store_week'
                WHEN store_id IS NOT NULL THEN 'store' ELSE 'all' END AS grain""",
        "coalesce(store_id, '*') AS store_id",
        "coalesce(string(day), string(week), '*') AS period",
        "event_count",
        "hll_sketch_estimate(sketch) AS devices",
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cohorts of new devices and their retention rates in later weeks."""
    return retention_by_cohort(read_events(spark, data_dir))


def active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact 1-, 7- and 28-day active device counts and the number of new devices per day."""
    return rolling_active_devices(read_events(spark, data_dir))


def approx_store_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily visitor sketches per store and roll them up to coarser grains without rereading events."""
    daily_sketches = save_table(
        build_daily_visitor_sketches(read_events(spark, data_dir)),
        create_work_folder(spark, "visitor-sketches"),
    )
    return estimate_visitors_from_sketches(daily_sketches)
