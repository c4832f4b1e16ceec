"""Revenue over time and by store. Revenue is never summed across currencies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, unix_date

from shoptrail.functions.text import null_to_empty, empty_to_null
from shoptrail.functions.times import is_epoch_seconds, utc_date
from shoptrail.operators.orders import order_values
from shoptrail.sources.datasets import read_events


def revenue_by_day(events: DataFrame) -> DataFrame:
    """Aggregate daily sales per currency, with rolling 7-day and cumulative revenue. Days without sales are omitted."""
    orders = order_values(events.where(is_epoch_seconds()), "time_stamp")
    daily_totals = orders.groupBy(
        "currency", utc_date("time_stamp").alias("event_date")
    ).agg(
        count("*").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    date_window = Window.partitionBy("currency").orderBy(unix_date("event_date"))
    return daily_totals.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rangeBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(date_window),
        }
    )


def revenue_by_store(events: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by currency, store and month. Subtotals mark rolled-up keys with '*'."""
    orders = order_values(
        events.where(is_epoch_seconds()), "time_stamp", "store_id", "device_id"
    ).withColumns(
        {
            "store_id": null_to_empty("store_id"),
            "order_month": utc_date("time_stamp").cast("string").substr(1, 7),
        }
    )
    keys = ["currency", "store_id", "order_month"]
    grains = [keys, ["currency", "store_id"], ["currency", "order_month"], ["currency"]]
    totals = orders.groupingSets(grains, *keys).agg(
        expr(
            "array('store_month', 'store', 'month', 'currency')[int(grouping_id())] AS grain"
        ),
        count("*").alias("order_count"),
        count_distinct(empty_to_null("device_id")).alias("buyers"),
        F.sum("revenue").alias("revenue"),
    )
    return totals.fillna("*", keys).select(
        "grain", *keys, "order_count", "buyers", "revenue"
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per currency, with a rolling 7-day sum and a running total."""
    return revenue_by_day(read_events(spark, data_dir))


def store_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and buyers by currency, store and month, with subtotals."""
    return revenue_by_store(read_events(spark, data_dir))
