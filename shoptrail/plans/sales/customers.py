"""Order value and customer value reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, expr, lit, when

from shoptrail.functions.text import normalize_email
from shoptrail.functions.times import is_epoch_seconds, utc_date
from shoptrail.operators.ordering import (
    covers_percentile,
    cumulative_value_counts,
    with_rank,
)
from shoptrail.operators.orders import order_values
from shoptrail.sources.datasets import read_events

REPORT_DATE = date(2024, 11, 11)


def order_value_percentiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact distribution of order values per currency. Percentiles are not interpolated."""
    cumulative_counts = cumulative_value_counts(
        order_values(events), ["currency"], "revenue"
    )
    return cumulative_counts.groupBy("currency").agg(
        F.sum("ties").alias("order_count"),
        F.min("revenue").alias("min_value"),
        *[
            F.min(when(covers_percentile(percent), col("revenue"))).alias(f"p{percent}")
            for percent in percentiles
        ],
        F.max("revenue").alias("max_value"),
        expr("double(sum(revenue * ties)) / sum(ties) AS mean_value"),
    )


def customer_spending(events: DataFrame, report_date: date) -> DataFrame:
    """Compute order count, spend, days since the last order and spend quintile per email address and currency."""
    orders = order_values(
        events.where(is_epoch_seconds()), "time_stamp", "email_address"
    )
    customers = (
        orders.withColumn("email", normalize_email("email_address"))
        .where("email IS NOT NULL")
        .groupBy("email", "currency")
        .agg(
            count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            utc_date(F.max("time_stamp")).alias("last_order"),
        )
    )
    return with_rank(customers, ["currency"], ["revenue"]).select(
        *customers.columns,
        date_diff(lit(report_date), "last_order").alias("recency_days"),
        expr("int(1 + 5 * rows_before DIV group_size) AS spend_fifth"),
    )


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean, median and upper percentiles of order value per currency."""
    return order_value_percentiles(read_events(spark, data_dir))


def customer_value(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) per customer and currency."""
    return customer_spending(read_events(spark, data_dir), report_date)
