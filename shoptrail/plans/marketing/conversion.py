"""Cart abandonment, product conversion and recommendation performance reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    lit,
    try_divide,
    when,
)

from shoptrail.functions.events import (
    is_order,
    is_tracked,
    is_event_type,
    latest_non_empty,
)
from shoptrail.functions.text import is_non_empty, null_to_empty
from shoptrail.functions.times import DAY, period_index
from shoptrail.operators.orders import product_actions
from shoptrail.operators.skew import skew_join
from shoptrail.operators.temporal import asof_join_forward
from shoptrail.schemas import EventType
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import write_intermediate


def find_abandoned_products(events: DataFrame, timeout_seconds: int = DAY) -> DataFrame:
    """Return products that a device did not order within ``timeout_seconds`` of last adding them to its cart.

    Additions that have not timed out as of the latest event are excluded.
    """
    is_addition = is_event_type(EventType.CART_ADDITION)
    device_stats = (
        events.where(is_tracked())
        .groupBy("device_id")
        .agg(
            latest_non_empty("email_address").alias("email_address"),
            count_if(is_addition).alias("additions"),
            F.max("time_stamp").alias("last_seen"),
        )
    )
    devices = write_intermediate(device_stats, "devices", now=F.max("last_seen"))

    # The timeout window spans two time buckets, so checking each bucket's first and last order is sufficient.
    order_time = when(is_order(), col("time_stamp"))
    time_buckets = (
        product_actions(events, EventType.CART_ADDITION, EventType.ORDER)
        .groupBy("device_id", "product_id", period_index("time_stamp", timeout_seconds))
        .agg(
            F.max(when(is_addition, col("time_stamp"))).alias("added_time"),
            count_if(is_addition).alias("add_count"),
            array_compact(array(F.min(order_time), F.max(order_time))).alias(
                "order_times"
            ),
        )
    )
    device_products = time_buckets.groupBy("device_id", "product_id").agg(
        F.max("added_time").alias("added_time"),
        F.sum("add_count").alias("add_count"),
        flatten(collect_list("order_times")).alias("order_times"),
    )
    is_ordered = expr(
        f"exists(order_times, at -> at - added_time BETWEEN 0 AND {timeout_seconds})"
    )
    abandoned = device_products.where(
        ~is_ordered
        & (col("added_time") + timeout_seconds <= lit(devices.measures["now"]))
    )
    return skew_join(
        abandoned, devices.rows.where("additions > 0"), ["device_id"], "additions"
    ).select("device_id", "product_id", "added_time", "add_count", "email_address")


def conversion_by_product(events: DataFrame) -> DataFrame:
    """Count views, cart additions and orders per product, with the share of viewers who order after their first view."""
    is_view = is_event_type(EventType.PRODUCT_VIEW)
    device_products = (
        product_actions(
            events, EventType.PRODUCT_VIEW, EventType.CART_ADDITION, EventType.ORDER
        )
        .groupBy("product_id", "device_id")
        .agg(
            count_if(is_view).alias("view_count"),
            count_if(is_event_type(EventType.CART_ADDITION)).alias("add_count"),
            count_if(is_order()).alias("order_count"),
            F.min(when(is_view, col("time_stamp"))).alias("first_view"),
            F.max(when(is_order(), col("time_stamp"))).alias("last_order"),
        )
    )
    products = device_products.groupBy("product_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("view_count", "add_count", "order_count")
        ],
        count("first_view").alias("viewers"),
        expr("count_if(last_order >= first_view) AS converted_viewers"),
    )
    return products.withColumn("conversion", try_divide("converted_viewers", "viewers"))


def recommendation_outcomes(events: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Count recommendation impressions, clicks and attributed clicks per store.

    A click is attributed if its product is added to the cart or ordered within ``window_seconds``.
    """
    tracked = events.where(is_tracked()).withColumn(
        "store_id", null_to_empty("store_id")
    )
    is_shown = is_event_type(EventType.RECOMMENDATION_SHOWN)
    is_clicked = is_event_type(EventType.RECOMMENDATION_CLICKED)
    join_keys = ["device_id", "product_id"]
    actions = product_actions(events, EventType.CART_ADDITION, EventType.ORDER).select(
        *join_keys,
        "time_stamp",
        when(~is_order(), col("time_stamp")).alias("added_at"),
        when(is_order(), col("time_stamp")).alias("ordered_at"),
    )
    clicks = tracked.where(is_clicked & is_non_empty("product_id")).select(
        *join_keys, "time_stamp", "_id", "store_id"
    )
    click_outcomes = asof_join_forward(
        clicks, actions, join_keys, window_seconds
    ).select("store_id", "added_at", "ordered_at")
    impressions = tracked.where(is_shown | is_clicked).select("store_id", "collection")
    return (
        impressions.unionByName(click_outcomes, allowMissingColumns=True)
        .groupBy("store_id")
        .agg(
            count_if(is_shown).alias("shown"),
            count_if(is_clicked).alias("clicked"),
            try_divide(count_if(is_clicked), count_if(is_shown)).alias("click_rate"),
            count("added_at").alias("clicks_added"),
            count("ordered_at").alias("clicks_ordered"),
        )
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products added to a cart and not ordered within a day, with an email address for reminders."""
    return find_abandoned_products(read_events(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, cart additions, orders and the viewer conversion rate for each product."""
    return conversion_by_product(read_events(spark, data_dir))


def recommendation_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recommendation impressions, clicks and clicks that lead to an order for each store."""
    return recommendation_outcomes(read_events(spark, data_dir))
