"""Revenue reports by product and product option."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr

from shoptrail.functions.text import is_non_empty
from shoptrail.functions.times import is_epoch_seconds, week_start
from shoptrail.operators.ordering import with_rank, with_running_total
from shoptrail.operators.orders import order_lines
from shoptrail.sources.datasets import read_events


def _get_product_lines(events: DataFrame, *extra_columns: str) -> DataFrame:
    return order_lines(events, *extra_columns, item_fields=["product_id"]).where(
        is_non_empty("product_id")
    )


def _revenue_sort_order() -> list[Column]:
    return [desc("revenue"), asc("product_id")]


def weekly_best_sellers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue per currency and week, with their prior-week rank even outside ``top_n``."""
    lines = _get_product_lines(events.where(is_epoch_seconds()), "time_stamp")
    sales = lines.groupBy(
        "currency", week_start("time_stamp").alias("week_start"), "product_id"
    ).agg(F.sum("amount").alias("units"), F.sum("revenue").alias("revenue"))
    ranked = with_rank(sales, ["currency", "week_start"], _revenue_sort_order())
    ranked = ranked.withColumn("place", expr("int(rows_before + 1)"))
    prior_ranks = ranked.selectExpr(
        "currency",
        "week_start + 7 AS week_start",
        "product_id",
        "place AS previous_place",
    )
    return (
        ranked.where(col("place") <= top_n)
        .join(prior_ranks, ["currency", "week_start", "product_id"], "left")
        .select(
            "currency",
            "week_start",
            "place",
            "product_id",
            "units",
            "revenue",
            "previous_place",
        )
    )


def classify_products_abc(
    events: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products with positive revenue, by higher-ranked products' revenue share per currency."""
    sales = (
        _get_product_lines(events)
        .groupBy("currency", "product_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    ranked = with_running_total(
        sales.where("revenue > 0"), ["currency"], _revenue_sort_order(), "revenue"
    )
    return ranked.selectExpr(
        "currency",
        "product_id",
        "revenue",
        "double(total_before + revenue) / double(group_total) AS cumulative_share",
        f"""CASE WHEN total_before * 100 < group_total * {a_percent} THEN 'A'
                 WHEN total_before * 100 < group_total * {b_percent} THEN 'B' ELSE 'C' END AS revenue_class""",
    )


def option_revenue(events: DataFrame) -> DataFrame:
    """Aggregate sales by currency and selected option value. Each line counts in full, once per distinct option."""
    distinct_options_sql = """array_distinct(transform(
        filter(option, entry -> entry.option_label IS NOT NULL AND entry.value_label IS NOT NULL),
        entry -> struct(entry.option_label, entry.value_label)))"""
    return (
        order_lines(events, item_fields=["option"])
        .selectExpr("currency", "amount", "revenue", f"inline({distinct_options_sql})")
        .groupBy("currency", "option_label", "value_label")
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each week and currency."""
    return weekly_best_sellers(read_events(spark, data_dir))


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A (first 80% of revenue), B (next 15%) or C (the rest) in each currency."""
    return classify_products_abc(read_events(spark, data_dir))


def revenue_by_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by selected option value, such as metal or size."""
    return option_revenue(read_events(spark, data_dir))
