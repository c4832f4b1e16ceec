"""Audits of the revenue table's cart lines: which are included, excluded or parsed incorrectly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    try_sum,
    when,
)

from shoptrail.functions.prices import locale_price, stripped_price
from shoptrail.functions.text import null_to_empty
from shoptrail.operators.messages import DELIVERY_ORDER
from shoptrail.operators.ordering import last_per_group
from shoptrail.operators.revenue import (
    cart_items,
    line_revenue,
    decode_order_messages,
    get_priced_items,
    product_key,
    get_revenue_lines,
    filter_valid_time,
)
from shoptrail.schemas import CURRENCY_COLUMNS, REVENUE_TYPE
from shoptrail.sources.datasets import read_messages
from shoptrail.sources.files import save_table
from shoptrail.workspace import create_work_folder


def save_cart_lines(messages: DataFrame, path: str) -> DataFrame:
    """Write the priced cart lines with their partition, offset and line number, and return the saved table."""
    lines = get_revenue_lines(messages, "partition_id", "msg_offset", "_id").select(
        "partition_id",
        "msg_offset",
        "line_no",
        "_id",
        "product_id",
        "amount",
        "price",
        "currency",
        "revenue",
    )
    return save_table(lines, path)


def count_line_outcomes(messages: DataFrame) -> DataFrame:
    """Aggregate checkout lines by currency and outcome: either ``counted`` or the first matching exclusion reason."""
    lines = cart_items(decode_order_messages(messages), "time_stamp").withColumn(
        "price", stripped_price("price")
    )
    outcome = (
        when(expr("(time_stamp > 0) IS NOT TRUE"), "bad_time")
        .when(isnull("price"), "bad_price")
        .when(isnull("amount"), "no_amount")
        .when(~null_to_empty("currency").isin(*CURRENCY_COLUMNS), "unlisted_currency")
        .when(isnull("product_id"), "no_product")
        .otherwise("counted")
    )
    return lines.groupBy(
        outcome.alias("outcome"), null_to_empty("currency").alias("currency")
    ).agg(count("*").alias("line_count"), _sum_revenue("price").alias("revenue"))


def compare_price_parsing(messages: DataFrame) -> DataFrame:
    """Compare the revenue table's character-stripping price parser with locale-aware parsing, per currency."""
    items = cart_items(filter_valid_time(decode_order_messages(messages))).where(
        "price IS NOT NULL"
    )
    lines = items.withColumns(
        {"stripped": stripped_price("price"), "locale": locale_price("price")}
    )
    return lines.groupBy(null_to_empty("currency").alias("currency")).agg(
        count("*").alias("line_count"),
        count_if(isnull("stripped")).alias("stripped_unreadable"),
        count_if(isnull("locale")).alias("locale_unreadable"),
        count_if(col("stripped") != col("locale")).alias("misread"),
        _sum_revenue("stripped").alias("stripped_revenue"),
        _sum_revenue("locale").alias("locale_revenue"),
    )


def compute_corrected_revenue(messages: DataFrame) -> DataFrame:
    """Sum units and revenue per product in all currencies, with deduplication, locale-aware prices and quoted ids."""
    orders = filter_valid_time(decode_order_messages(messages, quoted_ids=True))
    # Messages without an id cannot be deduplicated, so give each a unique key from its partition and offset.
    fallback_key = when(isnull("_id"), struct("partition_id", "msg_offset"))
    latest = last_per_group(
        orders.withColumn("anonymous", fallback_key),
        ["_id", "anonymous"],
        DELIVERY_ORDER,
    )
    lines = get_priced_items(cart_items(latest), locale_price).where(
        "amount IS NOT NULL AND currency IS NOT NULL"
    )
    return lines.groupBy(product_key(), "currency").agg(
        F.sum("amount").alias("units"), try_sum("revenue").alias("revenue")
    )


def _sum_revenue(price_column: str) -> Column:
    return try_sum(coalesce(line_revenue(price_column), lit(0).cast(REVENUE_TYPE)))


def checkout_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the revenue table's priced cart lines as a table, each traceable to its source message."""
    return save_cart_lines(
        read_messages(spark, data_dir), create_work_folder(spark, "cart-lines")
    )


def revenue_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the checkout line counts and revenue included in or excluded from the revenue table, by reason."""
    return count_line_outcomes(read_messages(spark, data_dir))


def price_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per currency, how stripped prices differ from those parsed with decimal commas and signs."""
    return compare_price_parsing(read_messages(spark, data_dir))


def corrected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product and currency, corrected for the revenue table's known issues."""
    return compute_corrected_revenue(read_messages(spark, data_dir))
