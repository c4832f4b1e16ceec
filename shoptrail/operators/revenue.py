"""Aggregate topic messages into revenue per product and currency.

Monetary values stay decimal throughout and are rounded to cents once, at the end, so totals do not
depend on message order or on how messages were split across runs.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from shoptrail.functions.prices import PriceParser, stripped_price
from shoptrail.operators.messages import decode_event_type
from shoptrail.schemas import CURRENCY_COLUMNS, REVENUE_TYPE, TOTAL_TYPE, EventType

# Fallback for lines without a parseable product ID, so that their revenue is still counted.
UNKNOWN_PRODUCT_ID = 0


def decode_order_messages(
    messages: DataFrame, *, quoted_ids: bool = False
) -> DataFrame:
    """Decode successful checkouts regardless of timestamp. Redelivered messages are not deduplicated."""
    return decode_event_type(
        messages,
        EventType.ORDER,
        ["_id", "time_stamp", "cart_products"],
        quoted_ids=quoted_ids,
    )


def filter_valid_time(events: DataFrame) -> DataFrame:
    """Keep events or decoded messages with a non-null, positive timestamp."""
    return events.where("time_stamp > 0")


def cart_items(events: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per cart item, including null items, with a zero-based ``line_no``.

    Null and empty carts produce no rows.
    """
    items = events.selectExpr(
        *keep_cols, "posexplode(cart_products) AS (line_no, item)"
    )
    return items.select(
        *keep_cols,
        "line_no",
        "item.product_id",
        "item.amount",
        "item.price",
        "item.currency",
    )


def line_revenue(price_col: str = "price") -> Column:
    """Return the exact product of amount and price, or null if either is null."""
    return expr(f"CAST(amount * {price_col} AS {REVENUE_TYPE})")


def get_priced_items(
    items: DataFrame, read_price: PriceParser = stripped_price
) -> DataFrame:
    """Parse cart item prices, drop items without a parseable price and add ``revenue``."""
    lines = items.withColumn("price", read_price("price")).where("price IS NOT NULL")
    return lines.withColumn("revenue", line_revenue())


def get_revenue_lines(
    messages: DataFrame,
    *keep_cols: str,
    read_price: PriceParser = stripped_price,
    quoted_ids: bool = False,
) -> DataFrame:
    """Return the priced cart lines of successful checkouts with a valid timestamp."""
    orders = filter_valid_time(decode_order_messages(messages, quoted_ids=quoted_ids))
    return get_priced_items(cart_items(orders, *keep_cols), read_price)


def product_key() -> Column:
    """Return a line's revenue table key: its product ID, or ``UNKNOWN_PRODUCT_ID`` if that is null."""
    return expr(f"bigint(coalesce(product_id, {UNKNOWN_PRODUCT_ID})) AS product_id")


def aggregate_exact_totals(
    lines: DataFrame,
    *extra_aggs: Column,
    currencies: Mapping[str, str] = CURRENCY_COLUMNS,
) -> DataFrame:
    """Return one row per product with its exact revenue per currency label and any ``extra_aggs``.

    Lines with no amount or an unlisted currency add no revenue, but their product still gets a row.
    Conditional aggregation needs one shuffle, of one row per product and task, whereas a pivot needs two.
    """
    currency_labels = lit(list(currencies))
    indexed_lines = lines.withColumn(
        "currency_no", array_position(currency_labels, col("currency"))
    )
    currency_sums = [
        expr(
            f"try_sum(if(currency_no = {index} AND revenue IS NOT NULL, revenue, 0)) AS {name}"
        )
        for index, name in enumerate(currencies.values(), start=1)
    ]
    return indexed_lines.groupBy(product_key()).agg(*currency_sums, *extra_aggs)


def round_to_cents(
    totals: DataFrame, *keep_cols: str, currencies: Mapping[str, str] = CURRENCY_COLUMNS
) -> DataFrame:
    """Cast exact totals to the revenue table's type, rounding half away from zero. Overflows become null."""
    rounded_exprs = [
        f"try_cast({name} AS {TOTAL_TYPE}) AS {name}" for name in currencies.values()
    ]
    return totals.selectExpr("product_id", *rounded_exprs, *keep_cols)


def build_revenue_table(
    messages: DataFrame,
    *,
    read_price: PriceParser = stripped_price,
    quoted_ids: bool = False,
    currencies: Mapping[str, str] = CURRENCY_COLUMNS,
) -> DataFrame:
    """Build the revenue table rows from the given messages."""
    lines = get_revenue_lines(messages, read_price=read_price, quoted_ids=quoted_ids)
    return round_to_cents(
        aggregate_exact_totals(lines, currencies=currencies), currencies=currencies
    )
