"""Extract order lines, order values and products from the event collection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, sort_array, transform, when

from shoptrail.functions import evaluate_once
from shoptrail.functions.events import (
    select_cart_fields,
    cart_product_ids,
    is_order,
    is_tracked,
    is_event_type,
)
from shoptrail.functions.prices import PriceParser, locale_price, stripped_price
from shoptrail.functions.text import is_non_empty
from shoptrail.operators.revenue import cart_items, filter_valid_time
from shoptrail.schemas import REVENUE_TYPE, EventType


def order_lines(
    events: DataFrame,
    *keep_cols: str,
    item_fields: Sequence[str] = (),
    read_price: PriceParser = stripped_price,
) -> DataFrame:
    """Return one row per sold item with its ``currency``, ``amount``, ``revenue`` and extra ``item_fields``.

    An item counts as sold if its order has a valid timestamp and it has a currency, an amount and a parseable price.
    """
    return (
        filter_valid_time(events)
        .where(is_order())
        .select(*keep_cols, inline(_sold_items(read_price, item_fields)))
    )


def order_values(
    events: DataFrame, *keep_cols: str, read_price: PriceParser = stripped_price
) -> DataFrame:
    """Return one row per order and ``currency`` with the total ``units`` and ``revenue`` of its sold items.

    Items are aggregated within each order's row, so counting orders needs no shuffle by order ID.
    """
    orders = filter_valid_time(events).where(is_order())
    carts = orders.select(
        *keep_cols, evaluate_once(_sold_items(read_price)).alias("lines")
    )
    currency_lines = "filter(lines, line -> line.currency = currency)"
    return carts.selectExpr(
        "*", "explode(array_distinct(lines.currency)) AS currency"
    ).selectExpr(
        *keep_cols,
        "currency",
        f"aggregate({currency_lines}, 0L, (units, line) -> units + line.amount) AS units",
        f"aggregate({currency_lines}, CAST(0 AS {REVENUE_TYPE}), (total, line) -> try_add(total, line.revenue)) AS revenue",
    )


def _sold_items(read_price: PriceParser, item_fields: Sequence[str] = ()) -> Column:
    def with_revenue(item: Column) -> Column:
        revenue = (item["amount"] * read_price(item["price"])).cast(REVENUE_TYPE)
        return item.withField("revenue", revenue).dropFields("price")

    items = transform(
        select_cart_fields("currency", "amount", "price", *item_fields), with_revenue
    )
    return F.filter(
        items, lambda item: item["currency"].isNotNull() & item["revenue"].isNotNull()
    )


def observed_prices(events: DataFrame, *keep_cols: str) -> DataFrame:
    """Return cart items from any event type that have a product ID, a currency and a parseable price."""
    carts = events.withColumn(
        "cart_products", select_cart_fields("product_id", "amount", "price", "currency")
    )
    items = cart_items(carts, *keep_cols)
    valid_items = items.where(is_non_empty("product_id") & is_non_empty("currency"))
    return (
        valid_items.withColumn("price", locale_price("price"))
        .where("price IS NOT NULL")
        .drop("amount")
    )


def baskets(events: DataFrame) -> DataFrame:
    """Return each order's distinct product IDs as the sorted array ``items``, skipping orders with none."""
    return (
        events.where(is_order())
        .select(sort_array(cart_product_ids()).alias("items"))
        .where("size(items) > 0")
    )


def product_actions(events: DataFrame, *event_types: str) -> DataFrame:
    """Return one row per event and product for tracked events of the given types.

    Orders produce one row per distinct product in the cart; other events use their own ``product_id``.
    """
    filtered_events = events.where(is_tracked() & is_event_type(*event_types))
    product_ids = when(is_event_type(EventType.ORDER), cart_product_ids()).otherwise(
        array("product_id")
    )
    return filtered_events.withColumn("product_id", explode(product_ids)).where(
        is_non_empty("product_id")
    )
