"""Column expressions for clickstream events."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, lower, struct, when

from shoptrail.functions import ColumnOrName
from shoptrail.functions.text import is_non_empty
from shoptrail.functions.times import is_epoch_seconds
from shoptrail.schemas import EventType

# Timestamps have one-second resolution, so the event id breaks ties.
EVENT_ORDER = ("time_stamp", "_id")


def is_event_type(*event_types: str) -> Column:
    """Check whether the event type is in ``event_types``. Matching is case- and whitespace-sensitive."""
    return col("collection").isin(*event_types)


def is_order() -> Column:
    """Check whether the event is a successful checkout. The result is never null."""
    return col("collection").eqNullSafe(EventType.ORDER)


def is_product_view() -> Column:
    """Return a filter condition for product views with a non-empty product id."""
    return is_event_type(EventType.PRODUCT_VIEW) & is_non_empty("product_id")


def is_tracked() -> Column:
    """Return a filter condition for events with a non-empty device id and a valid timestamp."""
    return is_non_empty("device_id") & is_epoch_seconds()


def with_event_order(*cols: ColumnOrName) -> Column:
    """Build a struct of the event sort key and ``cols``, so ``min`` and ``max`` select the first and last event."""
    return struct(*EVENT_ORDER, *cols)


def latest_non_empty(col_name: str) -> Column:
    """Aggregate a column to its latest value in event order, ignoring nulls and empty strings."""
    return F.max(when(is_non_empty(col_name), with_event_order(col_name)))[col_name]


def campaign_source() -> Column:
    """Return the lowercased ``utm_source``, or null if it is null, empty or 'false'."""
    source = lower("utm_source")
    return when(~source.isin("", "false"), source)


def select_cart_fields(*field_names: str) -> Column:
    """Project cart items to the given fields, so the scan can prune the other nested columns."""
    return arrays_zip(
        *[col(f"cart_products.{name}").alias(name) for name in field_names]
    )


def cart_units() -> Column:
    """Sum the non-null item quantities in the cart, returning 0 if there are none."""
    return expr(
        "coalesce(aggregate(cart_products.amount, 0L, (units, amount) -> units + coalesce(amount, 0)), 0L)"
    )


def cart_product_ids() -> Column:
    """Return the distinct non-empty product ids in the cart."""
    return expr("array_distinct(filter(cart_products.product_id, id -> id != ''))")
