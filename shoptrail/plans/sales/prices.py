"""Price history and price outlier detection from cart data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, max_by, when

from shoptrail.functions.events import is_order
from shoptrail.functions.times import DAY, is_epoch_seconds, period_index
from shoptrail.operators.ordering import covers_percentile, cumulative_value_counts
from shoptrail.operators.orders import observed_prices
from shoptrail.operators.skew import skew_join
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize

_PRICE_KEYS = ["product_id", "currency"]


def build_price_periods(events: DataFrame) -> DataFrame:
    """Build constant-price periods per product and currency, using the highest price observed in each second.

    Periods are first computed per day. Only a day's first and last periods can cross a day boundary, so only
    those are merged per product. This limits skew for products with many observations or price changes.
    """
    prices_per_second = (
        observed_prices(events.where(is_epoch_seconds()), "time_stamp")
        .groupBy(*_PRICE_KEYS, col("time_stamp").alias("valid_from"))
        .agg(F.max("price").alias("price"))
        .withColumns(
            {
                "day": period_index("valid_from", DAY),
                "observed_seconds": lit(1),
                "valid_to": lit(None),
            }
        )
    )
    daily_periods = _merge_equal_prices(prices_per_second, [*_PRICE_KEYS, "day"])
    is_boundary_period = expr("period = 1 OR valid_to IS NULL")
    columns = [*_PRICE_KEYS, "valid_from", "valid_to", "price", "observed_seconds"]
    merged_periods = _merge_equal_prices(
        daily_periods.where(is_boundary_period), _PRICE_KEYS
    )
    return (
        daily_periods.where(~is_boundary_period)
        .select(columns)
        .union(merged_periods.select(columns))
    )


def _merge_equal_prices(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each period into the previous one if that period is open-ended and has the same price."""
    window = Window.partitionBy(*keys).orderBy("valid_from")
    extends_previous = lag("valid_to").over(window).isNull() & (
        lag("price").over(window) == col("price")
    )
    flagged_periods = periods.withColumns(
        {
            "opens": when(extends_previous, 0).otherwise(1),
            "ends_at": coalesce("valid_to", lead("valid_from").over(window)),
        }
    )
    return (
        flagged_periods.withColumn("period", F.sum("opens").over(window))
        .groupBy(*keys, "period", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("ends_at", "valid_from").alias("valid_to"),
            F.sum("observed_seconds").alias("observed_seconds"),
        )
    )


def find_price_outliers(
    events: DataFrame, factor: int = 10, min_observations: int = 5
) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below the product's median across all carts."""
    cumulative_counts = cumulative_value_counts(
        observed_prices(events).where("price > 0"), _PRICE_KEYS, "price"
    )
    medians = cumulative_counts.where(
        covers_percentile(50) & (col("group_total") >= min_observations)
    )
    medians = materialize(
        medians.selectExpr(*_PRICE_KEYS, "price AS median_price", "group_total"),
        "median-prices",
    )
    lines = observed_prices(events.where(is_order()), "_id").where("price > 0")
    lines_with_median = skew_join(lines, medians, _PRICE_KEYS, "group_total")
    return lines_with_median.where(
        f"price > {factor} * median_price OR {factor} * price < median_price"
    ).select("_id", "line_no", *_PRICE_KEYS, "price", "median_price")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history per currency from carts, as validity periods."""
    return build_price_periods(read_events(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose price differs from the product's median by more than a factor of ten."""
    return find_price_outliers(read_events(spark, data_dir))
