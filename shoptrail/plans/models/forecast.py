"""One-week forecast of daily orders per store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_diff,
    expr,
    lit,
    posexplode,
)

from shoptrail.functions.events import is_order
from shoptrail.functions.text import is_non_empty
from shoptrail.functions.times import is_epoch_seconds, utc_date
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import write_intermediate

FIRST_FORECAST_DATE = date(2024, 11, 4)

_BASELINE_DAYS = 28
_WEEKDAYS = range(7)


def forecast_orders(
    events: DataFrame, first_day: date, decay: float = 0.5, prior_orders: int = 200
) -> DataFrame:
    """Return each store's daily ``actual``, four-week ``baseline`` and ``forecast`` for the week from ``first_day``.

    The forecast is the store's exponentially weighted mean for that weekday, discounted by ``decay``
    per week. Small stores have too little data to estimate weekly seasonality, so each store's is
    smoothed towards the global seasonality with a pseudo-count of ``prior_orders``.
    """
    stores = write_intermediate(
        _build_store_histories(events, first_day, decay),
        "store-histories",
        first_order=coalesce(F.min("first_order"), lit(-1)),
        history=array(
            *[
                coalesce(F.sum(col("history")[weekday]), lit(0.0))
                for weekday in _WEEKDAYS
            ]
        ),
    )
    global_history = stores.measures["history"]
    global_seasonality = lit(
        [orders / (sum(global_history) or 1) for orders in global_history]
    )
    effective_weeks = lit(
        [
            _decayed_weekday_count(weekday, stores.measures["first_order"], decay)
            for weekday in _WEEKDAYS
        ]
    )

    weekday = col("weekday")
    volume = expr("aggregate(history, 0D, (total, orders) -> total + orders)")
    seasonality = (
        col("history")[weekday] + prior_orders * global_seasonality[weekday]
    ) / (volume + prior_orders)
    return stores.rows.select(
        "*", posexplode("actuals").alias("weekday", "actual")
    ).select(
        "store_id",
        date_add(lit(first_day), weekday).alias("forecast_date"),
        "actual",
        "baseline",
        (volume * seasonality / effective_weeks[weekday]).alias("forecast"),
    )


def _build_store_histories(
    events: DataFrame, first_day: date, decay: float
) -> DataFrame:
    """Return one row per store with an order before ``first_day``. Days and weekdays are offsets from it (day 0)."""
    orders = events.where(is_order() & is_non_empty("store_id") & is_epoch_seconds())
    daily_counts = orders.groupBy(
        "store_id", date_diff(utc_date("time_stamp"), lit(first_day)).alias("day")
    ).count()
    decayed_count = f"count * pow({decay}, (-day - 1) DIV 7)"
    actuals = [f"sum(if(day = {weekday}, count, 0))" for weekday in _WEEKDAYS]
    history = [
        f"sum(if(day < 0 AND pmod(day, 7) = {weekday}, {decayed_count}, 0))"
        for weekday in _WEEKDAYS
    ]
    stores = daily_counts.groupBy("store_id").agg(
        F.min("day").alias("first_order"),
        expr(
            f"sum(if(day BETWEEN -{_BASELINE_DAYS} AND -1, count, 0)) / {_BASELINE_DAYS} AS baseline"
        ),
        array(*map(expr, actuals)).alias("actuals"),
        array(*map(expr, history)).alias("history"),
    )
    return stores.where("first_order < 0")


def _decayed_weekday_count(weekday: int, first_order_day: int, decay: float) -> float:
    """Count a weekday's occurrences since the first order, with the same decay as its orders. Return 1 if none."""
    occurrences = len(range(weekday - 7, first_order_day - 1, -7))
    return sum(decay**age for age in range(max(occurrences, 1)))


def store_order_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DATE
) -> DataFrame:
    """Forecast one week of daily orders per store from the preceding order history."""
    return forecast_orders(read_events(spark, data_dir), first_day)
