"""Bot detection based on event rates and behavioural anomalies."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from shoptrail.functions.events import is_order, is_tracked
from shoptrail.functions.text import is_non_empty, empty_to_null
from shoptrail.functions.times import HOUR, MINUTE, is_epoch_seconds
from shoptrail.functions.urls import page_of
from shoptrail.operators.sessions import with_adjacent_events
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize

# Behaviours more common in bots than shoppers, as SQL predicates on an event and adjacent events in its session.
BOT_SIGNALS = {
    "hurried": "time_stamp - before.time_stamp <= 3",
    "regular": "abs(after.time_stamp - 2 * time_stamp + before.time_stamp) <= (time_stamp - before.time_stamp) / 10",
    "unlinked": "referrer IS DISTINCT FROM before.page AND page IS DISTINCT FROM before.page",
    "changes_address": "address != before.address",
    "changes_store": "store_id != before.store_id",
}

# Smooth each device's signal rates by adding this many events to the denominator.
_PRIOR_EVENTS = 10

# Lower bound on a feature's standard deviation, for signals that almost no shopper triggers.
_MIN_SPREAD = 0.03


def detect_bursts(
    events: DataFrame, min_events: int = 20, window_seconds: int = MINUTE
) -> DataFrame:
    """Return devices with at least ``min_events`` in a sliding window of ``window_seconds``, with their peak window."""
    tracked_events = events.where(is_tracked())
    bucket_seconds = max(HOUR, window_seconds)
    # Replicate rows near the start of a time bucket into the previous bucket, whose last windows include them.
    buckets_sql = f"sequence(floor((time_stamp - {window_seconds - 1}) / {bucket_seconds}), floor(time_stamp / {bucket_seconds}))"
    sliding_window = (
        Window.partitionBy("device_id", "cell")
        .orderBy("time_stamp")
        .rangeBetween(0, window_seconds - 1)
    )
    peaks = (
        tracked_events.groupBy("device_id", "time_stamp")
        .agg(count("*").alias("events"))
        .withColumn("cell", explode(expr(buckets_sql)))
        .withColumn("in_span", F.sum("events").over(sliding_window))
        .where(col("in_span") >= min_events)
        .groupBy("device_id")
        .agg(
            F.max("in_span").alias("peak_events"),
            expr("max_by(time_stamp, (in_span, -time_stamp)) AS peak_start"),
        )
    )
    totals = tracked_events.groupBy("device_id").agg(
        count("*").alias("event_count"),
        count_distinct("ip").alias("ip_count"),
        count_if(is_order()).alias("order_count"),
    )
    return peaks.join(totals.where(col("event_count") >= min_events), "device_id")


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Return each device's anomaly ``score`` and its top contributing feature, ``main_sign``.

    The features are the rate of each of ``BOT_SIGNALS`` across the device's event transitions, its event
    volume, and its number of distinct active hours of the day. The score is the L2 norm of their robust
    z-scores, clipped at zero so that only values above the median count. Only one signal depends on
    speed, so a bot cannot evade detection by slowing down.
    """
    normalized_events = events.withColumns(
        {
            "page": xxhash64(page_of("current_url")),
            "referrer": xxhash64(page_of("referrer_url")),
            "address": empty_to_null("ip"),
            "store_id": empty_to_null("store_id"),
        }
    )
    session_events = with_adjacent_events(
        normalized_events, ["page", "referrer", "address", "store_id"]
    )
    invalid_time_events = events.where(
        is_non_empty("device_id") & ~is_epoch_seconds().eqNullSafe(True)
    ).select("device_id")
    active_hours_sql = (
        f"bit_count(bit_or(shiftleft(1, int(time_stamp DIV {HOUR} % 24))))"
    )
    all_events = session_events.unionByName(
        invalid_time_events, allowMissingColumns=True
    )
    device_aggregates = all_events.groupBy("device_id").agg(
        count("*").alias("event_count"),
        expr("ln(count(*)) AS volume"),
        expr(f"ln(coalesce({active_hours_sql}, 1)) AS sleepless"),
        *[
            expr(
                f"count_if(before IS NOT NULL AND {predicate}) / (count(before) + {_PRIOR_EVENTS}) AS {name}"
            )
            for name, predicate in BOT_SIGNALS.items()
        ],
    )
    device_features = materialize(device_aggregates, "device-measures")
    feature_cols = ["volume", "sleepless", *BOT_SIGNALS]
    quantiles = device_features.agg(
        *[percentile_approx(name, [0.5, 0.9]) for name in feature_cols]
    ).first()
    z_scores = [
        _robust_z_score(name, *(values or (0.0, 0.0)))
        for name, values in zip(feature_cols, quantiles)
    ]
    scored_devices = device_features.withColumn("excesses", array(*z_scores))
    return scored_devices.selectExpr(
        "device_id",
        "event_count",
        "sqrt(aggregate(excesses.size, 0D, (total, size) -> total + size * size)) AS score",
        "if(array_max(excesses).size > 0, array_max(excesses).name, NULL) AS main_sign",
    )


def _robust_z_score(feature_col: str, median: float, p90: float) -> Column:
    """Return a struct of a feature's z-score, clipped at zero, and its name. The median and p90 set the scale."""
    stddev = max((p90 - median) / NormalDist().inv_cdf(0.9), _MIN_SPREAD)
    z_score = greatest((col(feature_col) - median) / stddev, lit(0.0))
    return struct(z_score.alias("size"), lit(feature_col).alias("name"))


def burst_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crawlers and scrapers: devices that send 20 or more events within a minute."""
    return detect_bursts(read_events(spark, data_dir))


def unusual_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per device to catch bots that stay under rate limits."""
    return compute_anomaly_scores(read_events(spark, data_dir))
