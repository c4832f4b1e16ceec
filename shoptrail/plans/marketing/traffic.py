"""Traffic reports by referrer, local hour and search term."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    substring,
    trim,
    weekday,
    when,
)

from shoptrail.functions import evaluate_once
from shoptrail.functions.events import is_order, is_event_type
from shoptrail.functions.text import is_non_empty, null_to_empty, empty_to_null
from shoptrail.functions.times import clock_date
from shoptrail.functions.urls import host_of, get_query_parameter, decode_parameter
from shoptrail.schemas import EventType
from shoptrail.sources.datasets import read_events

INVALID_LOCAL_TIME = -1


def _count_distinct_devices() -> Column:
    return count_distinct(empty_to_null("device_id")).alias("devices")


def traffic_by_referrer(events: DataFrame) -> DataFrame:
    """Count events and devices per referrer host and ``kind`` (direct, invalid, internal or external)."""
    with_host = events.withColumn("referrer_host", host_of("referrer_url"))
    referrer_type = (
        when(null_to_empty("referrer_url") == "", "direct")
        .when(isnull("referrer_host"), "invalid")
        .when(col("referrer_host") == host_of("current_url"), "internal")
        .otherwise("external")
    )
    return with_host.groupBy(
        referrer_type.alias("kind"),
        null_to_empty("referrer_host").alias("referrer_host"),
    ).agg(count("*").alias("event_count"), _count_distinct_devices())


def activity_by_local_hour(events: DataFrame) -> DataFrame:
    """Count events and orders per store, local weekday (1 is Monday) and local hour, using -1 for unparseable times."""
    with_date = events.withColumn("local_date", clock_date("local_time"))
    hour = when(isnotnull("local_date"), substring("local_time", 12, 2).try_cast("int"))
    return with_date.groupBy(
        null_to_empty("store_id").alias("store_id"),
        coalesce(weekday("local_date") + 1, lit(INVALID_LOCAL_TIME)).alias(
            "local_weekday"
        ),
        coalesce(hour, lit(INVALID_LOCAL_TIME)).alias("local_hour"),
    ).agg(count("*").alias("event_count"), count_if(is_order()).alias("order_count"))


def searches_by_term(events: DataFrame, query_param: str = "q") -> DataFrame:
    """Count searches and devices per term, after URL-decoding it and normalizing its case and spacing."""
    searches = events.where(is_event_type(EventType.SEARCH)).withColumn(
        "typed", get_query_parameter("current_url", query_param)
    )
    normalized_term = regexp_replace(trim(lower(decode_parameter("typed"))), " +", " ")
    terms = searches.select(
        "device_id", evaluate_once(normalized_term).alias("term")
    ).where(is_non_empty("term"))
    return terms.groupBy("term").agg(
        count("*").alias("searches"), _count_distinct_devices()
    )


def referrer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic by referrer, split into direct, invalid, internal and external."""
    return traffic_by_referrer(read_events(spark, data_dir))


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event and order counts by the visitor's local time."""
    return activity_by_local_hour(read_events(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the search terms extracted from search page URLs."""
    return searches_by_term(read_events(spark, data_dir))
