"""Product affinity: next-viewed products, substitutes and most selected options."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, expr

from shoptrail.functions.events import is_product_view, is_event_type
from shoptrail.functions.text import is_non_empty
from shoptrail.operators.browsing import get_view_transitions
from shoptrail.operators.ordering import top_n_per_group
from shoptrail.operators.similarity import find_similar_sets
from shoptrail.schemas import EventType
from shoptrail.sources.datasets import read_events


def rank_next_viewed_products(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's top next-viewed products, ranked by distinct devices so that a crawler counts only once."""
    transition_counts = (
        get_view_transitions(events)
        .groupBy("product_id", "next_product_id")
        .agg(count_distinct("device_id").alias("devices"), count("*").alias("moves"))
    )
    top_transitions = top_n_per_group(
        transition_counts,
        ["product_id"],
        [desc("devices"), desc("moves"), "next_product_id"],
        top_n,
    )
    return top_transitions.select(
        "product_id", "place", "next_product_id", "devices", "moves"
    )


def find_substitutes(
    events: DataFrame, threshold: Fraction = Fraction("0.4"), min_devices: int = 5
) -> DataFrame:
    """Find product pairs whose sets of viewing devices have a Jaccard similarity of at least ``threshold``."""
    views = events.where(is_product_view() & is_non_empty("device_id"))
    pairs = find_similar_sets(
        views.selectExpr("product_id AS set_id", "device_id AS member"),
        threshold,
        min_devices,
    )
    return pairs.toDF("product_a", "product_b", "shared_devices", "similarity")


def get_most_selected_options(events: DataFrame) -> DataFrame:
    """Return the value selected by the most devices per product and option, breaking ties by smallest value."""
    selections = events.where(
        is_event_type(EventType.OPTION_SELECTED)
        & is_non_empty("product_id")
        & is_non_empty("device_id")
    )
    explode_options_sql = "inline(arrays_zip(option.option_label, option.value_label)) AS (option_label, value_label)"
    device_counts = (
        selections.selectExpr("product_id", "device_id", explode_options_sql)
        .dropna()
        .groupBy("product_id", "option_label", "value_label")
        .agg(count_distinct("device_id").alias("votes"))
    )
    return device_counts.groupBy("product_id", "option_label").agg(
        expr("min_by(value_label, (-votes, value_label)) AS value_label"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("all_votes"),
        count("*").alias("value_count"),
    )


def next_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five next-viewed products for each product."""
    return rank_next_viewed_products(read_events(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitutes: product pairs viewed by largely the same devices. There are no false negatives."""
    return find_substitutes(read_events(spark, data_dir))


def preferred_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular value for each product and option as a candidate default."""
    return get_most_selected_options(read_events(spark, data_dir))
