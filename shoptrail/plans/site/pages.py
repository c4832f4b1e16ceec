"""Page graph analysis, where each referrer-to-page transition is an edge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from shoptrail.functions.events import is_order
from shoptrail.functions.urls import page_of
from shoptrail.operators.connectivity import shortest_paths_to
from shoptrail.operators.propagation import Graph, page_rank
from shoptrail.operators.skew import task_group
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize


def _get_page_transitions(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"source": page_of("referrer_url"), "target": page_of("current_url")}
    )


def rank_pages(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return the PageRank and inbound transition count of every linked page, including external sites."""
    edges = (
        _get_page_transitions(events)
        .where("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(Graph(edges), damping).withColumnRenamed("node", "page")


def distance_to_order(events: DataFrame) -> DataFrame:
    """Return each page's shortest distance and next hop to an order confirmation, or nulls if none is reachable."""
    edges = materialize(
        _get_page_transitions(events)
        .groupBy("source", "target")
        .agg(F.max(is_order()).alias("confirms")),
        "moves",
    )
    order_pages = edges.where("confirms AND target IS NOT NULL").selectExpr(
        "target AS node"
    )
    pages = (
        edges.selectExpr("explode(array(source, target)) AS node")
        .where("node IS NOT NULL")
        .distinct()
    )
    return pages.join(shortest_paths_to(order_pages, edges), "node", "left").toDF(
        "page", "distance", "next_page"
    )


def find_frequent_pages(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find frequent pages in a single pass with bounded memory.

    The result includes every page with at least ``min_share`` of the events and none with less than half that.
    A frequent-items sketch tracking m pages has an error of at most 3.5 / m of all events, which here is
    less than ``min_share / 8``.
    """
    max_items_tracked = int(32 / min_share)
    sketches = (
        events.select(
            page_of("current_url").alias("page"), task_group().alias("task_group")
        )
        .where("page IS NOT NULL")
        .groupBy("task_group")
        .agg(
            expr(f"approx_top_k_accumulate(page, {max_items_tracked}) AS sketch"),
            count("*").alias("events"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(lit("shop")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("events").alias("total_events"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))", "total_events"
    )
    return estimates.toDF("page", "event_estimate", "total_events").where(
        col("event_estimate") >= 0.75 * min_share * col("total_events")
    )


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by PageRank over visitors' page transitions."""
    return rank_pages(read_events(spark, data_dir))


def page_distance_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click distance to an order confirmation, to identify distant pages and dead ends."""
    return distance_to_order(read_events(spark, data_dir))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that receive at least 0.2% of all traffic, with approximate counts."""
    return find_frequent_pages(read_events(spark, data_dir))
