"""Order attribution and audience overlap by campaign source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    transform,
    try_divide,
    when,
)

from shoptrail.functions.events import (
    EVENT_ORDER,
    campaign_source,
    is_order,
    is_tracked,
    with_event_order,
)
from shoptrail.functions.text import is_non_empty
from shoptrail.functions.times import WEEK
from shoptrail.operators.markov import compute_removal_probabilities
from shoptrail.operators.ordering import with_lag_lead, with_rank
from shoptrail.operators.sessions import assign_skew_aware_slots
from shoptrail.operators.skew import skew_join, task_group
from shoptrail.operators.temporal import with_lookback_summary
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize

# Campaign sources are lowercase, so they cannot collide with these state names.
_START = "START"
_ORDERED = "ORDERED"
_LOST = "LOST"

# Removal effects below this threshold are floating-point error and are set to zero.
_MIN_REMOVAL_EFFECT = 1e-9

SOURCES_PER_BLOCK = 32


def summarize_order_touchpoints(
    events: DataFrame, lookback_seconds: int = WEEK
) -> DataFrame:
    """Return each order with its device's touchpoint count, first touch and last touch in the lookback window."""
    tracked_events = events.where(is_tracked())
    touchpoint = with_event_order(
        campaign_source().alias("source"), lower("utm_medium").alias("medium")
    )
    touchpoints = tracked_events.where(campaign_source().isNotNull()).select(
        "device_id", "time_stamp", touchpoint.alias("touch")
    )
    orders = tracked_events.where(is_order()).select("device_id", "time_stamp", "_id")
    return with_lookback_summary(
        orders, touchpoints, ["device_id"], "touch", lookback_seconds
    ).selectExpr(
        "_id",
        "marks AS touches",
        "first.source AS first_source",
        "last.source AS last_source",
        "last.medium AS last_medium",
        "time_stamp - last.time_stamp AS seconds_since_touch",
    )


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Compute each source's removal effect: the relative drop in conversion probability without it.

    A device's journey runs from the start state through its sources to its first order, or to the lost state
    if it never orders. The transitions of all journeys form a Markov chain, and each source is removed in turn.
    """
    tracked_events = events.where(is_tracked()).withColumn("source", campaign_source())
    journey_summaries = tracked_events.groupBy("device_id").agg(
        F.min(when(is_order(), with_event_order())).alias("first_order"),
        F.min(when(isnotnull("source"), with_event_order())).alias("first_touch"),
        count("source").alias("touches"),
        when(F.max(is_order()), _ORDERED).otherwise(_LOST).alias("outcome"),
    )
    devices = materialize(journey_summaries, "journey-ends")
    touchpoints = materialize(
        _get_journey_touchpoints(tracked_events, devices), "journeys"
    )
    probabilities = compute_removal_probabilities(
        _count_transitions(touchpoints, devices), _START, _ORDERED
    )
    removal_effect = 1 - try_divide("probability_without", "base_probability")
    return (
        touchpoints.groupBy("source")
        .agg(count_distinct("device_id").alias("journeys"))
        .join(probabilities.withColumnRenamed("state", "source"), "source")
        .withColumn(
            "removal_effect",
            when(removal_effect < _MIN_REMOVAL_EFFECT, 0.0).otherwise(removal_effect),
        )
    )


def _get_journey_touchpoints(
    tracked_events: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return events with a campaign source, up to and including the device's first order if it has one."""
    touchpoints = tracked_events.where("source IS NOT NULL").select(
        "device_id", *EVENT_ORDER, "source"
    )
    is_in_journey = isnull("first_order") | (with_event_order() <= col("first_order"))
    return (
        skew_join(touchpoints, devices, ["device_id"], "touches")
        .where(is_in_journey)
        .select(*touchpoints.columns, "outcome")
    )


def _count_transitions(touchpoints: DataFrame, devices: DataFrame) -> DataFrame:
    """Count state transitions. A journey with no touchpoints goes directly from the start state to its outcome."""
    slotted_touchpoints = assign_skew_aware_slots(touchpoints)
    with_neighbours = with_lag_lead(
        slotted_touchpoints,
        ["device_id"],
        EVENT_ORDER,
        "slot",
        ["source"],
        before=-1,
        after=1,
    )
    start_transition_sql = f"if(before IS NULL, '{_START}', NULL), source"
    next_transition_sql = "source, coalesce(after.source, outcome)"
    transitions = with_neighbours.selectExpr(
        f"stack(2, {start_transition_sql}, {next_transition_sql}) AS (source, target)"
    ).where("source IS NOT NULL")
    direct_transitions = devices.where(
        "first_touch IS NULL OR first_touch > first_order"
    ).select(lit(_START), "outcome")
    return (
        transitions.union(direct_transitions)
        .groupBy("source", "target")
        .agg(count("*").alias("steps"))
    )


def estimate_audience_overlap(events: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate the distinct devices in the union and intersection of audiences for each pair of sources.

    Events are aggregated into one theta sketch per source, with about ``2 ** lg_nom_entries`` hashes and a
    standard error of 0.8% by default. The output contains every pair, so sketches are shuffled in blocks,
    and each pair of blocks is joined once on its own join key.
    """
    sketches = (
        events.where(is_non_empty("device_id") & campaign_source().isNotNull())
        .select(
            "device_id",
            campaign_source().alias("source"),
            task_group().alias("task_group"),
        )
        .groupBy("source", "task_group")
        .agg(theta_sketch_agg("device_id", lg_nom_entries).alias("sketch"))
        .groupBy("source")
        .agg(theta_union_agg("sketch", lg_nom_entries).alias("sketch"))
    )
    blocks = (
        with_rank(sketches, [], ["source"])
        .groupBy(
            expr(f"rows_before DIV {SOURCES_PER_BLOCK} AS block"),
            expr(f"(group_size - 1) DIV {SOURCES_PER_BLOCK} AS last_block"),
        )
        .agg(collect_list(struct("source", "sketch")).alias("sources"))
    )
    left_blocks = blocks.selectExpr(
        "sources AS a", "block AS low", "explode(sequence(block, last_block)) AS high"
    )
    right_blocks = blocks.selectExpr(
        "sources AS b", "block AS high", "explode(sequence(0L, block)) AS low"
    )

    def estimate_overlap(other: Column) -> Column:
        union_size = theta_sketch_estimate(
            theta_union("sketch", other["sketch"], lg_nom_entries)
        )
        intersection_size = least(
            theta_sketch_estimate(theta_intersection("sketch", other["sketch"])),
            union_size,
        )
        return struct(
            other["source"].alias("source_b"),
            union_size.alias("devices_either"),
            intersection_size.alias("devices_both"),
        )

    other_sources = F.filter("b", lambda other: other["source"] > col("source"))
    return (
        left_blocks.join(right_blocks, ["low", "high"])
        .select("b", inline("a"))
        .select(
            col("source").alias("source_a"),
            inline(transform(other_sources, estimate_overlap)),
        )
    )


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch and last-touch attribution for each order with a seven-day lookback window."""
    return summarize_order_touchpoints(read_events(spark, data_dir))


def campaign_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multi-touch attribution as the relative drop in conversion probability when each source is removed."""
    return compute_removal_effects(read_events(spark, data_dir))


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices shared by each pair of campaign sources."""
    return estimate_audience_overlap(read_events(spark, data_dir))
