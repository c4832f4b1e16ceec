"""Sessionization: split each device's events at inactivity gaps longer than 30 minutes.

A crawler's session can last for weeks, so a device's events are never sorted in a single partition.
Instead, they are bucketed into time slots as long as the session gap. A slot cannot span two
sessions, so each slot is pre-aggregated independently and only those aggregates, at most 48 per
day, are merged per device.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from shoptrail.functions import ColumnOrName
from shoptrail.functions.events import EVENT_ORDER, is_tracked
from shoptrail.functions.times import period_index
from shoptrail.operators.ordering import split_skewed_blocks, with_lag_lead

SESSION_GAP_SECONDS = 1800

SLOT_KEYS = ["device_id", "slot"]
SESSION_KEYS = ["device_id", "session_no"]


class SessionMetric(NamedTuple):
    """A per-session metric. ``combine`` must be able to merge its own partial results, like min, max and sum."""

    combine: Callable[[ColumnOrName], Column]
    value: Column


def assign_time_slots(events: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Keep events that have a device and a timestamp in seconds, and add their time ``slot``."""
    return events.where(is_tracked()).withColumn(
        "slot", period_index("time_stamp", gap)
    )


def assign_skew_aware_slots(
    events: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Like :func:`assign_time_slots`, but split skewed slots. Use for operations that shuffle events by slot."""
    return split_skewed_blocks(
        assign_time_slots(events, gap), ["device_id"], EVENT_ORDER, "slot"
    )


def slot_window() -> WindowSpec:
    """Return a window partitioned by device and slot, in event order."""
    return Window.partitionBy(*SLOT_KEYS).orderBy(*EVENT_ORDER)


def aggregate_slots(slotted_events: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per device and slot with its ``start_time``, ``end_time`` and ``agg_exprs``."""
    return slotted_events.groupBy(*SLOT_KEYS).agg(
        F.min("time_stamp").alias("start_time"),
        F.max("time_stamp").alias("end_time"),
        *agg_exprs,
    )


def assign_session_numbers(
    spans: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Add ``session_no``, starting at 1 per device, to activity spans. Spans may overlap."""
    device_window = Window.partitionBy("device_id").orderBy("start_time")
    max_previous_end = F.max("end_time").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_opens", when(col("start_time") - max_previous_end <= gap, 0).otherwise(1)
    )
    return flagged.withColumn(
        "session_no", F.sum("_opens").over(device_window).cast("int")
    ).drop("_opens")


def merge_spans(
    spans: DataFrame, *agg_exprs: Column, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge activity spans into one row per session with its ``start_time``, ``end_time`` and ``agg_exprs``."""
    return (
        assign_session_numbers(spans, gap)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *agg_exprs,
        )
    )


def sessionize(
    events: DataFrame, gap: int = SESSION_GAP_SECONDS, **metrics: SessionMetric
) -> DataFrame:
    """Return one row per session with its number, start time, end time and a column for each of ``metrics``."""
    slot_aggs = [
        metric.combine(metric.value).alias(name) for name, metric in metrics.items()
    ]
    session_aggs = [
        metric.combine(name).alias(name) for name, metric in metrics.items()
    ]
    return merge_spans(
        aggregate_slots(assign_time_slots(events, gap), *slot_aggs),
        *session_aggs,
        gap=gap,
    )


def with_session_no(
    df: DataFrame, slotted_events: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Join ``session_no`` to ``df`` by device and slot. Session boundaries come from all ``slotted_events``."""
    slot_sessions = assign_session_numbers(aggregate_slots(slotted_events), gap)
    return df.join(slot_sessions.select(*SLOT_KEYS, "session_no"), SLOT_KEYS)


def with_adjacent_events(
    events: DataFrame, value_cols: Sequence[str], gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each tracked event with the previous and next event in its session.

    The ``before`` and ``after`` structs hold those events' timestamp and ``value_cols``.
    """
    slotted_events = assign_skew_aware_slots(events, gap).select(
        *SLOT_KEYS, *EVENT_ORDER, *value_cols
    )
    offsets = {"before": -1, "after": 1}
    with_adjacent = with_lag_lead(
        slotted_events,
        ["device_id"],
        EVENT_ORDER,
        "slot",
        ["time_stamp", *value_cols],
        **offsets,
    )
    return with_adjacent.withColumns(
        {
            name: expr(
                f"if(abs({name}.time_stamp - time_stamp) <= {gap}, {name}, NULL)"
            )
            for name in offsets
        }
    )
