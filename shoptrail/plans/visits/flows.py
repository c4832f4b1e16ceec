"""Event sequence analysis within sessions: funnels, transitions, paths and frequent patterns."""

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    isnotnull,
    last,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.events import EVENT_ORDER, is_order, with_event_order
from shoptrail.functions.text import null_to_empty
from shoptrail.operators.patterns import (
    MAX_PRESERVED_LENGTH,
    count_sequences,
    mine_frequent_patterns,
    compact_sequences,
)
from shoptrail.operators.sessions import (
    SESSION_KEYS,
    SLOT_KEYS,
    assign_skew_aware_slots,
    merge_spans,
    assign_session_numbers,
    aggregate_slots,
    with_adjacent_events,
    slot_window,
)
from shoptrail.schemas import EventType
from shoptrail.sources.datasets import read_events

START = "(start)"
EXIT = "(exit)"

CHECKOUT_STEPS = (
    EventType.PRODUCT_VIEW,
    EventType.CART_ADDITION,
    EventType.CHECKOUT,
    EventType.ORDER,
)


def compute_funnel(
    events: DataFrame, steps: Sequence[str] = CHECKOUT_STEPS
) -> DataFrame:
    """Count the sessions that reach each funnel step, per store.

    Steps must occur in order, but other events may occur between them. For every step, each slot records
    the earliest step from which its own events reach that step. Session progress is then computed by
    folding these small summaries in slot order.
    """
    preceding_window = slot_window().rowsBetween(Window.unboundedPreceding, -1)
    funnel_events = assign_skew_aware_slots(events).select(
        *SLOT_KEYS, *EVENT_ORDER, "collection", "store_id"
    )
    step_numbers = range(1, len(steps) + 1)
    for step_no, step in zip(step_numbers, steps):
        origin = (
            lit(1)
            if step_no == 1
            else coalesce(
                F.min(f"origin_{step_no - 1}").over(preceding_window), lit(step_no)
            )
        )
        funnel_events = funnel_events.withColumn(
            f"origin_{step_no}", when(col("collection") == step, origin)
        )
    slots = aggregate_slots(
        funnel_events,
        F.min(with_event_order("store_id")).alias("first"),
        array(*[F.min(f"origin_{step_no}") for step_no in step_numbers]).alias(
            "origins"
        ),
    )
    sessions = merge_spans(
        slots,
        F.min("first").alias("first"),
        sort_array(collect_list(struct("slot", "origins"))).alias("slots"),
    )
    furthest_step_expr = """aggregate(slots.origins, 0, (done, origins) ->
        greatest(done, array_max(transform(origins, (origin, at) -> if(origin <= done + 1, at + 1, 0)))))"""
    store_counts = (
        sessions.select(
            null_to_empty("first.store_id").alias("store_id"),
            expr(furthest_step_expr).alias("reached"),
        )
        .groupBy("store_id")
        .agg(
            array(
                *[count_if(col("reached") >= step_no) for step_no in (0, *step_numbers)]
            ).alias("counts")
        )
    )
    return store_counts.select(
        "*", posexplode(lit(list(steps))).alias("at", "step_name")
    ).selectExpr(
        "store_id",
        "at + 1 AS step_no",
        "step_name",
        "counts[at + 1] AS sessions",
        "try_divide(counts[at + 1], counts[at]) AS step_rate",
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and mean duration of event type transitions, including session start and exit."""
    with_neighbours = with_adjacent_events(
        events.withColumn("collection", null_to_empty("collection")), ["collection"]
    )
    next_transition = f"""named_struct('from_type', collection, 'to_type', coalesce(after.collection, '{EXIT}'),
                              'seconds', after.time_stamp - time_stamp)"""
    start_transition = f"named_struct('from_type', '{START}', 'to_type', collection, 'seconds', bigint(NULL))"
    transition_counts = (
        with_neighbours.selectExpr(
            f"inline(if(before IS NULL, array({start_transition}, {next_transition}), array({next_transition})))"
        )
        .groupBy("from_type", "to_type")
        .agg(count("*").alias("transitions"), avg("seconds").alias("mean_seconds"))
    )
    share = col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return transition_counts.select(
        "from_type", "to_type", "transitions", share.alias("share"), "mean_seconds"
    )


def find_paths_to_order(events: DataFrame, max_length: int = 6) -> DataFrame:
    """Aggregate sessions by the last ``max_length`` event types before their first order.

    Consecutive events of the same type count as one step.
    """
    running_window = slot_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slot_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_type = last("collection", True).over(
        slot_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = isnotnull("collection") & ~previous_type.eqNullSafe(
        col("collection")
    )
    flagged_events = (
        assign_skew_aware_slots(events)
        .withColumn("opens_run", is_run_start & ~F.max(is_order()).over(running_window))
        .withColumn(
            "later_runs",
            count_if("opens_run").over(full_window)
            - count_if("opens_run").over(running_window),
        )
    )
    # Collect only the last `max_length` runs per slot; earlier ones cannot be among the session's last runs.
    is_trailing_run = col("opens_run") & (col("later_runs") < max_length)
    slots = aggregate_slots(
        flagged_events,
        F.min(when(is_order(), with_event_order())).alias("order"),
        collect_list(when(is_trailing_run, with_event_order("collection"))).alias(
            "runs"
        ),
    )
    sessions = merge_spans(
        slots,
        F.min("order").alias("first_order"),
        flatten(collect_list("runs")).alias("runs"),
    )
    converted_sessions = sessions.where("first_order IS NOT NULL").selectExpr(
        "device_id",
        "first_order.time_stamp - start_time AS seconds",
        "sort_array(filter(runs, run -> (run.time_stamp, run._id) < first_order)).collection AS types",
    )
    collapsed_types_expr = (
        "filter(types, (type, at) -> type IS DISTINCT FROM get(types, at - 1))"
    )
    path = expr(
        f"array_join(reverse(slice(reverse({collapsed_types_expr}), 1, {max_length})), '>') AS path"
    )
    return converted_sessions.groupBy(path).agg(
        count("*").alias("sessions"),
        count_distinct("device_id").alias("devices"),
        avg("seconds").alias("mean_seconds"),
    )


def find_frequent_sequences(
    events: DataFrame, min_support: Fraction = Fraction("0.05")
) -> DataFrame:
    """Find sequences of two to four event types, gaps allowed, that occur in at least ``min_support`` of sessions.

    Sessions are first compacted to the events needed to match such sequences, per slot and then per
    session, so their size is bounded by a function of the number of event types.
    """
    slotted_events = assign_skew_aware_slots(events).select(
        *SLOT_KEYS, *EVENT_ORDER, "collection"
    )
    spans = compact_sequences(
        slotted_events, SLOT_KEYS, EVENT_ORDER, "collection"
    ).withColumns({"start_time": col("time_stamp"), "end_time": col("time_stamp")})
    sessions = (
        compact_sequences(
            assign_session_numbers(spans), SESSION_KEYS, EVENT_ORDER, "collection"
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            array_compact(
                sort_array(collect_list(with_event_order("collection")))["collection"]
            ).alias("items")
        )
    )
    sequence_counts = count_sequences(sessions)
    _, *multi_event_patterns = mine_frequent_patterns(
        sequence_counts,
        math.ceil(min_support * sequence_counts.total),
        MAX_PRESERVED_LENGTH,
    )
    return reduce(DataFrame.union, multi_event_patterns).select(
        array_join("pattern", ">").alias("pattern"),
        size("pattern").alias("pattern_length"),
        col("count").alias("sessions"),
        (col("count") / sequence_counts.total).alias("support"),
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in each store that progress from product view to cart, checkout and order."""
    return compute_funnel(read_events(spark, data_dir))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event type transitions within sessions for the user flow diagram."""
    return transitions(read_events(spark, data_dir))


def paths_to_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the event paths that lead to a session's first order, with the mean time to order for each."""
    return find_paths_to_order(read_events(spark, data_dir))


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event type sequences that occur in at least 5% of sessions."""
    return find_frequent_sequences(read_events(spark, data_dir))
