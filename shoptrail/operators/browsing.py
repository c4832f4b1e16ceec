"""Product view transitions and the co-view graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, least, posexplode

from shoptrail.functions.events import EVENT_ORDER, is_product_view
from shoptrail.operators.ordering import with_lag_lead
from shoptrail.operators.sessions import (
    SESSION_KEYS,
    SLOT_KEYS,
    assign_skew_aware_slots,
    with_session_no,
)


def get_view_transitions(events: DataFrame, max_steps: int = 1) -> DataFrame:
    """Pair each product view with the next ``max_steps`` views in its session, excluding same-product pairs.

    Returns ``device_id``, ``product_id``, ``next_product_id`` and ``steps`` (1 for consecutive views).
    """
    slotted = assign_skew_aware_slots(events)
    views = with_session_no(
        slotted.where(is_product_view()).select(*SLOT_KEYS, *EVENT_ORDER, "product_id"),
        slotted,
    )
    offsets = {f"ahead_{steps}": steps for steps in range(1, max_steps + 1)}
    with_leads = with_lag_lead(
        views, SESSION_KEYS, EVENT_ORDER, "slot", ["product_id"], **offsets
    )
    transitions = with_leads.select(
        "device_id",
        "product_id",
        posexplode(array(*offsets)["product_id"]).alias("skipped", "next_product_id"),
    )
    return transitions.where("product_id != next_product_id").selectExpr(
        "* EXCEPT (skipped)", "skipped + 1 AS steps"
    )


def build_co_view_graph(events: DataFrame, max_steps: int = 3) -> DataFrame:
    """Build symmetric edges (``source``, ``target``, ``weight``) between products viewed within ``max_steps`` views.

    Each device contributes 1 / min(steps) once per product pair, so no single device can dominate an edge.
    """
    transitions = get_view_transitions(events, max_steps)
    product_cols = ["product_id", "next_product_id"]
    pairs = (
        transitions.groupBy(
            least(*product_cols).alias("low"),
            greatest(*product_cols).alias("high"),
            "device_id",
        )
        .agg(F.min("steps").alias("steps"))
        .groupBy("low", "high")
        .agg(expr("double(sum(CAST(1 / steps AS decimal(7, 6)))) AS weight"))
    )
    return pairs.selectExpr(
        "stack(2, low, high, high, low) AS (source, target)", "weight"
    )
