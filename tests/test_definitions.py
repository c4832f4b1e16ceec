"""Tests that every query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from shoptrail.definitions import get_sql_definition
from shoptrail.operators import ordering
from shoptrail.operators.sessions import (
    SLOT_KEYS,
    assign_time_slots,
    assign_skew_aware_slots,
)
from shoptrail.queries import QUERIES
from shoptrail.sources.datasets import read_events
from tests.support.results import assert_same_rows, rows, sql, sql_rows


@pytest.mark.parametrize(
    "name",
    [
        "device_sessions",
        "checkout_funnel",
        "event_transitions",
        "paths_to_checkout",
        "frequent_event_sequences",
        "next_viewed_products",
    ],
)
def test_splitting_skewed_slots_preserves_results(
    spark, awkward_shop, monkeypatch, name
):
    monkeypatch.setattr(ordering, "ROWS_PER_CUT", 2)
    events_df = read_events(spark, awkward_shop)
    assert (
        assign_skew_aware_slots(events_df).select(SLOT_KEYS).distinct().count()
        > assign_time_slots(events_df).select(SLOT_KEYS).distinct().count()
    )
    assert_same_rows(
        rows(QUERIES[name](spark, awkward_shop)),
        sql_rows(awkward_shop, get_sql_definition(name)),
    )
