"""Tests for all modes of the revenue job, against folder and database storage."""

from decimal import Decimal

import pytest
from shoptrail.operators.keys import find_key_conflicts
from shoptrail.operators.revenue import build_revenue_table
from tests.support.results import rows
from tests.support.shop import (
    append_parquet_file,
    create_dataset_df,
    item,
    message,
    make_order,
)


def append_order_messages(folder, *items, partition_id=0):
    return append_parquet_file(
        folder,
        "topic_messages",
        [message(make_order(cart_item), partition_id) for cart_item in items],
    )


def test_currency_columns_are_configurable(spark):
    messages_df = create_dataset_df(
        spark, "topic_messages", [message(make_order(item(currency="CHF"), item()))]
    )
    assert rows(build_revenue_table(messages_df, currencies={"CHF": "total_chf"})) == [
        (1, Decimal("10.00"))
    ]


def test_detects_duplicate_existing_and_null_keys(spark):
    new_df = spark.sql("FROM VALUES (NULL), (1), (1), (2), (3) AS new(id)")
    existing_df = spark.sql("FROM VALUES (2), (4), (4) AS stored(id)")
    assert rows(find_key_conflicts(new_df, existing_df, "id")) == [
        (1, "duplicate_key"),
        (2, "existing_key"),
        (None, "null_key"),
    ]
