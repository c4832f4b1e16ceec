"""Tests for publishing events and documents, from scratch and after a restart."""

import json
import re

import pytest

from shoptrail.definitions import get_sql_definition
from shoptrail.plans.publishing.publisher import publish_events
from shoptrail.schemas import MESSAGE_FIELDS, MESSAGE_SCALARS
from shoptrail.streaming.publishing import stream_publish_documents
from tests.support.results import records, rows, sql_rows, drop_null_fields
from tests.support.shop import message, read_dataset_rows


def with_numeric_ids(value, field_name=""):
    if isinstance(value, list):
        return [with_numeric_ids(element) for element in value]
    if isinstance(value, dict):
        return {
            field_name: with_numeric_ids(field_value, field_name)
            for field_name, field_value in value.items()
        }
    return (
        int(value)
        if field_name.endswith("_id") and re.fullmatch("[0-9]{1,9}", value or "")
        else value
    )


def assert_summary_matches(actual, expected):
    cart = expected["cart_products"]
    assert drop_null_fields(json.loads(actual["message"])) == drop_null_fields(expected)
    assert [actual[name] for name in MESSAGE_SCALARS] == [
        expected[name] for name in MESSAGE_SCALARS
    ]
    assert actual["cart_items"] == (None if cart is None else len(cart))


def test_all_stored_events_round_trip_through_topic(spark, shop):
    events_by_id = {row["_id"]: row for row in read_dataset_rows(shop, "shop_events")}
    published = records(publish_events(spark, shop))
    assert sorted(record["_id"] for record in published) == sorted(events_by_id)
    for record in published:
        cart = with_numeric_ids(events_by_id[record["_id"]]["cart_products"])
        scalars = {name: events_by_id[record["_id"]][name] for name in MESSAGE_SCALARS}
        assert_summary_matches(record, scalars | {"cart_products": cart})
        assert record["numeric_ids"] == sum(
            isinstance(cart_item["product_id"], int)
            for cart_item in cart or []
            if cart_item
        )


def test_all_valid_documents_are_streamed_to_topic_with_original_types(spark, shop):
    valid_documents = sql_rows(
        shop,
        f"SELECT line_id, event_id, doc FROM ({get_sql_definition('valid_documents')})",
    )
    published = records(stream_publish_documents(spark, shop).orderBy("line_id"))
    assert [record["line_id"] for record in published] == [
        line_id for line_id, _, _ in valid_documents
    ]
    for record, (_, event_id, doc_json) in zip(published, valid_documents):
        assert_summary_matches(
            record,
            {name: json.loads(doc_json).get(name) for name in MESSAGE_FIELDS}
            | {"_id": event_id},
        )
