"""Tests for the event collection's validation rules and the jobs that write to it."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import DataSource, DataSourceReader

from shoptrail.operators.documents import (
    validate_documents,
    find_nested_violations,
    find_top_level_violations,
)
from shoptrail.plans.quality.collection import remove_duplicate_events
from shoptrail.plans.quality.documents import profile_types
from shoptrail.schemas import EVENT_FIELDS
from shoptrail.sources.datasets import read_events, read_raw_documents
from shoptrail.sources.event_collections import collection_table, read_collection
from tests.support.results import records, rows, drop_null_fields
from tests.support.shop import (
    make_event,
    create_dataset_df,
    item,
    make_feed_line,
    make_order,
    read_dataset_rows,
)

VALIDATION_CASES = [
    ({"undeclared": {"_id": 5}}, None),
    ({"time_stamp": -1, "current_url": ""}, None),
    ({"utm_source": False, "option": None}, None),
    ({"cart_products": [item("7", option=[{"note": 1}])]}, None),
    ({"current_url": None}, ("current_url", "type", "null")),
    ({"time_stamp": "5"}, ("time_stamp", "type", "string")),
    ({"time_stamp": {"$date": "2024-01-01"}}, ("time_stamp", "type", "date")),
    ({"product_id": 7}, ("product_id", "type", "int")),
    ({"cart_products": item()}, ("cart_products", "type", "object")),
    (
        {"cart_products": [item(), {"product_id": 1, "amount": 1, "price": "1"}]},
        ("cart_products[1].currency", "missing", None),
    ),
    (
        {"cart_products": [item(amount=2.0)]},
        ("cart_products[0].amount", "type", "double"),
    ),
    (
        {"cart_products": [item(amount=2**31)]},
        ("cart_products[0].amount", "type", "long"),
    ),
    ({"cart_products": [item(price=5)]}, ("cart_products[0].price", "type", "int")),
    (
        {"cart_products": [item(option="")]},
        ("cart_products[0].option", "type", "string"),
    ),
    (
        {"cart_products": [item(option=[{}, {"value_id": []}])]},
        ("cart_products[0].option[1].value_id", "type", "array"),
    ),
    ({"option": [None]}, ("option[0]", "type", "null")),
    ({"option": [{"$oid": "ab" * 12}]}, ("option[0]", "type", "objectId")),
]


def stored(spark, tmp_path):
    collection_df = read_collection(spark, str(tmp_path / "events"))
    assert collection_df.columns == list(EVENT_FIELDS)
    return drop_null_fields(records(collection_df.orderBy("_id")))


def test_violations_report_field_path_and_actual_type(spark):
    lines_df = create_dataset_df(
        spark,
        "raw_documents",
        [
            make_feed_line(line_id, make_event() | overrides)
            for line_id, (overrides, _) in enumerate(VALIDATION_CASES)
        ],
    )
    violations_df = find_top_level_violations(lines_df, "line_id").union(
        find_nested_violations(lines_df, "line_id")
    )
    assert rows(violations_df) == [
        (line_id, *violation)
        for line_id, (_, violation) in enumerate(VALIDATION_CASES)
        if violation
    ]


def test_line_is_valid_iff_it_has_no_violations(spark, awkward_shop):
    lines_df = read_raw_documents(spark, awkward_shop)
    violations_df = find_top_level_violations(lines_df, "line_id").union(
        find_nested_violations(lines_df, "line_id")
    )
    rejected_df = validate_documents(lines_df).where("status != 'valid'")
    assert set(rows(rejected_df.select("line_id"))) == set(
        rows(violations_df.select("line_id"))
    )


def test_reads_extended_json_export_as_collection(spark, tmp_path):
    document = make_event(
        _id={"$oid": "AB" * 12},
        time_stamp={"$numberLong": "5"},
        show_recommendation=True,
    )
    (tmp_path / "events.json").write_text(json.dumps(document) + "\n\n")
    events = records(read_collection(spark, f"json:{tmp_path}"))
    assert drop_null_fields(events) == [
        make_event(_id="ab" * 12, time_stamp=5, show_recommendation="true")
    ]


def test_json_collection_parses_tagged_numbers_and_fails_on_malformed_lines(
    spark, tmp_path
):
    document = make_order(
        item({"$numberInt": "7"}, {"$numberInt": "2"}),
        _id="a",
        time_stamp={"$numberInt": "5"},
    )
    (tmp_path / "events.json").write_text(
        json.dumps(document | {"ip": '{"$numberInt": "1"}'})
    )
    expected = make_order(item("7", 2), _id="a", time_stamp=5, ip='{"$numberInt": "1"}')
    assert drop_null_fields(records(read_collection(spark, f"json:{tmp_path}"))) == [
        expected
    ]
    (tmp_path / "indented.json").write_text(json.dumps([document], indent=2))
    with pytest.raises(PySparkException, match="not one whole JSON object"):
        read_collection(spark, f"json:{tmp_path}").count()


def test_mongodb_uri_is_read_through_connector_with_declared_schema(spark):
    class EchoReader(DataSourceReader):
        def __init__(self, uri, field_names):
            self.row = tuple(uri if name == "_id" else None for name in field_names)

        def read(self, partition):
            yield self.row

    class EchoConnector(DataSource):
        """Stub MongoDB connector that returns one row with the connection URI as its ``_id``."""

        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            return EchoReader(self.options["connection.uri"], schema.names)

    spark.dataSource.register(EchoConnector)
    connection_uri = "mongodb://db.example/shop.events"
    assert records(read_collection(spark, connection_uri)) == [
        dict.fromkeys(EVENT_FIELDS) | {"_id": connection_uri}
    ]


def test_deduplication_preserves_remaining_events_and_is_idempotent(
    spark, awkward_shop, tmp_path
):
    target_table = collection_table(spark, str(tmp_path / "events"))
    removed_ids = {
        row["_id"]
        for row in records(
            remove_duplicate_events(read_events(spark, awkward_shop), target_table)
        )
    }
    expected = [
        row
        for row in read_dataset_rows(awkward_shop, "shop_events")
        if row["_id"] not in removed_ids
    ]
    assert remove_duplicate_events(target_table.read(), target_table).isEmpty()
    assert stored(spark, tmp_path) == drop_null_fields(
        sorted(expected, key=lambda row: row["_id"])
    )


def test_type_profile_handles_deeply_nested_fields(spark):
    nested_document = 1
    for _ in range(12):
        nested_document = {"a": nested_document}
    path = ".".join("a" * 12)
    profile_df = profile_types(
        create_dataset_df(
            spark,
            "raw_documents",
            [
                make_feed_line(4, nested_document | {path: 2}),
                make_feed_line(5, {path: 3}),
            ],
        )
    )
    assert rows(profile_df.where("value_type = 'int'")) == [(path, "int", 3, 2, 4)]
