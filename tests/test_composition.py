"""Integration tests checking that each job's output is readable by other jobs and reports."""

import pytest
from shoptrail.plans.quality.inventory import storage_inventory, build_inventory
from shoptrail.sources.files import write_folder
from shoptrail.sources.tables import FolderTable, KeyedTable
from tests.support.bson_files import decode, encode, is_valid_bson
from tests.support.results import rows
from tests.support.shop import append_parquet_file, message, read_dataset_rows
from tests.support.shuffles import measure_input_rows


def test_inventory_counts_stored_rows(spark, awkward_shop):
    row_counts = {
        name: len(read_dataset_rows(awkward_shop, name))
        for name in ("shop_events", "topic_messages", "stored_totals")
    }
    contents = [
        file["content"] for file in read_dataset_rows(awkward_shop, "dump_files")
    ]
    assert rows(storage_inventory(spark, awkward_shop)) == [
        (
            "dumps",
            "dumps",
            "ready",
            sum(len(decode(content)) for content in contents if is_valid_bson(content)),
        ),
        ("event_archive", None, "missing", None),
        ("events", "table", "ready", row_counts["shop_events"]),
        ("export", "json", "ready", row_counts["shop_events"]),
        ("product_views", "topic", "ready", row_counts["topic_messages"]),
        ("staging", "table", "empty", 0),
        ("totals", "table", "ready", row_counts["stored_totals"]),
    ]


def test_inventory_omits_export_and_dumps_for_empty_input(spark, empty_shop):
    assert [row[:3] for row in rows(storage_inventory(spark, empty_shop))] == [
        ("event_archive", None, "missing"),
        ("events", "table", "empty"),
        ("product_views", "topic", "empty"),
        ("staging", "table", "empty"),
        ("totals", "table", "empty"),
    ]


def test_inventory_avoids_full_parquet_scan(spark, tmp_path):
    write_folder(spark.range(5000), f"{tmp_path}/plain")
    FolderTable(spark, f"{tmp_path}/committed", {"id": "bigint"}).append(
        spark.range(7000)
    )
    conf_keys = (
        "spark.sql.sources.useV1SourceList",
        "spark.sql.parquet.aggregatePushdown",
    )
    original_conf = list(map(spark.conf.get, conf_keys))
    inventory = []
    assert (
        measure_input_rows(
            spark, lambda: inventory.extend(build_inventory(spark, str(tmp_path)))
        )
        < 1000
    )
    assert inventory == [
        ("committed", "table", "ready", 7000),
        ("plain", "table", "ready", 5000),
    ]
    assert list(map(spark.conf.get, conf_keys)) == original_conf


def test_inventory_counts_null_and_duplicate_rows_but_not_superseded_rows(
    spark, tmp_path
):
    write_folder(
        spark.range(4).selectExpr("CAST(NULL AS string) AS id"), f"{tmp_path}/blanks"
    )
    write_folder(
        spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS day"),
        f"{tmp_path}/daily",
        partition_by=["day"],
    )
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", {"id": "bigint"}, ["id"])
    keyed_table.upsert(spark.range(3))
    keyed_table.upsert(spark.range(1, 5))
    append_parquet_file(tmp_path / "quiet", "topic_messages", [])
    for messages in ([], [message(None)] * 2):
        append_parquet_file(tmp_path / "resent", "topic_messages", messages)
    assert build_inventory(spark, str(tmp_path)) == [
        ("blanks", "table", "ready", 4),
        ("daily", "table", "ready", 6),
        ("keyed", "table", "ready", 5),
        ("quiet", "topic", "empty", 0),
        ("resent", "topic", "ready", 2),
    ]
