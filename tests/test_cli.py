"""Tests for the CLI and its settings."""

import pytest

from shoptrail.cli import main
from shoptrail.streaming.revenue import totals_table
from tests.support.bson_files import encode
from tests.support.results import read_json_lines, rows
from tests.support.shop import (
    append_parquet_file,
    make_event,
    item,
    make_feed_line,
    make_order,
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Set default paths via environment variables and return a CLI runner that asserts a zero exit code."""
    for name in ("collection", "quarantine", "topic", "target", "output", "checkpoint"):
        monkeypatch.setenv(f"SHOPTRAIL_{name.upper()}", str(tmp_path / name))

    def run_command(command_line):
        assert main(command_line.split()) == 0

    return run_command


@pytest.mark.parametrize(
    "command", "load publish resume revenue add-revenue chain export restore".split()
)
def test_job_fails_when_settings_are_missing(spark, caplog, command):
    assert main([command]) == 1
    assert "Missing settings" in caplog.text


def test_end_to_end_from_ingestion_to_revenue_and_export(spark, tmp_path, run, capsys):
    feed_dir = append_parquet_file(
        tmp_path / "feed",
        "raw_documents",
        [make_feed_line(1, make_order(item(7, 2, "1,50"), _id="fed"))],
    )
    (tmp_path / "old.bson").write_bytes(encode(make_order(item(8), _id="dumped")))

    def read_usd_totals(table_dir):
        return rows(
            totals_table(spark, str(tmp_path / table_dir))
            .read()
            .select("product_id", "total_usd")
        )

    run(f"load --documents {feed_dir}")
    run("publish")
    run("revenue")
    assert read_usd_totals("target") == [(7, 300)]

    run(f"restore --dumps {tmp_path}/old.bson")
    run("resume")
    run("revenue --upsert --locale-prices")
    assert read_usd_totals("target") == [(7, 3), (8, 10)]
    run(f"add-revenue --target {tmp_path}/added")
    run(f"stream revenue --target {tmp_path}/streamed")
    assert (
        read_usd_totals("added") == read_usd_totals("streamed") == [(7, 300), (8, 10)]
    )

    run("export")
    assert sorted(record["_id"] for record in read_json_lines(tmp_path / "output")) == [
        "dumped",
        "fed",
    ]
    assert '"collection":"checkout_success"' in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "field"),
    [("audit-dumps", "status"), ("export-dumps", "_id"), ("convert-dumps", "ip")],
)
def test_dump_commands_write_json(tmp_path, run, command, field):
    (tmp_path / "old.bson").write_bytes(encode(make_event(_id="ok", ip="ok")))
    run(f"{command} --dumps {tmp_path}/old.bson")
    assert [record[field] for record in read_json_lines(tmp_path / "output")] == ["ok"]


def test_query_command_writes_result(spark, tmp_path, run, small_shop):
    run(f"query weekly_retention --data {small_shop}")
    assert "cohort_week" in spark.read.parquet(str(tmp_path / "output")).columns


def test_check_warns_on_empty_dataset_and_fails_on_missing_dataset(
    spark, empty_shop, caplog
):
    assert main(["check", "--data", empty_shop, "shop_events"]) == 0
    assert main(["check", "--data", empty_shop, "nothing", "shop_events"]) == 1
    levels = {record.getMessage(): record.levelname for record in caplog.records}
    assert (
        levels["Dataset shop_events is empty"],
        levels["Dataset nothing is missing"],
    ) == ("WARNING", "ERROR")
