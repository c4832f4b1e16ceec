"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from shoptrail.operators.documents import deduplicate_feed
from shoptrail.operators.messages import encode_events
from shoptrail.operators.revenue import build_revenue_table
from shoptrail.queries import QUERIES
from shoptrail.sources.datasets import (
    MESSAGES,
    dataset_path,
    read_events,
    read_messages,
    read_raw_documents,
)
from shoptrail.sources.topics import FolderTopic
from tests.support.results import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


@pytest.fixture
def plan(spark, small_shop):
    return lambda name: get_executed_plan(QUERIES[name](spark, small_shop))


def count_shuffles(plan_text):
    return len(re.findall(r"[+:]- Exchange ", plan_text))


def test_revenue_reads_one_column_filters_before_parsing_and_shuffles_once(
    spark, small_shop
):
    plan_text = get_executed_plan(build_revenue_table(read_messages(spark, small_shop)))
    assert "ReadSchema: struct<msg_value:binary>" in plan_text
    assert plan_text.count("from_json") == 1 and plan_text.index(
        "from_json"
    ) < plan_text.index("Contains(")
    assert count_shuffles(plan_text) == 1 and "Python" not in plan_text


def test_publishing_does_not_shuffle(spark, small_shop):
    plan_text = get_executed_plan(encode_events(read_events(spark, small_shop)))
    assert (
        count_shuffles(plan_text) == 0
        and "user_agent" not in plan_text
        and "Python" not in plan_text
    )


def test_offset_filter_is_pushed_down_to_scan(spark, small_shop):
    plan_text = get_executed_plan(
        FolderTopic(spark, dataset_path(small_shop, MESSAGES)).read(after={0: 41})
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(msg_offset,41\)", plan_text)


@pytest.mark.parametrize(
    "name", ["document_violations", "nested_violations", "approx_delivery_delay"]
)
def test_json_is_parsed_once_in_the_jvm(plan, name):
    plan_text = plan(name)
    assert plan_text.count("from_json") == 1 and "Python" not in plan_text


def test_sales_reports_push_down_order_filter_and_prune_options(plan):
    plan_text = plan("daily_revenue_trend")
    assert re.search(r"PushedFilters: .*collection,checkout_success", plan_text)
    assert "option" not in re.search("ReadSchema: .*", plan_text)[0]


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"Exchange .*WindowGroupLimit [^\n]*Partial",
        plan("first_records_per_type"),
        re.DOTALL,
    )


@pytest.mark.parametrize(
    "name", ["event_transitions", "topic_partition_health", "product_price_history"]
)
def test_cross_block_lookups_do_not_rescan_input(plan, name):
    assert plan(name).count("FileScan") == 1


def test_sessionization_scans_and_aggregates_events_once(plan):
    plan_text = plan("device_sessions")
    assert (plan_text.count("FileScan"), plan_text.count("ReusedExchange")) == (
        1,
        1,
    ) and count_shuffles(plan_text) <= 4


def test_deduplication_shuffles_only_candidate_duplicates(spark, small_shop):
    plan_text = get_executed_plan(
        deduplicate_feed(read_raw_documents(spark, small_shop))
    )
    assert len(re.findall("Exchange hashpartitioning[^\n]*doc_json", plan_text)) == 1
    assert re.search(
        "Exchange hashpartitioning[^\n]*doc_json.*BroadcastHashJoin[^\n]*LeftSemi",
        plan_text,
        re.DOTALL,
    )
