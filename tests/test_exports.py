"""Tests for JSON exports of the event collection."""

import json
import math

import pytest
from shoptrail.plans.exports.behaviour import device_sample_export, sample_devices
from shoptrail.sources.datasets import read_events
from tests.support.results import rows, sql_rows


def test_sample_contains_all_events_for_ten_percent_of_devices(spark, large_shop):
    sampled_events = rows(device_sample_export(spark, large_shop))
    sampled_devices = {device for _, device, *_ in sampled_events}
    all_events = sql_rows(
        large_shop,
        "SELECT _id, device_id, time_stamp, collection, product_id FROM shop_events",
    )
    assert sampled_events == [row for row in all_events if row[1] in sampled_devices]
    all_devices = {row[1] for row in all_events} - {None, ""}
    assert sampled_devices <= all_devices
    assert (
        abs(len(sampled_devices) - len(all_devices) / 10)
        <= 1.5 * math.sqrt(len(all_devices)) + 1
    )


def test_sampling_depends_only_on_device_id_and_seed(spark, small_shop):
    def get_sampled_devices(df, seed):
        return set(rows(sample_devices(df, 0.1, seed).select("device_id")))

    events_df = read_events(spark, small_shop)
    searches_df = events_df.where("collection = 'search'").repartition(3)
    assert get_sampled_devices(searches_df, 1) == get_sampled_devices(
        events_df, 1
    ) & set(rows(searches_df.select("device_id")))
    assert get_sampled_devices(events_df, 1) != get_sampled_devices(events_df, 2)
