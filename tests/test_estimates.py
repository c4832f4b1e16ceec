"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

from shoptrail.definitions import get_sql_definition
from shoptrail.plans.audience.activity import approx_store_visitors
from shoptrail.plans.marketing.campaigns import (
    approx_campaign_overlap,
    estimate_audience_overlap,
)
from shoptrail.plans.site.pages import approx_heavy_pages, find_frequent_pages
from shoptrail.plans.topic.monitoring import approx_delivery_delay
from tests.support.results import rows, sql_rows


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_overlap_estimates(estimates, audiences):
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_intersection in estimates:
        exact_union = len({*audiences[a], *audiences[b]})
        exact_intersection = len(set(audiences[a]) & set(audiences[b]))
        assert max(
            abs(approx_union - exact_union),
            abs(approx_intersection - exact_intersection),
        ) <= max(0.05 * exact_union, 2)
        assert 0 <= approx_intersection <= approx_union


def assert_heavy_hitter_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {page for page, count in exact_counts.items() if count >= 0.002 * total} <= {
        page for page, *_ in estimates
    }
    for page, estimate, total_events in estimates:
        assert exact_counts[page] >= 0.001 * total
        assert abs(estimate - exact_counts[page]) <= 0.0005 * total
        assert total_events == total


def test_store_visitors_within_error_bounds(spark, shop):
    exact_rows = sql_rows(
        shop,
        f"""SELECT grain, store, period, count(*), count(DISTINCT device_id) FROM (
                SELECT device_id, unnest(['store_day', 'store_week', 'store', 'all']) AS grain,
                    unnest(repeat([coalesce(store_id, '')], 3) || ['*']) AS store,
                    unnest([event_date::VARCHAR, date_trunc('week', event_date)::DATE::VARCHAR, '*', '*']) AS period
                FROM ({get_sql_definition("tracked_events")})
            ) GROUP BY ALL""",
    )
    estimates = rows(approx_store_visitors(spark, shop))
    assert [row[:4] for row in estimates] == [row[:4] for row in exact_rows]
    errors = [
        (abs(estimate[4] - exact[4]), exact[4])
        for estimate, exact in zip(estimates, exact_rows)
    ]
    assert all(error <= max(0.15 * device_count, 2) for error, device_count in errors)
    assert sum(
        error <= max(0.05 * device_count, 1) for error, device_count in errors
    ) >= 0.95 * len(errors)


def test_campaign_overlap_within_error_bounds(spark, shop, monkeypatch):
    monkeypatch.setattr("shoptrail.plans.marketing.campaigns.SOURCES_PER_BLOCK", 2)
    query = """SELECT lower(utm_source) AS tag, device_id FROM shop_events
               WHERE device_id <> '' AND tag NOT IN ('', 'false')"""
    assert_overlap_estimates(
        rows(approx_campaign_overlap(spark, shop)), group_by_key(sql_rows(shop, query))
    )


def test_campaign_overlap_when_audiences_exceed_sketch_capacity(spark):
    events_df = spark.range(400_000).selectExpr(
        "string(id) AS device_id",
        "explode(array(if(id < 300000, 'a', NULL), if(id >= 200000, 'b', NULL), if(id < 50, 'c', NULL))) AS utm_source",
    )
    assert_overlap_estimates(
        rows(estimate_audience_overlap(events_df)),
        {"a": range(300_000), "b": range(200_000, 400_000), "c": range(50)},
    )


def test_delivery_delay_percentiles_within_rank_error(spark, shop):
    query = f"""SELECT make_timestamp(epoch_us(broker_time))::DATE, epoch_us(broker_time) // 1000 - 1000 * time_stamp
                FROM ({get_sql_definition("decoded_messages")}) WHERE time_stamp BETWEEN 1 AND 9999999999"""
    delays_by_day = group_by_key(sql_rows(shop, query))
    estimates = rows(approx_delivery_delay(spark, shop))
    assert [(day, count, max_delay) for day, count, *_, max_delay in estimates] == [
        (day, len(delays), delays[-1]) for day, delays in delays_by_day.items()
    ]
    for day, count, *percentiles, _ in estimates:
        for quantile, delay in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(delays_by_day[day], delay) + 1
            max_rank = bisect_right(delays_by_day[day], delay)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_pages_within_error_bounds(spark, shop):
    query = """SELECT lower(regexp_extract(current_url, '^[^?#]*')) AS page, count(*) FROM shop_events
               WHERE page <> '' GROUP BY 1"""
    assert_heavy_hitter_estimates(
        rows(approx_heavy_pages(spark, shop)), dict(sql_rows(shop, query))
    )


def test_heavy_pages_when_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "CASE WHEN id % 500 < 3 THEN 'heavy' || id % 500 WHEN id % 1500 = 7 THEN 'light' ELSE string(id) END"
    events_df = spark.range(0, 300_000, numPartitions=5).selectExpr(
        f"{page_expr} AS current_url"
    )
    assert_heavy_hitter_estimates(
        rows(find_frequent_pages(events_df)),
        dict(rows(events_df.groupBy("current_url").count())),
    )
