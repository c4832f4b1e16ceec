"""Tests that models beat their baselines on held-out data without leaking future data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import filterfalse, islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shoptrail.definitions import get_sql_definition
from shoptrail.functions.times import date_to_epoch
from shoptrail.plans.audience.robots import compute_anomaly_scores
from shoptrail.plans.catalogue.structure import (
    build_product_embeddings,
    product_communities,
    product_embeddings,
)
from shoptrail.plans.models import recommendations
from shoptrail.plans.models.forecast import (
    FIRST_FORECAST_DATE,
    forecast_orders,
    store_order_forecast,
)
from shoptrail.plans.models.next_event import next_event_prediction, predict_next_events
from shoptrail.plans.models.propensity import (
    TRAINING_CUTOFF_DATE,
    purchase_propensity,
    score_sessions,
)
from shoptrail.plans.models.recommendations import (
    product_recommendations,
    recommend_products,
)
from shoptrail.plans.models.segments import (
    COUNTED_EVENTS,
    device_segments,
    segment_devices,
)
from shoptrail.sources.datasets import read_events
from tests.support.results import assert_same_rows, records, rows, sql_rows
from tests.support.shop import make_event, create_dataset_df, make_order
from tests.support.shuffles import measure_shuffle_rows

AFTER_TRAINING_CUTOFF = date_to_epoch(TRAINING_CUTOFF_DATE) + 3 * 86400 + 15 * 3600


def get_product_categories(shop):
    """Return each product's ground-truth category, parsed from the shop's URLs and unseen by the models."""
    query = """SELECT product_id, mode(split_part(current_url, '/', 4)) FROM shop_events
               WHERE collection = 'view_product' AND product_id <> '' GROUP BY 1"""
    return dict(sql_rows(shop, query))


def make_view_events(device, *products):
    return [
        make_event("view_product", time_offset, device, product_id=product)
        for time_offset, product in enumerate(products)
    ]


def test_propensity_ranks_buyers_higher_and_is_calibrated(spark, large_shop):
    scored = rows(purchase_propensity(spark, large_shop))
    sessions_query = f"SELECT device_id, start_time, purchased FROM ({get_sql_definition('device_sessions')})"
    assert [row[:3] for row in scored] == sql_rows(
        large_shop,
        f"{sessions_query} WHERE start_time >= {date_to_epoch(TRAINING_CUTOFF_DATE)}",
    )
    purchased = pd.Series([row[2] for row in scored])
    scores = pd.Series([row[3] for row in scored])
    roc_auc = (scores.rank()[purchased].mean() - (purchased.sum() + 1) / 2) / (
        ~purchased
    ).sum()
    assert roc_auc >= 0.65
    assert scores.between(0, 1).all() and abs(scores.mean() - purchased.mean()) <= 0.05


def test_propensity_does_not_leak_future_data(spark, small_shop):
    def collect_scores(events_df):
        return rows(
            score_sessions(events_df, TRAINING_CUTOFF_DATE)
            .where(col("start_time") < AFTER_TRAINING_CUTOFF)
            .drop("purchased")
        )

    events_df = read_events(spark, small_shop)
    assert_same_rows(
        collect_scores(events_df.where(col("time_stamp") < AFTER_TRAINING_CUTOFF)),
        collect_scores(events_df),
    )


def test_propensity_uses_rare_values_of_high_cardinality_features(spark):
    train_events = [
        make_event(device_id=f"d{n}", utm_source=f"common{n % 1100}")
        for n in range(3300)
    ]
    train_events += [
        event
        for n in "ab"
        for event in (
            make_event(device_id=n, utm_source="rare"),
            make_order(device_id=n, at=5),
        )
    ]
    test_events = [
        make_event(
            device_id=source, utm_source=source, time_stamp=AFTER_TRAINING_CUTOFF
        )
        for source in ("rare", "unseen")
    ]
    scored_df = score_sessions(
        create_dataset_df(spark, "shop_events", train_events + test_events),
        TRAINING_CUTOFF_DATE,
    )
    scores = dict(rows(scored_df.select("device_id", "score")))
    assert scores["rare"] > 10 * scores["unseen"]


def test_next_event_beats_majority_class_baseline(spark, small_shop):
    predictions = rows(next_event_prediction(spark, small_shop))
    labels_query = f"""SELECT _id, lead(coalesce(collection, ''), 1, '(exit)')
                             OVER (PARTITION BY device_id, session_no ORDER BY step)
                 FROM ({get_sql_definition("session_events")}) QUALIFY time_stamp >= {date_to_epoch(TRAINING_CUTOFF_DATE)}"""
    assert [row[:2] for row in predictions] == sql_rows(small_shop, labels_query)
    num_correct = sum(actual == predicted for _, actual, predicted, _ in predictions)
    assert num_correct > max(Counter(row[1] for row in predictions).values())
    assert sum(row[3] for row in predictions) == pytest.approx(num_correct, rel=0.1)


def test_next_event_does_not_leak_future_data(spark, small_shop):
    events_df = read_events(spark, small_shop)
    truncated_predictions_df = predict_next_events(
        events_df.where(col("time_stamp") < AFTER_TRAINING_CUTOFF), TRAINING_CUTOFF_DATE
    )
    full_predictions_df = predict_next_events(events_df, TRAINING_CUTOFF_DATE)
    assert set(rows(truncated_predictions_df.drop("actual_next"))) < set(
        rows(full_predictions_df.drop("actual_next"))
    )


def test_models_predict_without_training_data(spark):
    events_df = create_dataset_df(spark, "shop_events", [make_order(_id="only")])
    assert rows(predict_next_events(events_df, date(2020, 1, 1))) == [
        ("only", "(exit)", "(exit)", 0.5)
    ]
    assert rows(
        score_sessions(events_df, date(2020, 1, 1)).select("purchased", "score")
    ) == [(True, 0.0)]


def test_recommendations_beat_popularity_baseline(spark, small_shop):
    query = f"""SELECT device_id, time_stamp, _id, product_id FROM ({get_sql_definition("tracked_events")})
                WHERE collection = 'view_product' AND product_id <> ''"""
    seen = defaultdict(dict)
    for device, _, _, product in sql_rows(small_shop, query):
        seen[device][product] = True
    held_out = {
        device: products.popitem()[0]
        for device, products in seen.items()
        if len(products) >= 3
    }
    viewer_counts = Counter(
        product for products in seen.values() for product in products
    )
    popularity_ranking = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )

    recs_by_device = defaultdict(list)
    for device, rank, product, score, target in rows(
        product_recommendations(spark, small_shop)
    ):
        assert (
            target == held_out[device]
            and product in viewer_counts
            and product not in seen[device]
        )
        assert rank == len(recs_by_device[device]) + 1 and all(
            score <= previous_score for _, previous_score in recs_by_device[device]
        )
        recs_by_device[device].append((product, score))
    assert {
        device: len(dict(recs)) for device, recs in recs_by_device.items()
    } == dict.fromkeys(held_out, 10)
    hits = sum(
        target in dict(recs_by_device[device]) for device, target in held_out.items()
    )
    unseen = {
        device: filterfalse(seen[device].get, popularity_ranking) for device in held_out
    }
    baseline_hits = sum(
        target in islice(unseen[device], 10) for device, target in held_out.items()
    )
    assert hits > 1.5 * baseline_hits


def test_recommendations_come_only_from_training_views(spark):
    events = (
        make_view_events("a", "1", "2", "only-held-out")
        + make_view_events("b", "3", "1", "3", "2")
        + make_view_events("c", "4")
    )
    actual = rows(
        recommend_products(create_dataset_df(spark, "shop_events", events)).select(
            "device_id", "place", "product_id"
        )
    )
    assert actual == [("a", 1, "3"), ("a", 2, "4"), ("b", 1, "2"), ("b", 2, "4")]


def test_many_equally_weighted_neighbours_outrank_popular_products(spark):
    events = [
        view
        for n in range(500)
        for view in make_view_events(f"d{n}", "hub", f"neighbour{n}")
    ]
    events += [
        view
        for n in range(60)
        for view in make_view_events(f"fan{n}", f"popular{n % 12}")
    ] + make_view_events("me", "x", "hub", "y")
    actual = rows(
        recommend_products(create_dataset_df(spark, "shop_events", events)).select(
            "product_id"
        )
    )
    assert len(actual) == 10 and all(
        product.startswith("neighbour") for (product,) in actual
    )


def test_weak_co_view_scores_sum_to_top_recommendation(spark):
    pairs = [(hub, f"{hub}{n}") for hub in "ab" for n in range(60)] * 3 + [
        ("a", "shared"),
        ("b", "shared"),
    ] * 2
    events = [
        view
        for n, pair in enumerate(pairs)
        for view in make_view_events(f"d{n}", *pair)
    ] + make_view_events("me", "a", "b", "y")
    actual = rows(
        recommend_products(create_dataset_df(spark, "shop_events", events)).select(
            "place", "product_id", "score"
        )
    )
    co_views = 60 * 3 + 2 + 1
    popularity_bonus = 1e-4 / 3
    assert actual[0] == (
        1,
        "shared",
        pytest.approx((1.0 + 0.7) * 2 / co_views + popularity_bonus),
    )


@pytest.mark.usefixtures("many_tasks")
def test_first_pass_neighbour_limit_does_not_change_recommendations(spark):
    rng = random.Random(1)
    products = [f"p{n}" for n in range(40)]
    histories = [
        rng.choices(products, [1 / (n + 1) for n in range(40)], k=rng.randint(2, 7))
        for _ in range(200)
    ]
    histories.append(products[:35])
    events_df = create_dataset_df(
        spark,
        "shop_events",
        [
            view
            for n, history in enumerate(histories)
            for view in make_view_events(f"d{n}", *history)
        ],
    )
    assert rows(recommend_products(events_df, 3, nearest=6)) == rows(
        recommend_products(events_df, 3, nearest=len(products))
    )


def create_random_views_df(spark, devices, products):
    rng = random.Random(2)
    product_ids = [f"p{n}" for n in range(products)]
    return create_dataset_df(
        spark,
        "shop_events",
        [
            view
            for n in range(devices)
            for view in make_view_events(f"d{n}", *rng.sample(product_ids, 8))
        ],
    )


@pytest.mark.usefixtures("many_tasks")
def test_device_sharding_does_not_change_recommendations(spark, monkeypatch):
    events_df = create_random_views_df(spark, devices=60, products=40)
    expected = rows(recommend_products(events_df, 3))
    monkeypatch.setattr(recommendations, "_VIEWS_PER_SHARD", 3)
    monkeypatch.setattr(recommendations, "_CHART_PLACES_PER_PAGE", 4)
    assert (
        len(expected) == 180
        and rows(recommend_products(events_df, 3, nearest=12)) == expected
    )


def test_low_scoring_candidates_are_pruned_before_shuffle(spark):
    # Each device has about 200 candidates.
    events_df = create_random_views_df(spark, devices=600, products=600)
    assert (
        measure_shuffle_rows(
            spark, lambda: rows(recommend_products(events_df, nearest=200))
        )
        < 600 * 350
    )


def test_segments_are_compact_and_stable(spark, small_shop):
    segmented = rows(device_segments(spark, small_shop))
    count_exprs = ", ".join(
        f"count(*) FILTER (collection = '{event_type}')"
        for event_type in COUNTED_EVENTS.values()
    )
    expected = sql_rows(
        small_shop,
        f"SELECT device_id, {count_exprs} FROM shop_events WHERE device_id <> '' GROUP BY 1",
    )
    assert [row[:-1] for row in segmented] == expected
    points = np.log1p([row[1:-1] for row in segmented])
    segments = np.array([row[-1] for row in segmented])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_points", [1, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, distinct_points):
    events = [
        make_event("search", device_id=f"d{count}")
        for count in range(distinct_points)
        for _ in range(count + 1)
    ]
    events += [make_event("search", device_id=f"twin{n}") for n in range(100)]
    segments = {
        row[-1]
        for row in rows(
            segment_devices(create_dataset_df(spark, "shop_events", events))
        )
    }
    assert segments == set(range(min(distinct_points, 5)))


def test_forecast_beats_four_week_mean_baseline(spark, large_shop):
    query = """SELECT store_id, DATE '1970-01-01' + (time_stamp // 86400)::INTEGER FROM shop_events
               WHERE collection = 'checkout_success' AND store_id <> '' AND time_stamp BETWEEN 1 AND 9999999999"""
    order_counts = Counter(sql_rows(large_shop, query))
    days = [FIRST_FORECAST_DATE + timedelta(days=offset) for offset in range(-28, 7)]
    stores = sorted({store for store, day in order_counts if day < FIRST_FORECAST_DATE})
    means = {
        store: sum(order_counts[store, day] for day in days[:28]) / 28
        for store in stores
    }
    expected = [
        (store, day, order_counts[store, day], means[store])
        for store in stores
        for day in days[28:]
    ]
    forecast = rows(store_order_forecast(spark, large_shop))
    assert_same_rows([row[:4] for row in forecast], expected)
    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    assert (
        predicted.min() >= 0
        and abs(predicted - actual).sum() < abs(baseline - actual).sum()
    )


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    weekly_pattern = [1, 1, 1, 1, 2, 5, 3]
    events = [
        make_order(at=day * 86400, store_id="1")
        for day in range(21)
        for _ in range(weekly_pattern[day % 7])
    ]
    events += [
        make_order(at=21 * 86400, store_id=store) for store in ["1", "opens-later"] * 50
    ]
    forecast = rows(
        forecast_orders(
            create_dataset_df(spark, "shop_events", events), date(2024, 10, 14)
        )
    )
    assert [row[-1] for row in forecast] == pytest.approx(weekly_pattern)


def test_communities_align_with_categories(spark, small_shop):
    categories = get_product_categories(small_shop)
    members = defaultdict(list)
    actual = rows(product_communities(spark, small_shop))
    for product, community, _ in actual:
        members[community].append(product)
    assert [product for product, *_ in actual] == list(categories)
    assert all(
        size == len(members[community]) and community in members[community]
        for _, community, size in actual
    )
    majority_category_count = sum(
        max(Counter(map(categories.get, products)).values())
        for products in members.values()
    )
    assert (
        majority_category_count >= 0.85 * len(actual)
        and len(members) <= len(actual) / 6
    )


def test_nearest_embeddings_share_a_category(spark, small_shop):
    categories = get_product_categories(small_shop)
    embeddings = records(product_embeddings(spark, small_shop))
    vectors = np.array([row["embedding"] for row in embeddings])
    labels = np.array([categories[row["product_id"]] for row in embeddings])
    assert len(embeddings) == len(categories) and np.allclose(
        np.linalg.norm(vectors, axis=1), 1
    )
    nearest = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    assert (labels[nearest] == labels[:, None]).mean() >= 0.85


def test_product_without_co_views_gets_distinct_embedding(spark):
    embeddings = records(
        build_product_embeddings(
            create_dataset_df(
                spark,
                "shop_events",
                make_view_events("a", "1", "2") + make_view_events("b", "alone"),
            )
        )
    )
    vectors = {row["product_id"]: np.array(row["embedding"]) for row in embeddings}
    assert (
        vectors["alone"] @ vectors["alone"] == pytest.approx(1)
        and abs(vectors["alone"] @ vectors["1"]) < 0.6
    )


def test_slow_bot_scores_above_99th_percentile_of_shoppers(spark, small_shop):
    bot_events = [
        make_event(
            "view_product",
            300 * n,
            "slow-robot",
            current_url=f"https://shop.example/{n}",
        )
        for n in range(40)
    ]
    events_df = read_events(spark, small_shop).union(
        create_dataset_df(spark, "shop_events", bot_events)
    )
    scores = dict(rows(compute_anomaly_scores(events_df).select("device_id", "score")))
    burst_devices = [
        device
        for device, *_ in sql_rows(small_shop, get_sql_definition("burst_devices"))
    ]
    bot_scores = [scores.pop(device) for device in ["slow-robot", *burst_devices]]
    assert min(bot_scores) > np.quantile(list(scores.values()), 0.99)
