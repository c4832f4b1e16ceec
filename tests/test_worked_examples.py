"""Test each report on small edge-case datasets against manually calculated expected results.

All IDs, addresses and URLs are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from shoptrail import workspace
from shoptrail.functions.times import DAY, WEEK
from shoptrail.queries import QUERIES
from shoptrail.schemas import EVENT_FIELDS
from tests.support.results import assert_same_rows, normalize_and_sort_rows, rows
from tests.support.shop import (
    MONDAY_EPOCH_SECONDS,
    make_event,
    item,
    message,
    make_order,
    write_shop,
)

SEP_23, SEP_24, SEP_29, SEP_30 = (date(2024, 9, day) for day in (23, 24, 29, 30))

EXAMPLES = {}


def example(name, expected, events=(), messages=()):
    EXAMPLES[name] = ({"shop_events": events, "topic_messages": messages}, expected)


def make_product_order(*products, **fields):
    return make_order(*map(item, products), **fields)


def make_priced_order(price, amount=1, currency="$", product="p", **fields):
    return make_order(item(product, amount, price, currency), **fields)


def make_view_event(product, at=0, device="d1"):
    return make_event("view_product", at, device, product_id=product)


def make_add_to_cart_event(product, at=0, device="d1", **fields):
    return make_event("add_to_cart", at, device, product_id=product, **fields)


def options(*pairs):
    return [{"option_label": label, "value_label": value} for label, value in pairs]


def make_message_at_offset(offset, payload, partition=0, at=0):
    return message(payload, partition, at, msg_offset=offset)


# Sales

example(
    "products_bought_together",
    [("10", "9", 2, 4, 2, 0.5, 1.25)],
    [
        make_product_order("10", "9", "10"),
        make_product_order("9", "10", time_stamp=0),
        make_product_order("10", "c"),
        make_product_order("10"),
        make_product_order("c"),
        make_product_order(""),
    ],
)
example(
    "frequent_product_sets",
    [("a", 1, 4, 0.8), ("b", 1, 3, 0.6), ("a,b", 2, 3, 0.6)],
    [
        make_product_order("a", "b"),
        make_product_order("b", "a"),
        make_product_order("a", "b", "b"),
        make_product_order("a", "c"),
        make_product_order("c", "c"),
        make_product_order(None),
    ],
)
example(
    "order_value_distribution",
    [("$", 4, -10, 0, 20, 20, 20, 5.0), ("€", 1, 3, 3, 3, 3, 3, 3.0)],
    [
        make_order(item("p", 1, "4"), item("q", 2, "3"), item("p", 1, "3", "€")),
        *[
            make_priced_order("20", time_stamp=10**12),
            make_priced_order("10", -1),
            make_priced_order("0"),
            make_priced_order("99", time_stamp=0),
            make_priced_order("n/a"),
        ],
    ],
)
example(
    "customer_value",
    [
        ("a@x.example", "$", 2, 20, SEP_24, 48, 2),
        ("b@x.example", "$", 1, 20, SEP_23, 49, 2),
        ("c@x.example", "$", 1, 5, SEP_23, 49, 1),
    ],
    [
        *[
            make_priced_order("10", email_address=" A@x.example "),
            make_priced_order("10", email_address="a@x.example", at=DAY),
        ],
        *[
            make_priced_order("20", email_address="b@x.example", at=DAY - 1),
            make_priced_order("5", email_address="c@x.example"),
        ],
        make_priced_order("1", email_address=" "),
    ],
)
example(
    "product_price_history",
    [
        ("p", "$", MONDAY_EPOCH_SECONDS, MONDAY_EPOCH_SECONDS + 2, 7, 2),
        (
            "p",
            "$",
            MONDAY_EPOCH_SECONDS + 2,
            MONDAY_EPOCH_SECONDS + 3,
            Decimal("1234.5"),
            1,
        ),
        ("p", "$", MONDAY_EPOCH_SECONDS + 3, None, 7, 1),
    ],
    [
        make_priced_order("5,00"),
        make_priced_order("7.00"),
        make_priced_order("7", at=1),
        make_priced_order("1.234,5", at=2),
        make_priced_order("7,0", at=3),
        make_priced_order("n/a", at=4),
    ],
)
example(
    "price_outliers",
    [
        ("o", 2, "p", "$", Decimal("100.01"), 10),
        ("o", 3, "p", "$", Decimal("0.99"), 10),
    ],
    [
        make_order(
            None,
            *[item("p", price=price) for price in ("100", "100.01", "0.99", "1", "0")],
            _id="o",
        ),
        make_order(
            *[item("p", price=price) for price in ("10", "10", "20", "5000")],
            collection="view_cart",
        ),
        make_order(*[item("rare", price=price) for price in ("1", "1", "1", "500")]),
    ],
)
example(
    "weekly_top_products",
    [
        *[("$", SEP_23, rank, f"p{rank}", 1, 30 - rank, None) for rank in range(1, 11)],
        *[("$", SEP_30, 1, "new", 2, 10, None), ("$", SEP_30, 2, "p11", 1, 10, 11)],
    ],
    [
        *[
            make_priced_order(str(30 - rank), product=f"p{rank}", at=WEEK - 1)
            for rank in range(1, 12)
        ],
        *[
            make_priced_order("10", product="p11", at=WEEK),
            make_priced_order("5", 2, product="new", at=WEEK),
            make_priced_order("99", product="", at=WEEK),
        ],
    ],
)
example(
    "product_revenue_classes",
    [
        ("$", "a", 40, 0.4, "A"),
        ("$", "b", 40, 0.8, "A"),
        ("$", "c", 15, 0.95, "B"),
        ("$", "d", 5, 1.0, "C"),
    ],
    [
        make_priced_order(price, product=product)
        for product, price in zip("badc", ("40", "40", "5", "15"))
    ]
    + [make_priced_order("9", -1)],
)
example(
    "revenue_by_option",
    [
        ("$", "metal", "gold", 2, 3, 30),
        ("$", "metal", "Gold", 1, 1, 10),
        ("$", "size", "", 1, 2, 20),
    ],
    [
        make_order(
            item(
                "p",
                2,
                option=options(
                    ("metal", "gold"), ("metal", "gold"), ("size", ""), ("size", None)
                ),
            )
        ),
        make_order(
            item("p", option=options(("metal", "gold"), ("metal", "Gold"))),
            item("plain"),
        ),
    ],
)
example(
    "daily_revenue_trend",
    [
        ("$", SEP_23, 1, 1, 100, 100, 100),
        ("$", SEP_29, 1, 1, 10, 110, 110),
        ("$", SEP_30, 1, 1, 1, 11, 111),
    ],
    [
        make_priced_order("1,00"),
        make_order(item("p", 2), item("q", -1), at=WEEK - 1),
        make_priced_order("1", at=WEEK),
        make_priced_order("5", None, at=WEEK),
    ],
)
example(
    "store_revenue_subtotals",
    [
        *[("currency", "$", "*", "*", 2, 1, 3), ("store", "$", "", "*", 2, 1, 3)],
        *[
            ("month", "$", "*", "2024-09", 1, 1, 1),
            ("month", "$", "*", "2024-10", 1, 0, 2),
        ],
        *[
            ("store_month", "$", "", "2024-09", 1, 1, 1),
            ("store_month", "$", "", "2024-10", 1, 0, 2),
        ],
    ],
    [
        make_priced_order("1", at=8 * DAY - 1),
        make_priced_order("2", at=8 * DAY, store_id="", device_id=""),
        make_priced_order("4", time_stamp=10**10),
    ],
)

# Sessions

example(
    "checkout_funnel",
    [
        *[("", 1, "view_product", 1, 0.5), ("", 2, "add_to_cart", 1, 1.0)],
        *[("", 3, "checkout", 0, 0.0), ("", 4, "checkout_success", 0, None)],
    ],
    [
        make_event("checkout"),
        make_view_event("p", 1),
        make_add_to_cart_event("q", 1801, store_id="other"),
        make_event("checkout", 3602),
    ],
)
example(
    "event_transitions",
    [
        ("(start)", "a", 2, 1.0, None),
        ("a", "", 1, 0.5, 1800.0),
        ("a", "(exit)", 1, 0.5, None),
        ("", "(exit)", 1, 1.0, None),
    ],
    [
        make_event("a"),
        make_event(None, 1800),
        make_event("a", 3601),
        make_event("b", device_id=""),
    ],
)
example(
    "paths_to_checkout",
    [("b>c>d>e>f>g", 1, 1, 10.0), ("", 1, 1, 0.0)],
    [
        *[
            make_event(event_type, at)
            for at, event_type in enumerate(["a", "b", "b", None, "b", *"cdefg"])
        ],
        *[
            make_order(at=10),
            make_event("h", 11),
            make_order(at=12),
            make_event("a", 0, "d2"),
            make_order(at=1801, device_id="d2"),
        ],
    ],
)
example(
    "frequent_event_sequences",
    [
        ("a>a", 2, 1, 0.05),
        ("a>b", 2, 1, 0.05),
        ("b>a", 2, 1, 0.05),
        ("a>b>a", 3, 1, 0.05),
    ],
    [make_event(event_type) for event_type in ("a", None, "b", "a")]
    + [make_event("c", 1801 * session_index, "d2") for session_index in range(19)],
)
example(
    "device_sessions",
    [
        (
            "d1",
            1,
            MONDAY_EPOCH_SECONDS,
            MONDAY_EPOCH_SECONDS + 1800,
            4,
            1,
            None,
            None,
            True,
        ),
        (
            "d1",
            2,
            MONDAY_EPOCH_SECONDS + 3601,
            MONDAY_EPOCH_SECONDS + 3601,
            1,
            1,
            "https://shop.example/",
            "view_product",
            False,
        ),
    ],
    [
        *[
            make_event(_id="é", product_id="p"),
            make_event(_id="z", current_url=None, product_id=""),
            make_view_event("p", 3601),
        ],
        *[
            make_order(at=1800, _id="10"),
            make_event(None, 1800, _id="9", product_id="p"),
            make_event(time_stamp=10**10),
        ],
    ],
)
example(
    "landing_page_performance",
    [("/é ", 2, 1, 1, 900.0), ("", 1, 1, 0, 0.0)],
    [
        make_event(current_url="/É ?a#b"),
        make_order(at=1800),
        make_event(at=3601, current_url="/é #?"),
        make_event(device_id="d2", current_url=None),
    ],
)

# Marketing

example(
    "abandoned_carts",
    [("d1", "late", MONDAY_EPOCH_SECONDS + 1, 2, "New@x.example")],
    [
        *[
            make_add_to_cart_event("in time", 1),
            make_add_to_cart_event("late", 0, email_address="old@x.example"),
            make_add_to_cart_event("late", 1),
            make_add_to_cart_event("open", 3),
        ],
        *[
            make_product_order("in time", at=DAY + 1, email_address="New@x.example"),
            make_product_order("late", at=DAY + 2, email_address=""),
        ],
    ],
)
example(
    "product_conversion",
    [("p", 3, 0, 2, 2, 1, 0.5), ("q", 0, 1, 0, 0, 0, None)],
    [
        make_product_order("p", "p", at=5),
        make_view_event("p", 5),
        make_view_event("p", 9),
        make_product_order("p", device_id="d2"),
        make_view_event("p", 1, "d2"),
        make_add_to_cart_event("q"),
    ],
)
example(
    "recommendation_performance",
    [("", 0, 3, None, 1, 2), ("shows", 1, 0, 0.0, 0, 0)],
    [
        *[
            make_event("recommendation_clicked", at, product_id=product)
            for at, product in ((0, "p"), (1, "p"), (1, ""))
        ],
        *[
            make_add_to_cart_event("p", DAY + 1, store_id="other"),
            make_product_order("p", "", at=1),
        ],
        make_event("recommendation_shown", store_id="shows"),
    ],
)
example(
    "referrer_traffic",
    [
        ("direct", "", 2, 1),
        ("invalid", "", 3, 1),
        ("internal", "shop.example", 1, 1),
        ("external", "www.shop.example", 1, 0),
    ],
    [
        *[
            make_event(referrer_url=url)
            for url in (None, "", "shop.example", "http:///x", "h2://a")
        ],
        make_event(referrer_url="HTTP://Shop.Example:80"),
        make_event(
            referrer_url="app://www.shop.example?x", device_id="", time_stamp=None
        ),
    ],
)
example(
    "local_hour_activity",
    [("", 4, 23, 2, 1), ("", -1, -1, 4, 0)],
    [
        *[
            make_event(local_time="2024-02-29 23:59:59"),
            make_order(local_time="2024-09-26 23:00:00", store_id=""),
        ],
        *[
            make_event(local_time=invalid_time)
            for invalid_time in (
                "2023-02-29 10:00:00",
                "2024-09-23 24:00:00",
                "2024-9-23 10:00:00",
            )
        ],
        make_event(local_time=None),
    ],
)
example(
    "search_terms",
    [("rosé gold", 2, 1), ("a+b%20", 1, 1)],
    [
        make_event("search", current_url=f"/s{query}")
        for query in (
            *[
                "?q=Ros%C3%89++gold+&q=other",
                "?xq=1&q=rosé%20gold#q=2",
                "?q=a%2Bb%2520",
            ],
            *["?q=+", "?q=%E9", "?q=100%", "#?q=hidden", "?Q=upper"],
        )
    ],
)
example(
    "campaign_attribution",
    [
        ("o1", 2, "ads", "mail", None, 0),
        ("o2", 0, None, None, None, None),
        ("o3", 1, "mail", "mail", None, 1),
    ],
    [
        *[
            make_event(utm_source="too early"),
            make_event(at=1, utm_source="Ads", utm_medium="cpc"),
        ],
        *[
            make_event(at=5, utm_source="FALSE"),
            make_order(_id="o1", at=WEEK + 1, utm_source="Mail"),
        ],
        *[make_order(_id="o2", device_id="d2"), make_order(_id="o3", at=WEEK + 2)],
    ],
)

# Audience, catalogue and site

example(
    "weekly_retention",
    [(SEP_23, 0, 2, 2, 1.0), (SEP_23, 2, 1, 2, 0.5), (SEP_30, 0, 1, 1, 1.0)],
    [
        make_event(at=WEEK - 1),
        make_event(at=2 * WEEK),
        make_event(at=2 * WEEK),
        make_event(device_id="D1"),
        make_event(at=WEEK, device_id="d2"),
    ],
)
example(
    "active_devices",
    [(SEP_23, 1, 1, 1, 1), (SEP_29, 1, 1, 2, 2), (SEP_30, 0, 1, 1, 2)]
    + [(date(2024, 10, 20), 0, 1, 1, 2), (date(2024, 10, 21), 0, 1, 1, 1)],
    [
        make_event(device_id="once"),
        *[make_event(at=day * DAY) for day in (6, 7, 7, 27, 28)],
    ],
)
example(
    "burst_devices",
    [("d1", 20, MONDAY_EPOCH_SECONDS + 3590, 22, 2, 1)],
    [
        *[make_event(at=at, ip="a") for at in [3590] + [3649] * 19 + [3650]],
        *[make_event(at=at, device_id="slower") for at in [0] + [60] * 19],
        make_order(at=9000, ip=""),
    ],
)
example(
    "next_viewed_products",
    [
        ("p", 1, "z", 2, 2),
        ("p", 2, "y", 1, 2),
        ("p", 3, "10", 1, 1),
        ("p", 4, "8", 1, 1),
        ("p", 5, "9", 1, 1),
        ("y", 1, "p", 1, 1),
    ],
    [
        *[
            make_view_event(product, at, "d0")
            for at, product in enumerate(["p", "p", "", "y", "p", "y"])
        ],
        *[
            make_view_event(product, 0, f"d{device}")
            for device, next_product in enumerate(["z", "z", "10", "8", "9", "a"], 1)
            for product in ("p", next_product)
        ],
        make_view_event("next visit", 1801),
    ],
)
example(
    "approx_similar_products",
    [("a", "b", 4, 0.4)],
    [
        make_view_event(product, device=f"d{device}")
        for product, devices in {
            "a": range(7),
            "b": range(3, 10),
            "c": range(7, 14),
            "few": range(4),
        }.items()
        for device in devices
    ],
)
example(
    "preferred_options",
    [("p", "metal", "Gold", 1, 2, 2), ("p", "size", "", 2, 2, 1)],
    [
        make_event(
            "select_option",
            product_id="p",
            option=options(("metal", "gold"), ("metal", "gold"), ("size", "")),
        ),
        make_event(
            "select_option",
            product_id="p",
            option=options(("metal", "Gold"), ("metal", None)),
        ),
        make_event(
            "select_option",
            device_id="d2",
            product_id="p",
            option=options(("size", "")),
            time_stamp=None,
        ),
    ],
)
example(
    "page_distance_to_order",
    [
        ("/done", 0, None),
        ("/a", 1, "/done"),
        ("/b", 1, "/done"),
        ("/home", 2, "/a"),
        ("/end", None, None),
    ],
    [
        make_order(referrer_url="/B?x", current_url="/Done#y"),
        *[
            make_event(referrer_url=source, current_url=target)
            for source, target in [
                ("/a", "/done"),
                ("/home", "/b"),
                ("/home", "/a"),
                ("/done", "/end"),
                ("?q", "/a"),
            ]
        ],
    ],
)
example(
    "field_completeness",
    [
        ("", field_name, 2, *counts)
        for field_name, counts in (
            dict.fromkeys(EVENT_FIELDS, (2, 0, 0))
            | {
                "_id": (0, 0, 2),
                "time_stamp": (0, 0, 1),
                "current_url": (0, 0, 1),
                "device_id": (0, 1, 2),
            }
            | {
                "collection": (1, 1, 1),
                "option": (1, 1, None),
                "cart_products": (1, 0, None),
            }
        ).items()
    ],
    [
        make_event(None, device_id=" ", option=[]),
        make_event("", device_id="", cart_products=[None]),
    ],
)

# Cart lines and topic messages

example(
    "checkout_cart_lines",
    [
        (0, 1, 2, "o", None, 2, Decimal("1.23456"), "CHF", Decimal("2.46912")),
        (0, 1, 3, "o", 8, None, 0.5, None, None),
    ],
    messages=[
        make_message_at_offset(
            1,
            make_order(
                None,
                item(price="n/a"),
                item("7", 2, "1.234,56", "CHF"),
                item(8, None, ".5", None),
                _id="o",
            ),
        ),
        make_message_at_offset(2, make_order(item(), time_stamp=0)),
    ],
)
example(
    "revenue_line_accounting",
    [
        *[
            ("bad_time", "$", 1, 10),
            ("bad_price", "", 1, 0),
            ("bad_price", "kr", 1, 0),
            ("no_amount", "kr", 1, 0),
        ],
        *[
            ("unlisted_currency", "$ ", 1, 10),
            ("no_product", "$", 1, 10),
            ("counted", "$", 1, -10),
        ],
    ],
    messages=[
        message(make_order(item(), time_stamp="5")),
        message(
            make_order(
                None,
                item(1, None, ".", "kr"),
                item(1, None, "1", "kr"),
                item("1", currency="$ "),
            )
        ),
        message(make_order(item("1"), item(0, -1))),
    ],
)
example(
    "price_cleaning_audit",
    [("", 5, 2, 1, 2, 3015, 1234602)],
    messages=[
        message(
            make_order(
                *[
                    item(1, 1, price, None)
                    for price in ("30,00", "-5", "1.234.567", "n/a", "10.00", None)
                ]
            )
        ),
    ],
)
example(
    "corrected_revenue",
    [(7, "CHF", 2, 3), (0, "$", 2, -2)],
    messages=[
        make_message_at_offset(9, make_order(item(7, 5), _id="o"), partition=0),
        make_message_at_offset(
            1, make_order(item("007", 2, "1,50", "CHF"), _id="o"), partition=1
        ),
        make_message_at_offset(2, make_order(item(7, 9), _id="o", time_stamp=0), at=5),
        *[
            make_message_at_offset(
                offset, make_order(item("1234567890", 1, "-1"), _id=None)
            )
            for offset in (3, 4)
        ],
    ],
)
example(
    "decode_topic_events",
    [
        (
            0,
            1,
            "é ",
            86399,
            datetime(1970, 1, 1, 23, 59, 59),
            date(1970, 1, 1),
            None,
            None,
            "7",
            2,
        ),
        (0, 2, None, 253402300800, None, None, None, None, None, None),
    ],
    messages=[
        make_message_at_offset(
            1,
            {
                "_id": "é ",
                "time_stamp": 86399,
                "collection": 7,
                "cart_products": [None, {}],
            },
        ),
        *[
            make_message_at_offset(2, {"time_stamp": 253402300800}),
            make_message_at_offset(3, {"time_stamp": 0}),
            make_message_at_offset(4, b'{"time_stamp": 5'),
        ],
    ],
)
example(
    "topic_dead_letters",
    [
        *[
            (0, 0, "no_payload", None, 0),
            (0, 1, "no_payload", None, 0),
            (0, 2, "undecodable", None, 2),
        ],
        *[
            (0, 3, "no_time", "a", 28),
            (0, 4, "bad_time", None, 16),
            (0, 5, "no_cart", None, 48),
        ],
    ],
    messages=[
        make_message_at_offset(offset, payload)
        for offset, payload in enumerate(
            [None, b"", b"[]", b'{"_id":"a","time_stamp":"1"}', b'{"time_stamp":0}']
            + [
                b'{"time_stamp":1,"collection":"checkout_success"}',
                b'{"time_stamp":1727049600000}',
            ]
        )
    ],
)
example(
    "compact_topic",
    [("a", 1, 2, None, None, 4, 3)],
    messages=[
        *[
            make_message_at_offset(1, b'{"_id":"a"}', 1, at=5),
            make_message_at_offset(2, b'{"_id":"a"}', 1, at=5),
            make_message_at_offset(8, b'{"_id": "a"}', 0, at=5),
        ],
        *[
            make_message_at_offset(9, b'{"_id":"a","time_stamp":1}', 2, at=4),
            make_message_at_offset(10, b"{}"),
        ],
    ],
)
example(
    "store_topic_reconciliation",
    [
        ("lost", "unpublished", 0, 0),
        ("stray", "not_stored", 1, 0),
        ("emptied", "changed", 2, 1),
        ("twice", "repeated", 2, 0),
    ],
    [
        make_event(_id="lost"),
        make_event(_id="emptied"),
        make_event(_id="twice"),
        make_order(item("7"), None, _id="fine"),
    ],
    [
        *map(
            message,
            [
                make_event(_id="stray"),
                make_event(_id="emptied"),
                make_event(_id="emptied", cart_products=[]),
            ],
        ),
        *map(
            message,
            [
                make_event(_id="twice"),
                make_event(_id="twice"),
                make_order(item(8), {}, _id="fine"),
                make_event(_id=None),
            ],
        ),
    ],
)
example(
    "topic_partition_health",
    [(0, SEP_23, 3, 50, 5, 20, 10, 1, 3601), (0, SEP_24, 1, 2, 9, 9, 2, 0, None)],
    messages=[
        *[
            make_message_at_offset(5, b'{"time_stamp":1727049600}', at=3600.9),
            make_message_at_offset(6, b'{"time_stamp":1727049600}', at=3601),
        ],
        *[make_message_at_offset(9, b"{}", at=DAY), make_message_at_offset(20, None)],
    ],
)


@pytest.fixture(scope="module")
def outcomes(request, session, tmp_path_factory):
    """Run the selected examples concurrently, since a single query leaves most cores idle."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    datasets = {
        name: write_shop(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in names
    }
    with workspace.scope(session), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name: rows(QUERIES[name](session, datasets[name])), name
            )
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(outcomes, name):
    assert_same_rows(
        outcomes[name].result(), normalize_and_sort_rows(EXAMPLES[name][1])
    )
