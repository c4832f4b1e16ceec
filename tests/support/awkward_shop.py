"""Generate small shop datasets with a high rate of edge cases.

The data is skewed: one device and one product account for a third of the rows. Event gaps fall on and next to
every threshold, and any value may be null or of the wrong type. All data, including the corruption, is synthetic.
"""

import copy
import json
import random
from datetime import datetime
from decimal import Decimal

from shoptrail.schemas import MESSAGE_FIELDS, TOTAL_COLUMNS
from tests.support.bson_files import Long, ObjectId, encode
from tests.support.shop import (
    MONDAY_EPOCH_SECONDS,
    make_dump_file,
    make_feed_line,
    message,
    write_shop,
)

EVENT_GAPS_SECONDS = (
    [0] * 8
    + [1, 2, 3, 59, 60] * 4
    + [900, 1799, 1800, 1801, 3600, 3601] * 2
    + [86400, 86401, 604800, 604801]
)
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    10**10,
    MONDAY_EPOCH_SECONDS * 1000,
    253402300799,
    253402300800,
    2**63 - 1,
    -(2**63),
]
EVENT_TYPES = (
    ["view_product"] * 6
    + ["add_to_cart", "checkout_success"] * 3
    + ["checkout", "search", "select_option"] * 2
)
EVENT_TYPES += [
    "view_listing",
    "recommendation_shown",
    "recommendation_clicked",
    "Checkout_Success",
    "",
    None,
]
PRODUCT_IDS = ["7"] * 6 + [
    "10",
    "9",
    "0",
    "007",
    "12",
    "13",
    "1234567890",
    "gift-card",
    "é",
    "Z",
    "",
    None,
]
PRICES = ["10.00"] * 8 + [
    "30,00",
    "1.234,56",
    "1,234.56",
    "1 234,5",
    "1'234.50",
    "1.234.567",
    "-5.00",
    "5-",
    ".5",
]
PRICES += [
    "5.",
    "0.005",
    "0.0000005",
    "0",
    "1.00",
    "100.00",
    "€ 100.01",
    "9" * 17,
    "9" * 19,
    "n/a",
    ".",
    "",
    None,
]
CURRENCIES = ["$"] * 6 + ["€", "€", "￥", "¥", "zł", "CHF", "$ ", "", None]
PAGE_URLS = [
    "https://shop.example/",
    "https://SHOP.example/Ring?x=1",
    "https://shop.example/ring#top",
    "?only",
    "",
    None,
]
PAGE_URLS += [
    "http://other.example:80/Ü",
    "https:///nohost",
    "shop.example/bare",
    "app1://x",
]
PAGE_URLS += [f"https://shop.example/p{number}" for number in range(60)]
QUERY_STRINGS = [
    "?q=Gold+Ring",
    "?q=gold%20%20ring+",
    "?aq=1&q=%C3%89&q=2",
    "?q=%zz",
    "?q=%+1",
    "?q=%ff",
    "?q=100%",
    "?q=+",
]
QUERY_STRINGS += ["#?q=a", "?x=?q=b", "?Q=c", "?q=a%2526b#d", "?&q=é=f", "&q=g"]
SEARCH_URLS = [f"https://shop.example/s{query}" for query in QUERY_STRINGS]
LOCAL_TIMES = [
    "2024-09-29 23:59:59",
    "2024-02-29 00:00:00",
    "2023-02-29 00:00:00",
    "2024-09-29 24:00:00",
    "",
    None,
]
LOCAL_TIMES += [
    "2024-09-29 02:30:00",
    "2024-9-29 10:00:00",
    "2024-09-29 10:00:00\n",
    "2024-09-29T10:00:00",
]
UTM_SOURCES = [None] * 8 + [
    "",
    "false",
    "FALSE",
    "Mail",
    "mail",
    "mail ",
    "ads",
    "start",
]
JSON_VALUES = [None, True, 7, -(2**31), 2**31, 2**63, 2.0, 1.5, "7", "", [], [1], {}]
JSON_VALUES += [{"a": {"b": [[{"c": [{"d": 1}]}]]}}]
JSON_VALUES += [
    {"$oid": "AB" * 12},
    {"$oid": "xyz"},
    {"$oid": "ab" * 12, "x": 1},
    {"$date": "today"},
    {"$date": 5},
]
JSON_VALUES += [{"$numberLong": "5"}]
BSON_VALUES = [
    None,
    True,
    7,
    Long(7),
    2.0,
    1e21,
    "é\n",
    [],
    [1],
    {},
    ObjectId("ab" * 12),
    datetime(2024, 1, 31, 9, 5),
]
BSON_VALUES += [
    datetime(1969, 12, 31, 23, 59, 59, 999000),
    {"at": [datetime(2030, 1, 1), Long(2**40)]},
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "ping",
    "[]",
    "7",
    "{'_id': 'a'}",
    '{"_id": "a"} x',
    '{"_id": "a"}{"_id": "b"}',
]
INVALID_JSON_OBJECTS += [
    '[{"_id": "a"}]',
    '{"_id": "a"},{"_id": "b"}',
    '{"_id": "a"}}',
    '{"_id": "a"}]',
    '{"_id": "a\\q"}',
]


def write_edge_case_shop(data_dir, seed=1):
    rng = random.Random(seed)
    events = _generate_events(rng)
    return write_shop(
        data_dir,
        shop_events=events,
        topic_messages=_generate_messages(rng, events),
        raw_documents=_generate_feed_lines(rng, events),
        dump_files=_generate_dump_files(rng, events),
        stored_totals=_generate_product_totals(rng),
    )


def _options(rng):
    def generate_option():
        labels = {
            "option_label": ["metal", "size", "", None],
            "value_label": ["gold", "Gold", "", None],
        }
        ids = dict.fromkeys(["option_id", "value_id"], ["71", "x", None])
        return {name: rng.choice(values) for name, values in (labels | ids).items()}

    return rng.choice(
        [
            None,
            [],
            [None],
            [generate_option()],
            [generate_option(), generate_option(), None, generate_option()],
        ]
    )


def _generate_cart(rng):
    def generate_item():
        values = {
            "product_id": PRODUCT_IDS,
            "amount": [1, 1, 1, 2, 0, -1, None],
            "price": PRICES,
            "currency": CURRENCIES,
        }
        return {name: rng.choice(choices) for name, choices in values.items()} | {
            "option": _options(rng)
        }

    size = rng.choice([None, 0, 1, 1, 2, 3, 4, 12])
    return (
        None
        if size is None
        else [generate_item() if rng.random() < 0.95 else None for _ in range(size)]
    )


def _generate_events(rng):
    devices = (
        ["crawler"] * 20
        + [f"d{number}" for number in range(36)]
        + ["É", "D1", "", None]
    )
    last_timestamps, events = {}, []
    for _ in range(1800):
        device = rng.choice(devices)
        event_type = rng.choice(EVENT_TYPES)
        gap_seconds = rng.choice(
            EVENT_GAPS_SECONDS[:19]
            if device == "crawler" and rng.random() < 0.8
            else EVENT_GAPS_SECONDS
        )
        last_timestamps[device] = (
            last_timestamps.get(
                device, MONDAY_EPOCH_SECONDS + rng.randrange(0, 30 * 86400, 1800) - 2
            )
            + gap_seconds
        )
        user_id = rng.randrange(400)
        emails = [None] * 30 + ["", " ", "guest@shop.example"] * 4
        emails += [f" P{user_id}@mail.example", f"p{user_id}@mail.example"]
        row = {
            "time_stamp": (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.05
                else last_timestamps[device]
            ),
            "ip": rng.choice(["192.0.2.1", "192.0.2.2", "", None]),
            "user_id_db": rng.choice(
                [None] * 30 + ["", f"p{user_id % 60}@mail.example"]
            ),
            "device_id": device,
            "store_id": rng.choice(["1", "1", "2", "10", "", None]),
            "local_time": rng.choice(LOCAL_TIMES),
            "current_url": rng.choice(
                SEARCH_URLS if event_type == "search" else PAGE_URLS
            ),
            "referrer_url": rng.choice(PAGE_URLS) if rng.random() < 0.15 else None,
            "email_address": rng.choice(emails),
            "recommendation": rng.choice([True, False, None]),
            "utm_source": rng.choice(UTM_SOURCES),
            "utm_medium": rng.choice(["CPC", "", None]),
            "collection": event_type,
            "product_id": rng.choice(PRODUCT_IDS),
            "option": _options(rng),
            "cart_products": (
                _generate_cart(rng) if "heckout" in (event_type or "") else None
            ),
        }
        events += [row] * rng.choice([1] * 20 + [2, 5])
    ids = rng.sample(range(16**6), len(events))
    return [
        row | {"_id": f"{number:024x}" if number % 20 else f"Ünï-{number}"}
        for row, number in zip(events, ids)
    ]


def _as_document(event):
    """Convert an event to the collector's types, dropping incomplete cart items so the cart can pass validation."""
    document = copy.deepcopy(event)
    if cart := document["cart_products"]:
        document["cart_products"] = [
            entry for entry in cart if entry and None not in entry.values()
        ]
    for entry in [document, *(document["cart_products"] or [])]:
        entry["option"] = entry["option"] and [
            option for option in entry["option"] if option
        ]
        if entry is not document and entry["product_id"] in ("7", "9", "10", "0"):
            entry["product_id"] = int(entry["product_id"])
    return document


def _maybe_corrupt(rng, document, values):
    """Randomly replace, remove or add at most one value at any depth, in place, and return the document."""
    container = document
    while rng.random() < 0.7 and (
        children := [
            v for v in _child_values(container) if v and isinstance(v, dict | list)
        ]
    ):
        container = rng.choice(children)
    if isinstance(container, list):
        container[rng.randrange(len(container))] = copy.deepcopy(rng.choice(values))
    elif rng.random() < 0.1:
        del container[rng.choice(list(container))]
    elif rng.random() < 0.6:
        container[rng.choice([*container, "extra", "_ID", "a.b"])] = copy.deepcopy(
            rng.choice(values)
        )
    return document


def _child_values(container):
    return container.values() if isinstance(container, dict) else container


def _generate_messages(rng, events):
    payloads = [
        text and text.encode() for text in INVALID_JSON_OBJECTS if text != ""
    ] + [b"", b'{"_id": "\xff"}', b"{}"]
    for event in (
        rng.choices(events, k=1200)
        + [next(e for e in events if e["cart_products"])] * 40
    ):
        document = {
            name: value
            for name, value in _as_document(event).items()
            if name in MESSAGE_FIELDS
        }
        if rng.random() < 0.3:
            document = _maybe_corrupt(
                rng, document, [value for value in JSON_VALUES if value != 2**63]
            )
        text = json.dumps(
            document,
            ensure_ascii=rng.random() < 0.8,
            indent=rng.choice([None, None, 1]),
        )
        text = rng.choice(
            [text] * 30 + [text[:-1], f"\n{text} ", text.replace("t_s", "t\\u005Fs")]
        )
        payloads.append(text.encode())
    offsets = {0: -1, 1: 2**32, 5: 65_000}
    messages = []
    for payload in payloads:
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 12 + [2, 9, 70_000])
        elapsed_seconds = rng.randrange(40 * 86400) + 0.999
        messages.append(
            message(payload, partition, elapsed_seconds, msg_offset=offsets[partition])
        )
    return messages


def _resample_documents(rng, events, count, as_object_id):
    """Yield documents sampled from stored events, giving about half of them new IDs that may repeat."""
    for event in rng.choices(events, k=count):
        document = _as_document(event)
        event_id = (
            f"{rng.randrange(count // 3):024x}" if rng.random() < 0.5 else event["_id"]
        )
        yield document | {
            "_id": (
                as_object_id(event_id)
                if len(event_id) == 24 and rng.random() < 0.7
                else event_id
            )
        }


def _generate_feed_lines(rng, events):
    documents = _resample_documents(
        rng, events, 600, lambda hex_id: {"$oid": rng.choice([hex_id, hex_id.upper()])}
    )
    payloads = (
        [_maybe_corrupt(rng, document, JSON_VALUES) for document in documents]
        + INVALID_JSON_OBJECTS
        + ["{}"]
    )
    lines = [
        make_feed_line(line_id, payload, at=rng.randrange(20))
        for line_id, payload in enumerate(payloads)
    ]
    return lines + rng.choices(lines, k=60) + [lines[0]] * 200


def _generate_dump_files(rng, events):
    def generate_bson(count):
        documents = _resample_documents(rng, events, count, ObjectId)
        return encode(
            *[_maybe_corrupt(rng, document, BSON_VALUES) for document in documents]
        )

    corrupt_contents = [
        generate_bson(9)[:-7],
        generate_bson(9) + b"\0\0",
        generate_bson(6)[:-1] + b"\1" + generate_bson(30),
        generate_bson(6) + b"\4\0\0\0" + generate_bson(30),
        generate_bson(6)
        + encode({"ip": "x"}).replace(b"\2ip", b"\x7eip")
        + generate_bson(30),
        b"\xff\xff\xff\x7f" + generate_bson(3),
    ]
    contents = [
        generate_bson(300),
        generate_bson(60),
        generate_bson(60),
        generate_bson(3),
        encode({}),
        b"",
        None,
        *corrupt_contents,
    ]
    return [
        make_dump_file(file_id, data, at=rng.randrange(2))
        for file_id, data in enumerate(contents)
    ]


def _generate_product_totals(rng):
    amounts = [Decimal("0.00")] * 4 + [
        Decimal("12.34"),
        Decimal("-0.01"),
        Decimal("9999999999999999.99"),
        None,
    ]
    product_ids = (-5, 0, 7, 8, 2**62)
    return [
        {"product_id": product_id}
        | {name: rng.choice(amounts) for name in TOTAL_COLUMNS}
        for product_id in product_ids
    ]
