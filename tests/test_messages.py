"""Tests for message encoding and decoding, using Python's JSON parser as the reference."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.operators.documents import validate_documents, parse_documents
from shoptrail.operators.messages import (
    decode_event_type,
    decode_messages,
    encode_events,
)
from shoptrail.schemas import MESSAGE_FIELDS
from tests.support.results import records, rows
from tests.support.shop import (
    create_dataset_df,
    item,
    make_feed_line,
    message,
    make_order,
)

OPTION_SCHEMA = {
    "option_label": str,
    "option_id": 32,
    "value_label": str,
    "value_id": 32,
}
ITEM_SCHEMA = {
    "product_id": 32,
    "amount": 32,
    "price": str,
    "currency": str,
    "option": [OPTION_SCHEMA],
}
MESSAGE_SCHEMA = dict.fromkeys(MESSAGE_FIELDS, str) | {
    "time_stamp": 64,
    "cart_products": [ITEM_SCHEMA],
}

SAMPLE_PAYLOAD = json.dumps(
    make_order(
        item(option=[{"option_label": 'a"\\é', "option_id": 1}]),
        None,
        extra={"list": [1.5, True]},
    )
)


def decode_with_schema(value, schema):
    """Return the expected decoding of a JSON value for a schema: str, integer bit width, list or dict."""
    if schema is str:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
    if isinstance(schema, int):
        return (
            value
            if type(value) is int and -(2 ** (schema - 1)) <= value < 2 ** (schema - 1)
            else None
        )
    if isinstance(schema, list):
        return (
            [decode_with_schema(element, schema[0]) for element in value]
            if isinstance(value, list)
            else None
        )
    return (
        {
            name: decode_with_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        }
        if isinstance(value, dict)
        else None
    )


def loose_json_strategy(schema):
    """Return a Hypothesis strategy for JSON values that usually, but not always, match the schema."""
    arbitrary_values = st.sampled_from(
        [None, True, 1.5, 2.0, 100.0, "7", "", 2**31, 2**63, -1, [], [7], {}, {"k": 1}]
    )
    if schema is str:
        matching_values = st.text(max_size=5)
    elif isinstance(schema, int):
        matching_values = st.integers(-(2**31), 2**31 - 1)
    elif isinstance(schema, list):
        matching_values = st.lists(loose_json_strategy(schema[0]), max_size=3)
    else:
        matching_values = st.fixed_dictionaries(
            {},
            optional={
                name: loose_json_strategy(field_schema)
                for name, field_schema in schema.items()
            },
        )
    return st.one_of(matching_values, matching_values, arbitrary_values)


def is_json_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def generate_corrupted_payloads():
    """Return variants of the sample payload with a truncation, deletion or insertion at each position."""
    positions = range(len(SAMPLE_PAYLOAD) + 1)
    return [
        *[SAMPLE_PAYLOAD[:pos] for pos in positions],
        *[SAMPLE_PAYLOAD[:pos] + SAMPLE_PAYLOAD[pos + 1 :] for pos in positions],
        *[
            SAMPLE_PAYLOAD[:pos] + char + SAMPLE_PAYLOAD[pos:]
            for pos in positions
            for char in '{}[],:"\\x\n'
        ],
    ]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(st.lists(loose_json_strategy(MESSAGE_SCHEMA), min_size=20, max_size=30))
def test_type_mismatch_nulls_only_the_affected_field(session, payloads):
    messages_df = create_dataset_df(
        session,
        "topic_messages",
        [message(json.dumps(payload).encode()) for payload in payloads],
    )
    decoded_df = (
        decode_messages(messages_df, options=True)
        .orderBy("msg_offset")
        .select(*MESSAGE_FIELDS)
    )
    assert records(decoded_df) == [
        decode_with_schema(payload, MESSAGE_SCHEMA)
        or decode_with_schema({}, MESSAGE_SCHEMA)
        for payload in payloads
    ]


def test_only_well_formed_json_objects_are_decodable(spark):
    messages_df = create_dataset_df(
        spark,
        "topic_messages",
        [message(text.encode()) for text in generate_corrupted_payloads()],
    )
    for fields in (MESSAGE_FIELDS, ["time_stamp"]):
        results = rows(
            decode_messages(messages_df, fields).select("msg_value", "decodable")
        )
        assert [
            payload
            for payload, decodable in results
            if decodable != is_json_object(payload)
        ] == []


def test_only_well_formed_json_objects_parse_as_documents(spark):
    lines_df = create_dataset_df(
        spark,
        "raw_documents",
        [
            make_feed_line(line_id, text)
            for line_id, text in enumerate(generate_corrupted_payloads())
        ],
    )
    results = rows(parse_documents(lines_df).selectExpr("doc_json", "doc IS NOT NULL"))
    assert [text for text, parsed in results if parsed != is_json_object(text)] == []


def test_rejects_injection_into_parser_envelope(spark):
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        ",null]} junk",
        ',null],"x":[1',
        f",{SAMPLE_PAYLOAD}",
        f",{SAMPLE_PAYLOAD}]}}",
        "]}",
    ]
    texts = [SAMPLE_PAYLOAD + suffix for suffix in suffixes] + [
        f'1],"values":[{SAMPLE_PAYLOAD}'
    ]
    messages_df = create_dataset_df(
        spark, "topic_messages", [message(text.encode()) for text in texts]
    )
    lines_df = create_dataset_df(
        spark,
        "raw_documents",
        [make_feed_line(line_id, text) for line_id, text in enumerate(texts)],
    )
    assert rows(decode_messages(messages_df).select("decodable").distinct()) == [
        (False,)
    ]
    assert rows(validate_documents(lines_df).select("status").distinct()) == [
        ("malformed",)
    ]


def test_handles_duplicate_keys_and_whole_number_floats(spark):
    text = json.dumps(make_order(item(7, note=1))).replace(
        '"note": 1', '"note": 1, "note": {"a": 1, "a": 2}, "amount": 3'
    )
    assert rows(
        validate_documents(
            create_dataset_df(spark, "raw_documents", [make_feed_line(1, text)])
        ).select("status")
    ) == [("valid",)]
    mistyped = text.replace('"$"', "2.0").replace(
        '"time_stamp": ', '"time_stamp": "x", "was": '
    )
    decoded_df = decode_messages(
        create_dataset_df(
            spark,
            "topic_messages",
            [message(text.encode()), message(mistyped.encode())],
        )
    )
    assert rows(decoded_df.selectExpr("inline(cart_products)")) == [
        (7, 3, "10.00", "$"),
        (7, 3, "10.00", "2.0"),
    ]


def test_prefilter_keeps_unicode_escaped_event_types(spark):
    event_type = "checkout_success"
    variants = [
        event_type,
        *(
            f"{event_type[:pos]}\\u{ord(event_type[pos]):04X}{event_type[pos + 1 :]}"
            for pos in range(len(event_type))
        ),
    ]
    payloads = [f'{{"collection": "{variant}"}}'.encode() for variant in variants]
    false_positives = [
        {"collection": "checkout", "trace": {"collection": event_type}},
        {"collection": f"{event_type} "},
    ]
    messages_df = create_dataset_df(
        spark, "topic_messages", map(message, payloads + false_positives)
    )
    assert decode_event_type(messages_df, event_type, ["_id"]).count() == len(variants)


def test_only_short_digit_strings_are_encoded_as_numbers(spark):
    expected_by_input = {
        "7": 7,
        "007": 7,
        "999999999": 999999999,
        "1234567890": "1234567890",
        "7\n": "7\n",
        "-1": "-1",
        "٧": "٧",
    }
    cart = [
        item(text, option=[{"option_id": text, "value_id": text}, None])
        for text in expected_by_input
    ]
    [(payload,)] = rows(
        encode_events(
            create_dataset_df(spark, "shop_events", [make_order(*cart, None)])
        )
    )
    expected = [
        item(value, option=[{"option_id": value, "value_id": value}, None])
        for value in expected_by_input.values()
    ]
    assert json.loads(payload)["cart_products"] == [*expected, None]
