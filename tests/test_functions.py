"""Tests for column expressions against hand-computed expected values."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, expr, lit, unix_seconds

from shoptrail.functions.json_values import has_type, type_name
from shoptrail.functions.prices import locale_price, stripped_price
from shoptrail.functions.text import fingerprint, normalize_email, pseudonymize
from shoptrail.functions.times import (
    clock_date,
    epoch_to_timestamp,
    utc_date,
    week_start,
)
from shoptrail.functions.urls import (
    host_of,
    page_of,
    get_query_parameter,
    decode_parameter,
)
from tests.support.shop import MONDAY_EPOCH_SECONDS

# (input text, expected stripped_price, expected locale_price)
PRICE_CASES = [
    ("30,00", "3000", "30"),
    ("1.234,56", "1.23456", "1234.56"),
    ("1,234.56", "1234.56", "1234.56"),
    ("1\N{NO-BREAK SPACE}234,56", "123456", "1234.56"),
    ("1'234.50", "1234.5", "1234.5"),
    ("12.345", "12.345", "12345"),
    ("12,345", "12345", "12345"),
    ("1.234.567", None, "1234567"),
    ("-5.00", "5", "-5"),
    ("€ -,5", "5", "-0.5"),
    ("1.5-", "1.5", "15"),
    (".5", "0.5", "0.5"),
    ("5.", "5", "5"),
    ("0.0000005", "0.000001", "5"),
    ("9" * 18, "9" * 18, "9" * 18),
    *[(text, None, None) for text in ("9" * 19, "n/a", ".", "-", "", None)],
]

VALUE_TYPES = {
    '"7"': "string",
    "false": "bool",
    "null": "null",
    "[]": "array",
    "2147483647": "int",
    "-2147483648": "int",
    "2147483648": "long",
    "9223372036854775808": "double",
    "2.0": "double",
    "1e2": "double",
    '{"$oid": "0123456789abcdefABCDEF01"}': "objectId",
    '{"$oid": "0123456789abcdefABCDEF01\\n"}': "object",
    '{"$oid": "0123456789abcdefABCDEF01", "x": 1}': "object",
    '{"$oid": 123456789012345678901234}': "object",
    '{"$date": "any text"}': "date",
    '{"$date": 5}': "object",
    '{"$numberLong": "5"}': "object",
    "{}": "object",
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper asserting that an expression maps each dict key to its value, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_cases(expression, cases, data_type="string"):
        input_df = spark.range(1).select(
            explode(lit(list(cases)).cast(f"array<{data_type}>")).alias("value")
        )
        assert dict(input_df.select("value", expression("value")).collect()) == cases

    return assert_cases


def test_stripped_price_ignores_commas_and_signs(check):
    check(
        stripped_price,
        {text: expected and Decimal(expected) for text, expected, _ in PRICE_CASES},
    )


def test_locale_price_parses_localized_formats(check):
    check(
        locale_price,
        {text: expected and Decimal(expected) for text, _, expected in PRICE_CASES},
    )


def test_type_name_infers_type_from_json_literal(check):
    check(lambda column: expr(type_name(f"parse_json({column})")), VALUE_TYPES)


def test_has_type_is_consistent_with_type_name(check):
    def get_matching_types(column):
        type_checks = [
            f"if({has_type(f'parse_json({column})', [name])}, '{name}', NULL)"
            for name in set(VALUE_TYPES.values())
        ]
        return expr(f"concat_ws(',', {', '.join(type_checks)})")

    check(get_matching_types, VALUE_TYPES)


def test_small_tagged_long_is_typed_as_long(check):
    check(
        lambda column: expr(type_name(f"parse_json({column})", tagged_longs=True)),
        {'{"$numberLong": "5"}': "long"},
    )


def test_extracts_page_and_host_from_url(check):
    check(
        page_of,
        {
            "https://A.example/ΟΔΟΣ?x#y": "https://a.example/οδος",
            "a#b?c": "a",
            "?x": None,
            None: None,
        },
    )
    check(
        host_of,
        {
            "HTTP://WWW.A.example:80/": "www.a.example",
            "x://a?b/c": "a",
            "x:///a": None,
            "s3://a": None,
        },
    )


def test_query_parameters_are_decoded_once(check):
    malformed_urls = ["/s?q=%4", "/s?q=%-0", "/s?q=%ff"]
    cases = {"/s?aq=1&q=a+%C3%A9%2541&q=b#c": "a é%41", "/s#?q=a": ""} | dict.fromkeys(
        malformed_urls
    )
    check(lambda url: decode_parameter(get_query_parameter(url, "q")), cases)


def test_email_pseudonyms_ignore_case_and_surrounding_whitespace(check):
    # The email address and salt are dummy test values.
    expected_hash = hashlib.sha256("pepper:é@mail.example".encode()).hexdigest()
    check(
        lambda email: pseudonymize(normalize_email(email), "pepper"),
        {" É@Mail.example ": expected_hash, " ": None, None: None},
    )


def test_dates_are_utc(check):
    check(
        utc_date,
        {
            MONDAY_EPOCH_SECONDS - 1: date(2024, 9, 22),
            MONDAY_EPOCH_SECONDS: date(2024, 9, 23),
            -1: date(1969, 12, 31),
        },
        "bigint",
    )
    check(
        week_start,
        {
            MONDAY_EPOCH_SECONDS - 1: date(2024, 9, 16),
            MONDAY_EPOCH_SECONDS: date(2024, 9, 23),
        },
        "bigint",
    )


def test_out_of_range_timestamps_are_null(check):
    cases = {253402300799: 253402300799, 253402300800: None, 2**63 - 1: None}
    check(lambda seconds: unix_seconds(epoch_to_timestamp(seconds)), cases, "bigint")


def test_clock_date_parses_timestamps_strictly(check):
    invalid_timestamps = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-1-01 00:00:00",
        "2024-01-01 00:00:00\n",
        None,
    ]
    check(
        clock_date,
        {"2024-02-29 23:59:59": date(2024, 2, 29)} | dict.fromkeys(invalid_timestamps),
    )


def test_fingerprint_distinguishes_null_and_empty_values(spark):
    values_df = spark.sql(
        "VALUES (NULL, NULL), ('', NULL), (NULL, array()), (NULL, array(NULL)), (NULL, array(''))"
    )
    assert values_df.select(fingerprint(*values_df.columns)).distinct().count() == 5
