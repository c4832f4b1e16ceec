"""Schemas for events, messages and the revenue table."""

from collections.abc import Mapping

Fields = Mapping[str, str]


def to_ddl(fields: Fields) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


OPTIONS_TYPE = "array<struct<option_label string, option_id string, value_label string, value_id string>>"
CART_TYPE = f"array<struct<product_id string, amount int, price string, currency string, option {OPTIONS_TYPE}>>"

# The declared fields of a stored event. `collection` is the event type.
EVENT_FIELDS = {
    "_id": "string",
    "time_stamp": "bigint",
    "ip": "string",
    "user_agent": "string",
    "resolution": "string",
    "user_id_db": "string",
    "device_id": "string",
    "api_version": "string",
    "store_id": "string",
    "local_time": "string",
    "show_recommendation": "string",
    "current_url": "string",
    "referrer_url": "string",
    "email_address": "string",
    "recommendation": "boolean",
    "utm_source": "string",
    "utm_medium": "string",
    "collection": "string",
    "product_id": "string",
    "option": OPTIONS_TYPE,
    "cart_products": CART_TYPE,
}

# Event fields included in a topic message.
MESSAGE_SCALARS = ("_id", "time_stamp", "current_url", "referrer_url", "collection")
MESSAGE_FIELDS = (*MESSAGE_SCALARS, "cart_products")

# Event fields included in a behaviour export.
BEHAVIOUR_SCALARS = (
    "_id",
    "device_id",
    "time_stamp",
    "current_url",
    "referrer_url",
    "email_address",
    "collection",
    "product_id",
)
BEHAVIOUR_FIELDS = (*BEHAVIOUR_SCALARS, "option")

# Maps each currency label displayed by the shop to its revenue column. No currency conversion is applied.
CURRENCY_COLUMNS = {
    "MXN $": "total_mxn_usd",
    "Ft": "total_ft",
    "zł": "total_pln",
    "CLP": "total_clp",
    "SGD $": "total_sgd_usd",
    "AU $": "total_au_usd",
    "HKD $": "total_hkd_usd",
    "NZD $": "total_nzd_usd",
    "$": "total_usd",
    "£": "total_gbp",
    "CAD $": "total_cad_usd",
    "￥": "total_jpy",
    "€": "total_eur",
}
TOTAL_COLUMNS = tuple(CURRENCY_COLUMNS.values())

PRICE_TYPE = "decimal(24,6)"
REVENUE_TYPE = "decimal(38,6)"
TOTAL_TYPE = "decimal(18,2)"

TOTALS_TABLE = "currency_totals"
TOTALS_FIELDS = {"product_id": "bigint", **dict.fromkeys(TOTAL_COLUMNS, TOTAL_TYPE)}

TOPIC_NAME = "product_views"
TOPIC_FIELDS = {
    "partition_id": "bigint",
    "msg_offset": "bigint",
    "topic": "string",
    "broker_time": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

RAW_DOCUMENT_FIELDS = {
    "line_id": "bigint",
    "received_at": "timestamp",
    "doc_json": "string",
}

DUMP_ARCHIVE_FIELDS = {
    "file_id": "bigint",
    "file_path": "string",
    "modified_at": "timestamp",
    "content": "binary",
}

# An archived file may be split into several rows at document boundaries. Each row stores its byte offset, the number
# of preceding documents and the total file size. These columns are null or absent when a row holds an entire file.
DUMP_PART_FIELDS = {
    "part_start": "bigint",
    "part_doc_no": "bigint",
    "file_bytes": "bigint",
}


class EventType:
    """Values of an event's ``collection`` field that the jobs reference."""

    LISTING_VIEW = "view_listing"
    SEARCH = "search"
    PRODUCT_VIEW = "view_product"
    OPTION_SELECTED = "select_option"
    RECOMMENDATION_SHOWN = "recommendation_shown"
    RECOMMENDATION_CLICKED = "recommendation_clicked"
    CART_ADDITION = "add_to_cart"
    CHECKOUT = "checkout"
    ORDER = "checkout_success"
