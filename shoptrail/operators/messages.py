"""Encode events as topic messages and decode messages into events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    struct,
    to_json,
    try_validate_utf8,
)

from shoptrail.functions.json_values import (
    as_int,
    as_json_text,
    as_text,
    digits_as_int,
    elements,
    is_json_object,
    get_field,
    with_parsed_object,
)
from shoptrail.schemas import EVENT_FIELDS, MESSAGE_FIELDS, MESSAGE_SCALARS

# Sort key that orders redeliveries of a message from earliest to latest.
DELIVERY_ORDER = ("broker_time", "partition_id", "msg_offset")

# Cart items are cast individually so that one malformed item does not null out the whole cart.
_PARSED_TYPES = {name: EVENT_FIELDS[name] for name in MESSAGE_SCALARS} | {
    "cart_products": "array<variant>"
}


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each stored event's six message fields to UTF-8 JSON in ``msg_value``, omitting null fields.

    The collection stores cart and option IDs as strings, but consumers expect numbers. IDs of one to
    nine digits are therefore encoded as numbers, and all others are left unchanged.
    """

    def encode_id_sql(id_col: str) -> str:
        return f"coalesce(CAST({digits_as_int(id_col)} AS variant), CAST({id_col} AS variant))"

    option_sql = _conditional_struct_sql(
        "entry IS NOT NULL",
        option_label="entry.option_label",
        option_id=encode_id_sql("entry.option_id"),
        value_label="entry.value_label",
        value_id=encode_id_sql("entry.value_id"),
    )
    item_sql = _conditional_struct_sql(
        "item IS NOT NULL",
        product_id=encode_id_sql("item.product_id"),
        amount="item.amount",
        price="item.price",
        currency="item.currency",
        option=f"transform(item.option, entry -> {option_sql})",
    )
    cart = F.expr(f"transform(cart_products, item -> {item_sql})")
    return events.withColumn("cart_products", cart).select(
        encode_payload(struct(*MESSAGE_FIELDS)).alias("msg_value")
    )


def encode_payload(message: Column) -> Column:
    """Serialize a struct of the six message fields to JSON bytes, regardless of the field types."""
    return to_json(message, {"ignoreNullFields": "true"}).cast("binary")


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(length("msg_value"), lit(0))


def decode_messages(
    messages: DataFrame,
    fields: Sequence[str] = MESSAGE_FIELDS,
    *,
    options: bool = False,
    quoted_ids: bool = False,
) -> DataFrame:
    """Decode the requested ``fields`` into columns and add a ``decodable`` flag. No rows are dropped.

    If a payload is not one complete UTF-8 JSON object, ``decodable`` is false and all fields are null.
    Otherwise, a type mismatch nulls only the affected value, and unknown fields are ignored.
    The parser skips unrequested fields, and item options are decoded only if ``options`` is set.
    With ``quoted_ids``, product IDs encoded as digit strings are also accepted.
    """
    payload_text = try_validate_utf8(col("msg_value").cast("string"))
    parsed = with_parsed_object(
        messages, "_event", payload_text, {name: _PARSED_TYPES[name] for name in fields}
    )
    field_exprs = {name: f"_event.{name}" for name in fields}
    if "cart_products" in field_exprs:
        field_exprs["cart_products"] = (
            f"transform(_event.cart_products, item -> {_cart_item_sql(options, quoted_ids)})"
        )
    select_exprs = [f"{expr} AS {name}" for name, expr in field_exprs.items()]
    return parsed.selectExpr(
        "* EXCEPT (_event)", "_event IS NOT NULL AS decodable", *select_exprs
    )


def decode_event_type(
    messages: DataFrame,
    event_type: str,
    fields: Sequence[str],
    *,
    quoted_ids: bool = False,
) -> DataFrame:
    """Decode and return the messages that exactly match ``event_type``.

    Parsing dominates the cost, so a substring prefilter first drops payloads that cannot match.
    It has no false negatives: a name made of letters, digits and '_' either appears literally or
    contains a Unicode escape in the range U+0030 to U+007F.
    """
    if event_type.isascii() and event_type.replace("_", "").isalnum():
        text = col("msg_value").cast("string")
        messages = messages.where(
            text.contains(event_type)
            | (text.contains("\\u00") & text.rlike(r"\\u00[3-7]"))
        )
    decoded = decode_messages(messages, [*fields, "collection"], quoted_ids=quoted_ids)
    return decoded.where(col("collection") == event_type)


def _cart_item_sql(options: bool, quoted_ids: bool) -> str:
    product_id = get_field("item", "product_id")
    quoted_id = f"if(schema_of_variant({product_id}) = 'STRING', {digits_as_int(as_text(product_id))}, NULL)"
    field_exprs = {
        "product_id": (
            f"coalesce({as_int(product_id)}, {quoted_id})"
            if quoted_ids
            else as_int(product_id)
        ),
        "amount": as_int(get_field("item", "amount")),
        "price": as_json_text(get_field("item", "price")),
        "currency": as_json_text(get_field("item", "currency")),
    }
    if options:
        option_sql = _conditional_struct_sql(
            is_json_object("entry"),
            option_label=as_json_text(get_field("entry", "option_label")),
            option_id=as_int(get_field("entry", "option_id")),
            value_label=as_json_text(get_field("entry", "value_label")),
            value_id=as_int(get_field("entry", "value_id")),
        )
        field_exprs["option"] = (
            f"transform({elements(get_field('item', 'option'))}, entry -> {option_sql})"
        )
    return _conditional_struct_sql(is_json_object("item"), **field_exprs)


def _conditional_struct_sql(condition: str, **field_exprs: str) -> str:
    """Build SQL for a struct of ``field_exprs`` that is null unless ``condition`` is true."""
    return f"if({condition}, named_struct({', '.join(f'{name!r}, {expr}' for name, expr in field_exprs.items())}), NULL)"
