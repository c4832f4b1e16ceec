"""BSON document parser, as Spark has no built-in one. The format is specified at bsonspec.org."""

import base64
import math
import struct
from collections.abc import Callable, Container
from decimal import Decimal
from functools import partial
from typing import Any

import numpy as np

MIN_DOCUMENT_BYTES = 5

# Converts a value with no native JSON type to a JSON-compatible value, given its Extended JSON tag.
Converter = Callable[[str, Any], Any]

read_int32 = partial(struct.unpack_from, "<i")
_read_int64 = partial(struct.unpack_from, "<q")
_read_double = partial(struct.unpack_from, "<d")

# BSON type codes, and the sizes of the fixed-width types for which any byte pattern is valid.
(
    _DOUBLE,
    _STRING,
    _OBJECT,
    _ARRAY,
    _BINARY,
    _UNDEFINED,
    _OBJECT_ID,
    _BOOL,
    _DATE,
    _NULL,
    _REGEX,
) = range(0x01, 0x0C)
_POINTER, _CODE, _SYMBOL, _SCOPED_CODE, _INT, _TIMESTAMP, _LONG, _DECIMAL = range(
    0x0C, 0x14
)
_MAX_KEY, _MIN_KEY = 0x7F, 0xFF
_FIXED_SIZES = {
    _DOUBLE: 8,
    _OBJECT_ID: 12,
    _DATE: 8,
    _NULL: 0,
    _INT: 4,
    _TIMESTAMP: 8,
    _LONG: 8,
    _DECIMAL: 16,
}


def read_document(
    data: bytes, start: int, convert: Converter, wanted: Container[str] | None = None
) -> tuple[dict[str, Any], int] | None:
    """Return the document at ``start`` and its exclusive end offset, or None if it is truncated or malformed.

    If ``wanted`` is given, other top-level fields are validated, including nested values, but not materialized.
    """
    try:
        return _parse_document(data, start, convert, wanted)
    except (ValueError, IndexError, struct.error):
        return None


def iso_date(epoch_millis: int) -> str:
    """Format epoch milliseconds as ISO 8601 in UTC, e.g. 2024-01-31T09:05:00, with six fractional digits if nonzero."""
    seconds, millis = divmod(epoch_millis, 1000)
    return f"{np.datetime64(seconds, 's')}" + (f".{millis:03d}000" if millis else "")


def _parse_document(
    data: bytes, start: int, convert: Converter, wanted: Container[str] | None
) -> tuple[dict[str, Any], int]:
    document = container = {}
    offset = start + 4
    terminator_offset = _last_byte_offset(data, start)
    stack = []
    while True:
        while offset < terminator_offset:
            value_offset = data.index(0, offset + 1, terminator_offset) + 1
            kind = data[offset]
            name = data[offset + 1 : value_offset - 1].decode()
            parent = container if stack or wanted is None or name in wanted else None
            if kind == _STRING:
                value, offset = _read_string(data, value_offset)
            elif kind in (_OBJECT, _ARRAY, _SCOPED_CODE):
                stack.append((container, terminator_offset))
                value = container = (
                    None if parent is None else [] if kind == _ARRAY else {}
                )
                terminator_offset = _last_byte_offset(data, value_offset)
                if kind == _SCOPED_CODE:
                    code, value_offset = _read_string(data, value_offset + 4)
                    value = {"$code": code, "$scope": container}
                    if _last_byte_offset(data, value_offset) != terminator_offset:
                        raise ValueError("the scope does not end with its code")
                offset = value_offset + 4
            elif parent is None and kind in _FIXED_SIZES:
                offset = value_offset + _FIXED_SIZES[kind]
            else:
                value, offset = _read_value(data, value_offset, kind, convert)
            if type(parent) is dict:
                parent[name] = value
            elif parent is not None:
                parent.append(value)
        if offset != terminator_offset:
            raise ValueError("a field runs over the end of its document")
        if not stack:
            return document, terminator_offset + 1
        offset, (container, terminator_offset) = terminator_offset + 1, stack.pop()


def _last_byte_offset(data: bytes, start: int) -> int:
    length = read_int32(data, start)[0]
    if length < MIN_DOCUMENT_BYTES or data[start + length - 1]:
        raise ValueError("the document does not end where its length says")
    return start + length - 1


def _read_string(data: bytes, at: int) -> tuple[str, int]:
    terminator_offset = at + 3 + read_int32(data, at)[0]
    if terminator_offset < at + 4 or data[terminator_offset]:
        raise ValueError("the string does not end where its length says")
    return data[at + 4 : terminator_offset].decode(), terminator_offset + 1


def _read_value(data: bytes, at: int, kind: int, convert: Converter) -> tuple[Any, int]:
    if kind == _INT:
        return read_int32(data, at)[0], at + 4
    if kind == _BOOL and data[at] <= 1:
        return bool(data[at]), at + 1
    if kind == _OBJECT_ID:
        return convert("$oid", data[at : at + 12].hex()), at + 12
    if kind in (_NULL, _UNDEFINED, _MIN_KEY, _MAX_KEY):
        return None, at
    if kind in (_LONG, _DATE, _TIMESTAMP):
        tag = {_LONG: "$numberLong", _DATE: "$date", _TIMESTAMP: "$timestamp"}[kind]
        return convert(tag, _read_int64(data, at)[0]), at + 8
    if kind == _DOUBLE:
        number = _read_double(data, at)[0]
        return (
            number
            if math.isfinite(number)
            else convert("$numberDouble", str(Decimal(number)))
        ), at + 8
    if kind in (_CODE, _SYMBOL):
        text, end = _read_string(data, at)
        return convert("$code" if kind == _CODE else "$symbol", text), end
    if kind == _POINTER:
        name, end = _read_string(data, at)
        return {
            "$dbPointer": {
                "$ref": name,
                "$id": convert("$oid", data[end : end + 12].hex()),
            }
        }, end + 12
    if kind == _BINARY and (size := read_int32(data, at)[0]) >= 0:
        return (
            convert("$binary", base64.b64encode(data[at + 5 : at + 5 + size]).decode()),
            at + 5 + size,
        )
    if kind == _REGEX:
        end = data.index(0, data.index(0, at) + 1)
        return (
            convert("$regex", "/" + data[at:end].decode().replace("\0", "/")),
            end + 1,
        )
    if kind == _DECIMAL:
        return (
            convert(
                "$numberDecimal",
                _decode_decimal128(int.from_bytes(data[at : at + 16], "little")),
            ),
            at + 16,
        )
    raise ValueError(f"not a value of type {kind:#04x}")


def _decode_decimal128(bits: int) -> str:
    sign = "-" * (bits >> 127)
    if bits >> 125 & 0b11 == 0b11:
        return {0b11111: "NaN", 0b11110: f"{sign}Infinity"}.get(
            bits >> 122 & 0b11111, "0"
        )
    return str(
        Decimal(f"{sign}{bits & (1 << 113) - 1}E{(bits >> 113 & 0x3FFF) - 6176}")
    )
