"""A BSON encoder, and a deliberately simple sequential decoder used as a reference for the distributed reader."""

import io
import struct
from dataclasses import dataclass
from datetime import datetime, timedelta


@dataclass(frozen=True)
class ObjectId:
    digits: str


@dataclass(frozen=True)
class Long:
    number: int


@dataclass(frozen=True)
class RawValue:
    """A BSON value represented by its type code and encoded bytes."""

    kind: int
    body: bytes


_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)


def encode(*documents):
    return b"".join(_encode_document(document.items()) for document in documents)


def _encode_document(fields):
    body = b""
    for name, value in fields:
        raw = _encode_value(value)
        body += bytes([raw.kind]) + str(name).encode() + b"\0" + raw.body
    return struct.pack("<i", len(body) + 5) + body + b"\0"


def _encode_value(value):
    match value:
        case RawValue():
            return value
        case None:
            return RawValue(0x0A, b"")
        case bool():
            return RawValue(0x08, bytes([value]))
        case int() if -(2**31) <= value < 2**31:
            return RawValue(0x10, struct.pack("<i", value))
        case int(number) | Long(number):
            return RawValue(0x12, struct.pack("<q", number))
        case float():
            return RawValue(0x01, struct.pack("<d", value))
        case str():
            return RawValue(
                0x02,
                struct.pack("<i", len(value.encode()) + 1) + value.encode() + b"\0",
            )
        case dict():
            return RawValue(0x03, _encode_document(value.items()))
        case list():
            return RawValue(0x04, _encode_document(enumerate(value)))
        case ObjectId(digits):
            return RawValue(0x07, bytes.fromhex(digits))
        case datetime():
            return RawValue(0x09, struct.pack("<q", (value - _EPOCH) // _MILLISECOND))


def decode(content):
    """Return ``(offset, length, document)`` for each document, stopping at the first corrupt one."""
    stream, decoded = io.BytesIO(content or b""), []
    try:
        while True:
            offset = stream.tell()
            document = _read_document(stream)
            decoded.append((offset, stream.tell() - offset, document))
    except (ValueError, KeyError):
        return decoded


def _read_exact(stream, size):
    data = stream.read(size)
    if len(data) != size:
        raise ValueError("cut off")
    return data


def _read_number(stream, fmt):
    return struct.unpack(fmt, _read_exact(stream, struct.calcsize(fmt)))[0]


def _read_null_terminated(stream, size):
    data = _read_exact(stream, size)
    if not data.endswith(b"\0"):
        raise ValueError("no closing zero")
    return data[:-1]


def _decode_datetime(millis):
    try:
        return _EPOCH + millis * _MILLISECOND
    except OverflowError:
        return RawValue(0x09, struct.pack("<q", millis))


def _read_cstring(stream):
    return b"".join(iter(lambda: _read_exact(stream, 1), b"\0")).decode()


def _read_scoped_code(body):
    code = _read_null_terminated(body, _read_number(body, "<i")).decode()
    scope = _read_document(body)
    if body.read(1):
        raise ValueError("bytes behind the scope")
    return code, scope


def _read_document(stream):
    body = io.BytesIO(_read_null_terminated(stream, _read_number(stream, "<i") - 4))
    readers = {
        0x01: lambda: _read_number(body, "<d"),
        0x02: lambda: _read_null_terminated(body, _read_number(body, "<i")).decode(),
        0x03: lambda: _read_document(body),
        0x04: lambda: list(_read_document(body).values()),
        0x07: lambda: ObjectId(_read_exact(body, 12).hex()),
        0x08: lambda: {0: False, 1: True}[_read_number(body, "B")],
        0x09: lambda: _decode_datetime(_read_number(body, "<q")),
        0x0A: lambda: None,
        0x10: lambda: _read_number(body, "<i"),
        0x12: lambda: Long(_read_number(body, "<q")),
        0x05: lambda: RawValue(0x05, _read_exact(body, _read_number(body, "<I") + 1)),
        0x0B: lambda: (_read_cstring(body), _read_cstring(body)),
        0x0C: lambda: (readers[0x02](), _read_exact(body, 12)),
        0x0F: lambda: _read_scoped_code(
            io.BytesIO(_read_exact(body, _read_number(body, "<i") - 4))
        ),
        **dict.fromkeys((0x0D, 0x0E), lambda: readers[0x02]()),
        **dict.fromkeys((0x06, 0x7F, 0xFF), lambda: None),
        0x11: lambda: _read_exact(body, 8),
        0x13: lambda: _read_exact(body, 16),
    }
    document = {}
    while type_byte := body.read(1):
        name = _read_cstring(body)
        document[name] = readers[type_byte[0]]()
    return document


def is_valid_bson(content):
    return bool(content) and sum(length for _, length, _ in decode(content)) == len(
        content
    )


def to_json_value(value):
    """Convert a decoded BSON value to its expected form in exported JSON."""
    match value:
        case dict():
            return {name: to_json_value(child) for name, child in value.items()}
        case list():
            return [to_json_value(child) for child in value]
        case ObjectId(primitive) | Long(primitive):
            return primitive
        case datetime():
            return value.isoformat()
    return value


def bson_type_name(value):
    names = {
        str: "string",
        bool: "bool",
        type(None): "null",
        list: "array",
        ObjectId: "objectId",
        datetime: "date",
    }
    return (names | {dict: "object", int: "int", Long: "long", float: "double"})[
        type(value)
    ]
