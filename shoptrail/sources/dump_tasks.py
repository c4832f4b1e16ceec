"""Executor-side steps for processing dump files. :mod:`shoptrail.sources.dumps` orchestrates them.

Each step takes one row as a dict and yields rows as dicts. File access goes through Arrow
filesystems, because Python tasks cannot use the Hadoop FileSystem API.
"""

import json
import re
from collections.abc import Callable, Container, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from typing import Any

import pyarrow as pa
import pyarrow.fs

from shoptrail.sources import bson

Row = dict[str, Any]
Step = Callable[[Row], Iterable[Row]]
FileStep = Callable[[Row, Iterable[bytes]], Row]
CellStep = Callable[[Row, Iterator[bytes]], Iterable[Row]]

# Sentinel `first_doc_no` for a span after an invalid length prefix, where document boundaries are unknown.
UNFRAMED = -1

_LOOK_AHEAD_BYTES = 256 << 10
_DOCUMENTS_TO_CONFIRM_BOUNDARY = 3
_ROWS_PER_BATCH = 2048
_FILE_BYTES_PER_BATCH = 8 << 20

# After a null terminator: a length prefix below 16 MiB, then the first field's type byte or a terminator.
_DOCUMENT_START_PATTERN = re.compile(rb"(?<=\x00)(?=...\x00[\x00-\x13])", re.DOTALL)

_to_json = json.JSONEncoder(
    ensure_ascii=False, separators=(",", ":"), default=str
).encode


def on_batches(
    step: Step, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply a step to each row of the Arrow batches."""
    return _to_record_batches(
        (result for row in _rows(batches) for result in step(row)), schema
    )


def on_cells(
    step: CellStep, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply a step to each row and its ``content`` chunks, which continue in the next ``more_pieces`` rows."""
    rows = _rows(batches)

    def iter_chunks(first_row: Row) -> Iterator[bytes]:
        return (
            row["content"]
            for row in chain([first_row], islice(rows, first_row["more_pieces"]))
        )

    return _to_record_batches(
        (
            result
            for row in rows
            for result in step(row | {"content": None}, iter_chunks(row))
        ),
        schema,
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing on row count or on buffered ``content`` size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("content") or b"")
        if len(buffer) == _ROWS_PER_BATCH or buffered_bytes > _FILE_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def on_files(
    step: FileStep, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply a step to each file's first row and a stream of its parts' bytes. Input must be sorted by file and part."""
    for _, parts in groupby(_rows(batches), lambda row: row["file_id"]):
        first = next(parts)
        yield pa.RecordBatch.from_pylist(
            [step(first, (part["content"] for part in chain([first], parts)))], schema
        )


def digest_parts(row: Row, contents: Iterable[bytes]) -> Row:
    """Compute the SHA-256 digest of a file from its parts."""
    digest = sha256()
    for content in contents:
        digest.update(content)
    return {"file_id": row["file_id"], "sha256": digest.hexdigest()}


def list_files(row: Row) -> Iterator[Row]:
    """List a single file, or a folder's immediate ``*.bson`` files and subfolders. A missing file has a null size."""
    location = row["location"].rstrip("/")
    filesystem, path = _resolve_filesystem(location)
    entries = [filesystem.get_file_info(path)]
    if entries[0].type == pyarrow.fs.FileType.Directory:
        children = filesystem.get_file_info(pyarrow.fs.FileSelector(path))
        entries = [
            entry
            for entry in children
            if not entry.is_file or entry.extension == "bson"
        ]
    for entry in entries:
        url = location + entry.path.removeprefix(path)
        is_folder = entry.type == pyarrow.fs.FileType.Directory
        yield {
            "location": url,
            "size_bytes": entry.size,
            "modified_at": entry.mtime,
            "is_folder": is_folder,
        }


def write_file(row: Row) -> Iterator[Row]:
    """Write an archived file to its location, unless its content is null. Retries are idempotent."""
    yield write_parts(row, [row["content"]])


def write_parts(row: Row, contents: Iterable[bytes]) -> Row:
    """Like :func:`write_file`, for a multipart file."""
    filesystem, path = _resolve_filesystem(row["location"])
    if row["content"] is not None:
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path, compression=None) as file:
            for content in contents:
                file.write(content)
    return row | {"content": None, "size_bytes": filesystem.get_file_info(path).size}


def open_archived(
    span_bytes: int, step: Step, row: Row, pieces: Iterator[bytes]
) -> Iterator[Row]:
    """Yield an archived file's metadata row (no ``span_start``), then the output of ``step`` for its content.

    A file larger than ``span_bytes`` is instead split into document-aligned spans, using only length prefixes.
    Parts of a multipart file are handled the same way, but only the first part yields the metadata row.
    The row's ``cell_bytes`` bytes are streamed from ``pieces`` and buffered only until their span is complete.
    """
    size = row["cell_bytes"]
    offset = row.get("part_start") or 0
    if not offset:
        yield row | {
            "size_bytes": None if size is None else row.get("file_bytes") or size
        }
    start, first_doc_no, buffer = 0, row.get("part_doc_no") or 0, bytearray()

    def peek(num_bytes: int) -> bytes:
        while len(buffer) < min(num_bytes, size - start):
            buffer.extend(next(pieces))
        return bytes(memoryview(buffer)[:num_bytes])

    while start < (size or 0):
        if size <= span_bytes:
            yield from step(
                row
                | {
                    "span_start": offset,
                    "first_doc_no": first_doc_no,
                    "content": peek(size),
                }
            )
            return
        length = span_bytes
        doc_count = 0
        has_invalid_length = True
        if first_doc_no != UNFRAMED:
            data = peek(span_bytes + bson.MIN_DOCUMENT_BYTES)
            length, doc_count, has_invalid_length = _scan_length_prefixes(
                data, 0, span_bytes, size - start
            )
        if length:
            yield row | {
                "span_start": offset + start,
                "first_doc_no": first_doc_no,
                "content": peek(length),
            }
        del buffer[:length]
        start, first_doc_no = start + length, (
            UNFRAMED if has_invalid_length else first_doc_no + doc_count
        )


def frame_block(row: Row) -> Iterator[Row]:
    """Scan the length prefixes of the documents that start in a block, from ``span_start`` or a guessed offset."""
    base = max(row["block_start"] - 1, 0)
    stop = row["block_end"] - base
    size = row["size_bytes"] - base
    data = _read_range(
        row["location"],
        base,
        min(row["block_end"] + _LOOK_AHEAD_BYTES, row["size_bytes"]),
    )
    start = (
        _guess_document_start(data, stop, size)
        if row["span_start"] is None
        else row["span_start"] - base
    )
    if start is None:
        yield row
    else:
        end, doc_count, has_invalid_length = _scan_length_prefixes(
            data, start, stop, size
        )
        yield row | {
            "span_start": base + start,
            "span_end": base + end,
            "framed": doc_count,
            "broken": has_invalid_length,
        }


def decode_span(
    convert: bson.Converter,
    wanted: Container[str] | None,
    render: Callable[[Row], Row] | None,
    span: Row,
) -> Iterator[Row]:
    """Yield a row per document before the span's first corrupt one, then a summary row without ``doc_no``."""
    if span["first_doc_no"] == UNFRAMED:
        return
    start = span["span_start"]
    data = _read_span_bytes(span)
    metadata = {
        "file_id": span["file_id"],
        "modified_at": span["modified_at"],
        "span_start": start,
    }
    offset = doc_count = 0
    while offset < len(data) and (
        parsed := bson.read_document(data, offset, convert, wanted)
    ):
        document, end = parsed
        if render:
            position = {
                "doc_no": span["first_doc_no"] + doc_count,
                "byte_offset": start + offset,
                "byte_length": end - offset,
            }
            yield metadata | position | render(document)
        offset, doc_count = end, doc_count + 1
    yield metadata | {
        "span_documents": doc_count,
        "span_good_bytes": offset,
        "span_damaged": offset < len(data),
    }


def repair_span(span: Row) -> Iterator[Row]:
    """Yield a row with ``byte_offset`` per unrecoverable byte range, then one with the span's valid documents."""
    start = span["span_start"]
    data = _read_span_bytes(span)
    metadata = {
        "file_id": span["file_id"],
        "modified_at": span["modified_at"],
        "span_start": start,
    }
    valid_docs, offset = [], 0
    while offset < len(data):
        end, _, has_invalid_length = _scan_length_prefixes(
            data, offset, offset + 1, len(data)
        )
        if has_invalid_length or span["first_doc_no"] == UNFRAMED:
            yield metadata | {
                "byte_offset": start + offset,
                "content": data[offset:],
                "pieces": 0,
            }
            break
        if bson.read_document(data, offset, readable, ()):
            valid_docs.append(data[offset:end])
        else:
            yield metadata | {
                "byte_offset": start + offset,
                "content": data[offset:end],
                "pieces": 1,
            }
        offset = end
    yield metadata | {"content": b"".join(valid_docs), "pieces": len(valid_docs)}


class _Date:
    """A date that keeps its epoch milliseconds for comparison and serializes to an ISO string in JSON."""

    def __init__(self, epoch_millis: int):
        self.epoch_millis = epoch_millis

    def __str__(self) -> str:
        return bson.iso_date(self.epoch_millis)


def readable(tag: str, value: Any) -> Any:
    """Render ObjectIds and dates as strings and longs as numbers. Types that events do not use keep their tag."""
    if tag == "$date":
        return _Date(value)
    return value if tag in ("$oid", "$numberLong") else tagged(tag, value)


def tagged(tag: str, value: Any) -> Any:
    """Convert a value to Extended JSON, preserving its BSON type."""
    return {tag: bson.iso_date(value) if tag == "$date" else str(value)}


def whole_document(document: Row) -> Row:
    """Serialize all fields of a document to JSON."""
    return {"doc_json": _to_json(document)}


def described_document(document: Row) -> Row:
    """Serialize a document decoded with :func:`readable` to JSON, adding its field count, ID and latest date."""
    event_id = document.get("_id")
    dates = [
        value.epoch_millis for value in document.values() if isinstance(value, _Date)
    ]
    return whole_document(document) | {
        "field_count": len(document),
        "event_id": event_id if isinstance(event_id, str) else None,
        "latest_date": bson.iso_date(max(dates)) if dates else None,
    }


def _scan_length_prefixes(
    data: bytes, at: int, stop: int, size: int
) -> tuple[int, int, bool]:
    """Skip documents up to ``stop``. Return the end offset, document count and whether an invalid length was hit."""
    doc_count = 0
    stop = min(stop, size)
    while at < stop:
        length = bson.read_int32(data, at)[0] if at + 4 <= size else 0
        if not bson.MIN_DOCUMENT_BYTES <= length <= size - at:
            return at, doc_count, True
        at, doc_count = at + length, doc_count + 1
    return at, doc_count, False


def _guess_document_start(data: bytes, stop: int, size: int) -> int | None:
    """Return the first offset that starts several consecutive valid documents, or a valid run to the end of file."""
    for candidate in _DOCUMENT_START_PATTERN.finditer(
        data, 0, stop + bson.MIN_DOCUMENT_BYTES
    ):
        offset, valid_count = candidate.start(), 0
        while parsed := bson.read_document(data, offset, readable, ()):
            offset, valid_count = parsed[1], valid_count + 1
            if valid_count == _DOCUMENTS_TO_CONFIRM_BOUNDARY or offset == size:
                return candidate.start()
    return None


def _read_span_bytes(span: Row) -> bytes:
    return (
        span["content"]
        if "content" in span
        else _read_range(span["location"], span["span_start"], span["span_end"])
    )


def _read_range(location: str, start: int, end: int) -> bytes:
    filesystem, path = _resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        return file.read_at(end - start, start)


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if location.startswith(("/", "file:")):
        return pyarrow.fs.LocalFileSystem(), "/" + location.removeprefix(
            "file:"
        ).lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
