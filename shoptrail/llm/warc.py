"""Read and write WARC 1.1 archives, deduplicating identical payloads with revisit records.

A *capture* is a row with ``page_id``, ``url``, ``captured_at``, ``http_head`` and ``payload``. Only headers are
shuffled to identify revisits. All file I/O goes through Spark, so any Spark-supported storage works and task
retries do not produce duplicate output.
"""

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    md5,
    raise_error,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    upper,
    when,
)

from shoptrail.llm.batches import TEXT_BATCH_BYTES, Batches
from shoptrail.operators.skew import skew_join, split_by_bitmap
from shoptrail.workspace import materialize

MAX_RECORDS_PER_FILE = 10_000

_CRLF = "\r\n"
_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: %d{_CRLF}{_CRLF}"
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/.*?\n\r?\n", re.DOTALL)

# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_READ_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "page_id": _PAGE_ID_FIELD,
    "url": "WARC-Target-URI",
    "captured_at": "WARC-Date",
    "stated_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
}


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert rows with ``page_id``, ``url`` and ``html`` to captures. ``captured_at`` defaults to now.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null.
    """
    payload = coalesce("html", lit("")).cast("binary")
    return pages.select(
        col("page_id").cast("bigint"),
        "url",
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("captured_at"),
        format_string(_HTTP_HEADER_TEMPLATE, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame, path: str, least_bytes: int = 0, compression: str = "none"
) -> None:
    """Write one record per capture, with newly generated WARC headers, to part files in the new directory ``path``.

    Identical payloads of at least ``least_bytes`` are deduplicated: the capture with the largest ``page_id`` is
    written as a response and the rest as revisits. Null IDs rank lowest, and ties go to the latest timestamp, then
    the greatest URL. Captures that match on all of these are treated as the same capture and written the same way.
    A null URL is written as ``about:blank``, and whitespace in URLs is percent-encoded. Setting ``compression`` to
    ``gzip`` compresses whole files rather than individual records.
    """
    url = coalesce("url", lit("about:blank"))
    for char in "\r\n\t ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    captures = captures.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        coalesce("captured_at", lit("1970-01-01T00:00:00Z")).alias("captured_at"),
        *[coalesce(name, lit(b"")).alias(name) for name in ("http_head", "payload")],
    ).withColumns(
        {"sha1": sha1("payload"), "capture": struct("page_id", "captured_at", "url")}
    )

    headers = materialize(
        captures.where(length("payload") >= least_bytes).drop("payload"), "warc-headers"
    )
    digest_groups = headers.groupBy("sha1").agg(
        F.max("capture").alias("original"), count("*").alias("captures")
    )
    duplicate_groups = materialize(
        digest_groups.where("captures > 1"), "warc-originals"
    )
    with_originals = skew_join(headers, duplicate_groups, ["sha1"], "captures")
    revisits = materialize(with_originals.where("capture != original"), "revisits")
    candidates, non_candidates = split_by_bitmap(captures, revisits.select("page_id"))
    responses = non_candidates.unionByName(
        candidates.join(revisits, ["capture", "sha1"], "left_anti")
    )

    revisit_headers = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original", path),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": col("original.captured_at"),
    }
    records = _serialize_records(
        responses.withColumn("block", concat("http_head", "payload")),
        "response",
        path,
        {},
    ).union(
        _serialize_records(
            revisits.withColumn("block", col("http_head")),
            "revisit",
            path,
            revisit_headers,
        )
    )
    # The text writer passes bytes through unchanged, and lineSep supplies the WARC record terminator.
    records.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).text(
        path, compression, lineSep=_CRLF * 2
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all plain or gzipped WARC files in ``path``, failing on corrupt files.

    Returns the capture columns plus ``record_type``, ``record_id``, ``original_record_id`` (the record a revisit
    refers to) and ``payload_digest``. The digest is an unprefixed Base32 SHA-1, read from the header for revisits
    and computed from the payload otherwise.
    """
    schema = pa.schema(
        dict.fromkeys(_READ_FIELDS, pa.string())
        | {"http_head": pa.binary(), "payload": pa.binary()}
    )

    def parse_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            for file_name, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _parse_records(content.as_py(), file_name):
                    buffer.append(record)
                    buffer_bytes += len(record["payload"]) + 1000
                    if buffer_bytes >= TEXT_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(
        parse_files, ", ".join(f"{field.name} {field.type}" for field in schema)
    )
    header_digest = upper(substring_index("stated_digest", ":", -1))
    digest = when(col("record_type") == "revisit", header_digest).otherwise(
        _hex_to_base32("sha1")
    )
    return (
        records.withColumns(
            {"page_id": col("page_id").try_cast("bigint"), "sha1": sha1("payload")}
        )
        .withColumn("payload_digest", digest)
        .drop("stated_digest", "sha1")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the header fields of each response and revisit, with the full payload size as ``payload_bytes``.

    Revisits are joined to responses on the payload digest, using the largest ``page_id`` if several match.
    ``refers_to`` and ``original_record_id`` hold that response's page ID and record ID. All three columns are
    null for unmatched revisits.
    """
    capture_records = records.where(col("record_type").isin("response", "revisit"))
    columns = (
        "page_id",
        "url",
        "captured_at",
        "record_type",
        "record_id",
        "payload_digest",
    )
    headers = materialize(
        capture_records.select(
            *columns, length("payload").cast("bigint").alias("bytes")
        ),
        "warc-headers",
    )
    is_revisit = col("record_type") == "revisit"
    resolved = skew_join(
        headers,
        _find_original_responses(headers, "bytes"),
        ["payload_digest"],
        "records",
        "left",
    )
    return resolved.select(
        *columns,
        when(is_revisit, col("original.bytes"))
        .otherwise(col("bytes"))
        .alias("payload_bytes"),
        when(is_revisit, col("original.page_id")).alias("refers_to"),
        when(is_revisit, col("original.record_id")).alias("original_record_id"),
    )


def restore_captures(records: DataFrame) -> DataFrame:
    """Reconstruct captures with their full payloads from response and revisit records.

    Writing the result merges the source archives and deduplicates payloads across them. Fails if a revisit
    has no response with a matching payload digest.
    """
    capture_records = records.where(col("record_type").isin("response", "revisit"))
    capture_records = materialize(capture_records, "warc-records")
    revisits = capture_records.where("record_type = 'revisit'").drop("payload")
    missing_payload_error = raise_error(
        concat(lit("No response holds the payload of "), "record_id")
    )
    restored = skew_join(
        revisits,
        _find_original_responses(capture_records, "payload"),
        ["payload_digest"],
        "records",
        "left",
    )
    restored = restored.withColumn(
        "payload", coalesce("original.payload", missing_payload_error)
    )
    columns = ("page_id", "url", "captured_at", "http_head", "payload")
    return (
        capture_records.where("record_type = 'response'")
        .select(*columns)
        .union(restored.select(*columns))
    )


def _find_original_responses(records: DataFrame, value_col: str) -> DataFrame:
    """Return the ``original`` response, including ``value_col``, for each digest shared by multiple records."""
    response = when(
        col("record_type") == "response", struct("page_id", "record_id", value_col)
    )
    digests = records.groupBy("payload_digest").agg(
        F.max(response).alias("original"), count("*").alias("records")
    )
    return materialize(digests.where("records > 1"), "warc-originals")


def _hex_to_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every ten hex digits to eight Base32 digits."""
    chunks = [
        lpad(conv(substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(capture_col: str, path: str) -> Column:
    """Build a name-based UUID that differs per output path and is stable across task retries."""
    name_hash = md5(concat(lit(path), to_json(capture_col), "sha1"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_records(
    captures: DataFrame, record_type: str, path: str, extra_headers: dict[str, Column]
) -> DataFrame:
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": _record_id("capture", path),
        "WARC-Date": col("captured_at"),
        "WARC-Target-URI": col("url"),
        **extra_headers,
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Block-Digest": concat(lit("sha1:"), _hex_to_base32("block_sha1")),
        _PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length("block").cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    header = concat_ws(_CRLF, lit("WARC/1.1"), *lines, lit(_CRLF))
    return captures.withColumn("block_sha1", sha1("block")).select(
        concat(header, col("block").cast("string"))
    )


def _parse_records(content: bytes, file_name: str) -> Iterator[dict]:
    """Parse records framed by Content-Length, so payloads may contain arbitrary bytes, including WARC records."""
    stream: BinaryIO = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while version := stream.readline():
        fields, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip("\r\n"):
            if line[0] in " \t":
                value = f"{fields.get(name, '')} {line.lstrip()}"
            else:
                name, _, value = line.partition(":")
                name = name.lower()
            fields[name] = value.strip(" \t\r\n")
        content_length = fields.get("content-length", "")
        if not (version.startswith(b"WARC/") and content_length.isdecimal()):
            raise ValueError(
                f"{file_name} has no WARC header where one is due, before byte {stream.tell()}"
            )
        block = stream.read(int(content_length))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"{file_name} has a record that is cut off or longer than stated, at byte {stream.tell()}"
            )
        http_match = fields.get("content-type", "").startswith(
            "application/http"
        ) and _HTTP_HEADER_PATTERN.match(block)
        payload_offset = http_match.end() if http_match else 0
        record = {
            column: fields.get(field.lower()) for column, field in _READ_FIELDS.items()
        }
        yield record | {
            "http_head": block[:payload_offset],
            "payload": block[payload_offset:],
        }
