"""Tests for writing, reading and merging WARC archives."""

import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from shoptrail.llm.queries import archived_pages
from shoptrail.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    restore_captures,
    write_archives,
)
from tests.llm.support import read_parquet_rows, table
from tests.support.results import normalize_and_sort_rows, records, rows

PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
NESTED_WARC_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def round_trip_warc(spark, output_dir, pages, **options):
    write_archives(
        pages_to_captures(
            table(spark, PAGE_COLUMNS, pages), datetime(2024, 5, 1, tzinfo=UTC)
        ),
        str(output_dir),
        **options,
    )
    return read_archives(spark, str(output_dir))


def summarize_records(warc_df):
    return rows(
        resolve_revisits(warc_df).select(
            "page_id", "payload_bytes", "record_type", "refers_to"
        )
    )


def test_archived_pages_returns_every_page(spark, corpus):
    payloads = {
        page_id: html.encode()
        for page_id, html in sorted(
            read_parquet_rows(corpus, "pages", "page_id", "html")
        )
    }
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    assert rows(archived_pages(spark, corpus)) == [
        (page_id, len(payload), digest(payload), *type_and_ref)
        for page_id, payload in payloads.items()
        for type_and_ref in [
            (
                ("response", None)
                if max_id_by_payload[payload] == page_id
                else ("revisit", max_id_by_payload[payload])
            )
        ]
    ]


@pytest.mark.usefixtures("many_tasks")
def test_round_trip_preserves_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path
):
    pages = [
        (1, "http://a.example/x y\r\nEvil: 1", NESTED_WARC_PAYLOAD),
        (9, "http://b.example/", NESTED_WARC_PAYLOAD),
        (None, None, NESTED_WARC_PAYLOAD),
    ]
    pages += [
        (2, None, None),
        (3, "", ""),
        (4, "u", "x" * 3_000_000),
        (5, "u", "twice"),
        (5, "u", "twice"),
    ]
    warc_df = round_trip_warc(spark, tmp_path / "warc", pages)
    size = len(NESTED_WARC_PAYLOAD.encode())
    assert summarize_records(warc_df) == [
        *[
            (1, size, "revisit", 9),
            (2, 0, "revisit", 3),
            (3, 0, "response", None),
            (4, 3_000_000, "response", None),
        ],
        *[
            (5, 5, "response", None),
            (5, 5, "response", None),
            (9, size, "response", None),
            (None, size, "revisit", 9),
        ],
    ]
    restored = rows(restore_captures(warc_df).select("page_id", "payload"))
    assert restored == normalize_and_sort_rows(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )
    by_page = {record["page_id"]: record for record in records(warc_df)}
    assert (
        by_page[1]["url"] == "http://a.example/x%20y%0D%0AEvil:%201"
        and by_page[1]["payload"] == b""
    )
    assert (
        by_page[1]["original_record_id"]
        == by_page[9]["record_id"]
        != by_page[1]["record_id"]
    )
    assert (
        by_page[1]["payload_digest"]
        == by_page[9]["payload_digest"]
        == digest(NESTED_WARC_PAYLOAD.encode())
    )
    warc_bytes = b"".join(
        part.read_bytes() for part in (tmp_path / "warc").glob("part-*")
    )
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\n")
        and warc_bytes.count(NESTED_WARC_PAYLOAD.encode()) == 1
    )


def test_merge_resolves_revisits_across_archives(spark, tmp_path):
    first_df = round_trip_warc(
        spark,
        tmp_path / "a",
        [(1, "u", "same"), (2, "u", "same"), (3, "u", "s")],
        compression="gzip",
    )
    second_df = round_trip_warc(
        spark, tmp_path / "b", [(7, "u", "same"), (8, "u", "s")]
    )
    write_archives(
        restore_captures(first_df.union(second_df)),
        str(tmp_path / "both"),
        least_bytes=2,
    )
    merged_df = read_archives(spark, str(tmp_path / "both"))
    assert [row[::3] for row in summarize_records(merged_df)] == [
        (1, 7),
        (2, 7),
        (3, None),
        (7, None),
        (8, None),
    ]
    assert not set(rows(merged_df.select("record_id"))) & set(
        rows(second_df.select("record_id"))
    )


def test_reads_third_party_archives_and_raises_on_truncated_file(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    orphan_revisit = b"WARC/1.0\r\nWARC-Type:\r\n revisit\r\nWARC-Payload-Digest: sha1:abc\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(warcinfo) + gzip.compress(orphan_revisit)
    )
    assert summarize_records(read_archives(spark, str(tmp_path))) == [
        (None, None, "revisit", None)
    ]
    # This file is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(warcinfo[:-5])
    with pytest.raises(PythonException, match="cut.warc"):
        read_archives(spark, str(tmp_path)).collect()
