"""Tests for BSON dump processing against a sequential reference reader. All corruption here is deliberate."""

import json
import struct
import sys
import tracemalloc
from collections import Counter
from datetime import datetime
from hashlib import sha256
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, udf

from shoptrail.functions.rules import EVENT_RULES
from shoptrail.plans.exports.dumps import dumps_to_json, export_behaviour_from_dumps
from shoptrail.plans.loading.dumps import restore_dumps_into_store
from shoptrail.plans.quality.dumps import dump_file_audit, dump_rule_violations
from shoptrail.plans.quality.repair import repair, repair_dumps
from shoptrail.schemas import BEHAVIOUR_SCALARS
from shoptrail.sources import dump_tasks, dumps
from shoptrail.sources.bson import iso_date, read_document
from shoptrail.sources.datasets import read_dump_archive
from shoptrail.sources.dumps import (
    READABLE_JSON,
    DumpScan,
    open_archived_dumps,
    open_dumps,
    open_dump_files,
    unpack_archive,
)
from tests.support.bson_files import (
    Long,
    ObjectId,
    RawValue,
    decode,
    encode,
    is_valid_bson,
    to_json_value,
    bson_type_name,
)
from tests.support.results import (
    normalize_and_sort_rows,
    read_json_lines,
    records,
    rows,
)
from tests.support.shop import (
    make_dump_file,
    make_event,
    create_dataset_df,
    read_dataset_rows,
)

SAMPLE_DOCUMENT = {
    "_id": ObjectId("ab" * 12),
    "a": [1, Long(2), 1.5, None, True],
    "é": {"at": datetime(2024, 1, 31), "s": "x"},
}


def find_schema_violations(document, rules=EVENT_RULES, path=""):
    for name, rule in rules.items():
        if name not in document:
            yield from [(path + name, "missing", None)] * rule.required
        elif bson_type_name(document[name]) not in rule.types:
            yield path + name, "type", bson_type_name(document[name])
        elif rule.elements:
            for index, element in enumerate(document[name] or []):
                if isinstance(element, dict):
                    yield from find_schema_violations(
                        element, rule.elements, f"{path}{name}[{index}]."
                    )
                else:
                    yield f"{path}{name}[{index}]", "type", bson_type_name(element)


def intact_documents(shop):
    """Return ``(file_id, doc_no, document)`` for each document in the valid files, oldest file first."""
    files = sorted(
        read_dataset_rows(shop, "dump_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    )
    return [
        (file["file_id"], doc_no, document)
        for file in files
        if is_valid_bson(file["content"])
        for doc_no, (_, _, document) in enumerate(decode(file["content"]))
    ]


def expected_audit(files):
    def audit_file(file_id, content):
        status = (
            "missing"
            if content is None
            else (
                "empty"
                if not content
                else "ok" if is_valid_bson(content) else "damaged"
            )
        )
        lengths = [length for _, length, _ in decode(content)]
        return (
            file_id,
            status,
            None if content is None else len(content),
            len(lengths),
            sum(lengths),
        )

    return normalize_and_sort_rows(
        audit_file(file["file_id"], file["content"]) for file in files
    )


def expected_document_offsets(files):
    return sorted(
        (file["file_id"], doc_no, offset, length)
        for file in files
        for doc_no, (offset, length, _) in enumerate(decode(file["content"]))
    )


def assert_matches_sequential_read(source, files):
    scan = DumpScan(source, READABLE_JSON)
    assert rows(scan.audit().drop("file_path")) == expected_audit(files)
    offsets_df = scan.salvaged_documents().select(
        "file_id", "doc_no", "byte_offset", "byte_length"
    )
    assert rows(offsets_df) == expected_document_offsets(files)


@settings(max_examples=2000, database=None, derandomize=True)
@given(
    st.integers(0, len(encode(SAMPLE_DOCUMENT)) - 1),
    st.sampled_from([*range(0x15), 0x20, 0x7F, 0x80, 0xFE, 0xFF]),
)
def test_single_byte_corruption_detection_matches_sequential_reader(offset, byte):
    data = bytearray(encode(SAMPLE_DOCUMENT))
    data[offset] = byte
    assert bool(read_document(bytes(data), 0, dump_tasks.readable)) == bool(
        decode(bytes(data))
    )


def test_reads_bson_types_not_used_by_events():
    document = {
        "binary": RawValue(0x05, struct.pack("<i", 2) + b"\0hi"),
        "regex": RawValue(0x0B, b"^a\0i\0"),
        "decimal": RawValue(
            0x13, (1 << 127 | (6176 - 2) << 113 | 150).to_bytes(16, "little")
        ),
        "not_a_number": float("nan"),
        "lowest": RawValue(0xFF, b""),
    }
    assert read_document(encode(document), 0, dump_tasks.readable)[0] == {
        "binary": {"$binary": "aGk="},
        "regex": {"$regex": "/^a/i"},
        "decimal": {"$numberDecimal": "-1.50"},
        "not_a_number": {"$numberDouble": "NaN"},
        "lowest": None,
    }


def test_reads_deprecated_types_and_deeply_nested_documents():
    text = struct.pack("<i", 2) + b"x\0"
    scope = encode({"a": 1})
    code_with_scope = struct.pack("<i", 4 + len(text + scope)) + text + scope
    data = encode(
        {
            "pointer": RawValue(0x0C, text + bytes(12)),
            "code": RawValue(0x0F, code_with_scope),
            "last": 1,
        }
    )
    assert read_document(data, 0, dump_tasks.readable)[0] == {
        "pointer": {"$dbPointer": {"$ref": "x", "$id": "00" * 12}},
        "code": {"$code": "x", "$scope": {"a": 1}},
        "last": 1,
    }
    for _ in range(5000):
        data = encode({"deep": RawValue(0x03, data), "n": 1})
    assert read_document(data, 0, dump_tasks.readable)[1] == len(data)


def test_unselected_fields_are_validated_but_not_materialized():
    convert = mock.Mock()
    data = encode(SAMPLE_DOCUMENT | {"wanted": {"a": [1]}})
    assert read_document(data, 0, convert, {"wanted"}) == (
        {"wanted": {"a": [1]}},
        len(data),
    )
    assert (
        read_document(data.replace(b"x\0", b"\xff\0"), 0, convert, {"wanted"}) is None
    )
    convert.assert_not_called()


def test_archive_is_read_once_and_only_large_files_are_shuffled(spark):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda content: read_count.add(1) or content, "binary")
    archive_df = create_dataset_df(
        spark,
        "dump_files",
        [
            make_dump_file(1, encode({})),
            make_dump_file(2, encode(*[{}] * 9)),
            make_dump_file(3, None),
        ],
    )
    with mock.patch.object(dumps, "_spread", wraps=dumps._spread) as spread_spy:
        scan = DumpScan(
            open_archived_dumps(
                archive_df.withColumn("content", count_reads_udf("content")),
                span_bytes=20,
            ),
            READABLE_JSON,
        )
        assert (
            scan.audit().count(),
            scan.intact_documents().count(),
            read_count.value,
        ) == (3, 10, 3)
    assert [
        rows(call.args[0].select("file_id").distinct())
        for call in spread_spy.call_args_list
    ] == [[(2,)]]


def repaired(file):
    content = file["content"] or b""
    valid_documents = []
    dropped_count = 0
    offset = 0
    while (
        5
        <= (
            length := int.from_bytes(
                content[offset : offset + 4], "little", signed=True
            )
        )
        <= len(content) - offset
    ):
        document_bytes = content[offset : offset + length]
        offset = offset + length
        if is_valid_bson(document_bytes):
            valid_documents.append(document_bytes)
        else:
            dropped_count += 1
    repaired_content = b"".join(valid_documents)
    return (
        file["file_id"],
        len(valid_documents),
        dropped_count,
        len(content) - len(repaired_content),
        sha256(repaired_content).hexdigest() if valid_documents else None,
    )


def test_repair_keeps_exactly_the_valid_documents(spark, small_shop, request):
    request.addfinalizer(
        lambda limit=sys.getrecursionlimit(): sys.setrecursionlimit(limit)
    )
    sys.setrecursionlimit(5000)
    archives = ("dump_files", "legacy_dumps")
    expected = [
        (name, *repaired(file))
        for name in archives
        for file in read_dataset_rows(small_shop, name)
    ]
    assert rows(repair_dumps(spark, small_shop)) == normalize_and_sort_rows(expected)


@pytest.mark.parametrize("stored", [False, True])
def test_repair_accounts_for_every_byte_and_is_idempotent(
    spark, awkward_shop, tmp_path, stored
):
    archive_df = read_dump_archive(spark, awkward_shop)
    files = read_dataset_rows(awkward_shop, "dump_files")
    corrupt_source = (
        open_dump_files(unpack_archive(archive_df, f"{tmp_path}/d"), 1500)
        if stored
        else open_archived_dumps(archive_df, 900)
    )
    assert rows(
        repair(corrupt_source, f"{tmp_path}/once", f"{tmp_path}/rejects")
    ) == list(map(repaired, files))
    remaining_content = {
        file["file_id"]: bytearray(file["content"] or b"") for file in files
    }
    for file_id, _, offset, rejected_bytes in reversed(
        rows(spark.read.parquet(f"{tmp_path}/rejects/bytes"))
    ):
        assert (
            remaining_content[file_id][offset : offset + len(rejected_bytes)]
            == rejected_bytes
        )
        del remaining_content[file_id][offset : offset + len(rejected_bytes)]
    second_report_df = repair(
        open_dumps(spark, f"archive:{tmp_path}/once"),
        f"{tmp_path}/twice",
        f"{tmp_path}/none",
    )
    assert rows(second_report_df) == [
        repaired(make_dump_file(file_id, bytes(content)))
        for file_id, content in remaining_content.items()
        if content
    ]
    assert (
        second_report_df.where("lost_bytes > 0").isEmpty()
        and len(read_json_lines(tmp_path / "rejects/files")) == 1
    )


@pytest.mark.usefixtures("many_tasks")
def test_large_file_is_repaired_in_parts_that_read_as_one_file(spark, tmp_path):
    # Each synthetic document is followed by a corrupt one with an invalid terminator byte.
    documents = [encode({"_id": f"event-{i}"}) for i in range(200)]
    corrupt_content = b"".join(document + b"\5\0\0\0\1" for document in documents)
    valid_content = b"".join(documents)
    source_df = create_dataset_df(
        spark, "dump_files", [make_dump_file(1, corrupt_content)]
    )
    output_dir = f"{tmp_path}/dump_files.parquet"
    report_df = repair(
        open_archived_dumps(source_df, 300), output_dir, f"{tmp_path}/rejects"
    )
    assert rows(report_df) == [(1, 200, 200, 1000, sha256(valid_content).hexdigest())]
    archive_df = read_dump_archive(spark, str(tmp_path))
    assert archive_df.agg(F.max(F.length("content"))).first()[0] <= 300

    expected = DumpScan(
        open_archived_dumps(
            create_dataset_df(spark, "dump_files", [make_dump_file(1, valid_content)])
        ),
        READABLE_JSON,
    )
    for repaired_source in (
        open_dumps(spark, f"archive:{output_dir}"),
        open_archived_dumps(archive_df, 100),
    ):
        scan = DumpScan(repaired_source, READABLE_JSON)
        assert rows(scan.audit()) == rows(expected.audit())
        assert rows(scan.intact_documents()) == rows(expected.intact_documents())
    assert unpack_archive(archive_df, f"{tmp_path}/files").count() == 1
    assert (tmp_path / "files/1.bson").read_bytes() == valid_content


def test_iso_date_includes_fractional_seconds_only_when_nonzero():
    assert [iso_date(millis) for millis in (0, 1500, -1)] == [
        "1970-01-01T00:00:00",
        "1970-01-01T00:00:01.500000",
        "1969-12-31T23:59:59.999000",
    ]


def test_audit_matches_sequential_read(spark, shop):
    assert rows(dump_file_audit(spark, shop)) == expected_audit(
        read_dataset_rows(shop, "dump_files")
    )


def test_json_conversion_preserves_all_fields(spark, shop):
    files = read_dataset_rows(shop, "dump_files")
    decoded_files = {file["file_id"]: decode(file["content"]) for file in files}
    converted_rows = rows(dumps_to_json(spark, shop))
    assert [row[:4] for row in converted_rows] == expected_document_offsets(files)
    for (
        file_id,
        doc_no,
        _,
        _,
        field_count,
        event_id,
        latest_date,
        doc_json,
    ) in converted_rows:
        document = decoded_files[file_id][doc_no][2]
        dates = [value for value in document.values() if isinstance(value, datetime)]
        assert json.dumps(json.loads(doc_json)) == json.dumps(to_json_value(document))
        assert field_count == len(document)
        assert event_id == (
            to_json_value(document["_id"])
            if isinstance(document.get("_id"), ObjectId | str)
            else None
        )
        assert latest_date == to_json_value(max(dates, default=None))


def test_export_serializes_each_field_according_to_its_type(spark, shop):
    def to_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    def to_export_row(document):
        option = document.get("option")
        option_count = len(option) if isinstance(option, list) else None
        return (
            *(to_text(document.get(name)) for name in BEHAVIOUR_SCALARS),
            option_count,
        )

    expected = Counter(
        to_export_row(to_json_value(document))
        for _, _, document in intact_documents(shop)
    )
    assert Counter(rows(export_behaviour_from_dumps(spark, shop))) == expected


def test_schema_validation_uses_bson_types(spark, shop):
    expected = [
        (*document_key, *violation)
        for *document_key, document in intact_documents(shop)
        for violation in find_schema_violations(document)
    ]
    assert rows(dump_rule_violations(spark, shop)) == normalize_and_sort_rows(expected)


def test_restore_uses_latest_valid_version_of_each_missing_event(spark, shop):
    def summarize_event(file_id, row):
        units = sum(
            entry["amount"] or 0 for entry in row.get("cart_products") or [] if entry
        )
        return (
            row["_id"],
            file_id,
            *map(row.get, ["time_stamp", "collection", "current_url", "device_id"]),
            units,
        )

    valid_documents = [
        (file_id, to_json_value(document))
        for file_id, _, document in intact_documents(shop)
        if not any(find_schema_violations(document))
    ]
    versions = valid_documents + [
        (None, row) for row in read_dataset_rows(shop, "shop_events")
    ]
    expected = {row["_id"]: summarize_event(file_id, row) for file_id, row in versions}
    assert rows(restore_dumps_into_store(spark, shop)) == normalize_and_sort_rows(
        expected.values()
    )


def test_single_document_spans_match_sequential_read(spark, awkward_shop):
    source = open_archived_dumps(read_dump_archive(spark, awkward_shop), span_bytes=1)
    assert_matches_sequential_read(
        source, read_dataset_rows(awkward_shop, "dump_files")
    )


@pytest.mark.parametrize("block_bytes", [97, 1500])
def test_scan_matches_sequential_read_for_any_block_size(
    spark, awkward_shop, tmp_path, block_bytes
):
    listing_df = unpack_archive(read_dump_archive(spark, awkward_shop), str(tmp_path))
    assert_matches_sequential_read(
        open_dump_files(listing_df, block_bytes),
        read_dataset_rows(awkward_shop, "dump_files"),
    )


def test_embedded_dump_does_not_affect_split_boundaries(spark, tmp_path):
    embedded_dump = encode(*[{"n": i} for i in range(40)])
    outer_document = {
        "attachment": RawValue(
            0x05, struct.pack("<i", len(embedded_dump)) + b"\0" + embedded_dump
        )
    }
    archive_df = create_dataset_df(
        spark,
        "dump_files",
        [make_dump_file(1, encode(outer_document, {"n": 1}, outer_document, {"n": 2}))],
    )
    scan = DumpScan(
        open_dump_files(unpack_archive(archive_df, str(tmp_path)), block_bytes=100),
        READABLE_JSON,
    )
    assert rows(scan.audit().select("status", "documents")) == [("ok", 4)]
    assert rows(
        scan.intact_documents().where("byte_length < 20").select("doc_no", "doc_json")
    ) == [
        (1, '{"n":1}'),
        (3, '{"n":2}'),
    ]


def test_archive_scan_handles_documents_spanning_chunks(
    spark, awkward_shop, monkeypatch
):
    monkeypatch.setattr(dumps, "_PIECE_BYTES", 37)
    source = open_archived_dumps(read_dump_archive(spark, awkward_shop), span_bytes=300)
    assert_matches_sequential_read(
        source, read_dataset_rows(awkward_shop, "dump_files")
    )


def test_worker_does_not_load_entire_large_file_into_memory(
    spark, tmp_path, monkeypatch
):
    document = encode({"text": "x" * 50_000})
    num_copies = 1000
    original_open_archived = dump_tasks.open_archived
    content = repeat(
        lit(document).cast("string"), num_copies + col("file_id").cast("int")
    ).cast("binary")
    file_df = spark.range(1).selectExpr(
        "id AS file_id", "'large.bson' AS file_path", "now() AS modified_at"
    )
    file_df.withColumn("content", content).write.parquet(
        f"{tmp_path}/dump_files.parquet"
    )
    peak_bytes = spark.sparkContext.accumulator(0)

    def open_with_memory_tracking(span_bytes, step, row, *chunks):
        tracemalloc.start()
        input_bytes = len(row["content"] or b"")
        yield from original_open_archived(span_bytes, step, row, *chunks)
        peak_bytes.add(input_bytes + tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()

    monkeypatch.setattr(dump_tasks, "open_archived", open_with_memory_tracking)
    audit_df = DumpScan(
        open_archived_dumps(read_dump_archive(spark, str(tmp_path))), dumps.AUDIT_ONLY
    ).audit()
    assert rows(audit_df.select("status", "documents")) == [("ok", num_copies)]
    assert 0 < peak_bytes.value < len(document) * num_copies / 2
