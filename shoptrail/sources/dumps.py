"""Read BSON dump files as DataFrames.

A dump is a sequence of concatenated documents, and one file may hold an entire collection. Files are
therefore split into document-aligned spans, which are decoded independently. One summary row per span
is then used to decide which spans to discard because of corruption earlier in their file.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.schemas import DUMP_ARCHIVE_FIELDS, DUMP_PART_FIELDS, Fields, to_ddl
from shoptrail.sources import bson, dump_tasks
from shoptrail.sources.datasets import read_files
from shoptrail.sources.paths import StoragePath
from shoptrail.workspace import materialize, write_intermediate

# Pickle the step modules by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(bson)
cloudpickle.register_pickle_by_value(dump_tasks)

ARCHIVE_PREFIX = "archive:"
_BYTES_PER_TASK = 256 << 20
_MAX_TASKS = 100_000
_PIECE_BYTES = 2 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_FILE_FIELDS = {"file_id": "bigint", "modified_at": "timestamp"}
_STORAGE_FIELDS = {"location": "string", "size_bytes": "bigint"}
_SPAN_FIELDS = {"span_start": "bigint", "span_end": "bigint"}
_LISTING_FIELDS = {"file_id": "bigint", "file_path": "string", "size_bytes": "bigint"}
_INLINE_SPAN_FIELDS = _FILE_FIELDS | {
    "span_start": "bigint",
    "first_doc_no": "bigint",
    "content": "binary",
}
_SPAN_KEYS = ["file_id", "span_start"]
_BLOCK_FIELDS = {
    "block_start": "bigint",
    "block_end": "bigint",
    "framed": "bigint",
    "broken": "boolean",
}
_POSITION_FIELDS = {"doc_no": "bigint", "byte_offset": "bigint", "byte_length": "int"}
_SUMMARY_FIELDS = {
    "span_documents": "bigint",
    "span_good_bytes": "bigint",
    "span_damaged": "boolean",
}


class Processed(NamedTuple):
    """The file listing (one row per dump file) and the materialized output of a step applied to its spans."""

    files: DataFrame
    rows: DataFrame


# A set of dump files, represented as a function that takes a step and its output schema and applies it to every span.
Dumps = Callable[[dump_tasks.Step, Fields], Processed]


@dataclass(frozen=True)
class DocumentFormat:
    """The output columns and conversion functions for each document, optionally projected to the ``wanted`` fields."""

    convert: bson.Converter
    render: Callable[[dump_tasks.Row], dump_tasks.Row] | None
    fields: Fields = field(default_factory=lambda: {"doc_json": "string"})
    wanted: frozenset[str] | None = None


AUDIT_ONLY = DocumentFormat(dump_tasks.readable, None, {}, frozenset())
EXTENDED_JSON = DocumentFormat(dump_tasks.tagged, dump_tasks.whole_document)
READABLE_JSON = DocumentFormat(
    dump_tasks.readable,
    dump_tasks.described_document,
    {
        "field_count": "int",
        "event_id": "string",
        "latest_date": "string",
        "doc_json": "string",
    },
)


def readable_json_format(names: Sequence[str]) -> DocumentFormat:
    """Return a readable JSON format that includes only the given top-level fields."""
    return DocumentFormat(
        dump_tasks.readable, dump_tasks.whole_document, wanted=frozenset(names)
    )


def open_dumps(spark: SparkSession, location: str) -> Dumps:
    """Open dumps from comma-separated file and folder paths, or from the Parquet archive ``archive:FOLDER``."""
    if location.startswith(ARCHIVE_PREFIX):
        folder = location.removeprefix(ARCHIVE_PREFIX)
        return open_archived_dumps(
            read_files(spark, folder, DUMP_ARCHIVE_FIELDS | DUMP_PART_FIELDS)
        )
    return open_dump_files(list_dump_files(spark, location.split(",")))


def open_archived_dumps(archive: DataFrame, span_bytes: int = 256 << 10) -> Dumps:
    """Open dumps from a table of files or file parts in a single scan. Only rows over ``span_bytes`` are shuffled."""

    @_small_arrow_batches(archive.sparkSession)
    def process(step: dump_tasks.Step, fields: Fields) -> Processed:
        is_span = isnotnull("first_doc_no")
        staged = write_intermediate(
            _apply_in_chunks(
                archive,
                partial(dump_tasks.open_archived, span_bytes, step),
                _LISTING_FIELDS | _INLINE_SPAN_FIELDS | fields,
            ),
            "dump-rows",
            span_bytes=F.sum(when(is_span, length("content"))),
        )
        results = staged.rows.where(isnotnull("span_start") & ~is_span).select(*fields)
        if staged.measures["span_bytes"]:
            spans = _spread(
                staged.rows.where(is_span).select(*_INLINE_SPAN_FIELDS),
                staged.measures["span_bytes"],
                *_SPAN_KEYS,
            )
            results = results.union(
                materialize(_apply_step(spans, step, fields), "dump-rows")
            )
        return Processed(
            staged.rows.where("span_start IS NULL").select(*_LISTING_FIELDS), results
        )

    return process


def _apply_in_chunks(
    archive: DataFrame, step: dump_tasks.CellStep, fields: Fields
) -> DataFrame:
    """Apply a step to ``content``, chunked in the scan task so a Python worker never receives a large file at once."""
    schema = StructType.fromDDL(to_ddl(fields))
    last_chunk_index = f"int(greatest(length(content) - 1, 0) DIV {_PIECE_BYTES})"
    chunks = archive.withColumn(
        "piece", expr(f"explode(sequence(0, {last_chunk_index}))")
    ).selectExpr(
        "* EXCEPT (content, piece)",
        "length(content) AS cell_bytes",
        f"{last_chunk_index} AS more_pieces",
        f"substring(content, piece * {_PIECE_BYTES} + 1, {_PIECE_BYTES}) AS content",
    )
    return chunks.mapInArrow(
        partial(dump_tasks.on_cells, step, to_arrow_schema(schema)), schema
    )


@contextmanager
def _small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about one chunk, since Python workers hold several copies of each batch."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES)
    spark.conf.set(
        _ARROW_BATCH_BYTES, min(spark._jconf.arrowMaxBytesPerBatch(), _PIECE_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, previous_limit)


def list_dump_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return one row per given file, whether or not it exists, and per ``*.bson`` file under a given folder.

    Folders are traversed breadth-first, and each level is listed in parallel tasks.
    """
    urls = [StoragePath(spark, location).url() for location in locations]
    pending = spark.range(1).select(explode(lit(urls)).alias("location"))
    levels = []
    fields = _STORAGE_FIELDS | {"modified_at": "timestamp", "is_folder": "boolean"}
    while not levels or levels[-1].measures["folders"]:
        entries = _apply_step(
            _spread(pending, 0, "location"), dump_tasks.list_files, fields
        )
        levels.append(
            write_intermediate(entries, "listing", folders=count_if("is_folder"))
        )
        pending = levels[-1].rows.where("is_folder").select("location")
    files = (
        reduce(DataFrame.union, [level.rows for level in levels])
        .where("NOT is_folder")
        .drop("is_folder")
    )
    listing = files.distinct().selectExpr(
        "xxhash64(location) AS file_id", "location AS file_path", "*"
    )
    return materialize(listing, "listing")


def unpack_archive(archive: DataFrame, folder: str) -> DataFrame:
    """Extract archived dumps to ``<file_id>.bson`` files and return a listing like :func:`list_dump_files`."""
    location = concat(
        lit(f"{StoragePath(archive.sparkSession, folder).url()}/"),
        "file_id",
        lit(".bson"),
    )
    with_location = archive.withColumn("location", location)
    fields = _FILE_FIELDS | {"file_path": "string"} | _STORAGE_FIELDS
    whole_files, parts = _split_whole_files_and_parts(with_location)
    listing = _apply_step(whole_files, dump_tasks.write_file, fields).union(
        _stream_file_parts(parts, dump_tasks.write_parts, fields)
    )
    return materialize(listing, "listing")


def compute_archive_digests(archive: DataFrame) -> DataFrame:
    """Return each ``file_id`` with the ``sha256`` digest of its content."""
    whole_files, parts = _split_whole_files_and_parts(archive)
    multipart_digests = _stream_file_parts(
        parts, dump_tasks.digest_parts, {"file_id": "bigint", "sha256": "string"}
    )
    return multipart_digests.union(whole_files.select("file_id", sha2("content", 256)))


def _split_whole_files_and_parts(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    if "part_start" not in archive.columns:
        archive = archive.withColumn("part_start", lit(None).cast("bigint"))
    return archive.where("part_start IS NULL"), archive.where("part_start IS NOT NULL")


def _stream_file_parts(
    parts: DataFrame, step: dump_tasks.FileStep, fields: Fields
) -> DataFrame:
    """Stream each file's parts through a step in order, in a single task, without holding them all in memory."""
    schema = StructType.fromDDL(to_ddl(fields))
    sorted_parts = parts.repartition("file_id").sortWithinPartitions(
        "file_id", "part_start"
    )
    return sorted_parts.mapInArrow(
        partial(dump_tasks.on_files, step, to_arrow_schema(schema)), schema
    )


def open_dump_files(listing: DataFrame, block_bytes: int = 4 << 20) -> Dumps:
    """Open the dumps in a file listing. No task reads much more than ``block_bytes`` of a file at a time."""
    files = listing.select(*_FILE_FIELDS, *_STORAGE_FIELDS)
    spans = files.where(col("size_bytes").between(1, block_bytes)).selectExpr(
        *_FILE_FIELDS,
        "location",
        "0L AS span_start",
        "size_bytes AS span_end",
        "0L AS first_doc_no",
    )
    total_bytes, max_file_bytes = (
        size or 0
        for size in files.agg(F.sum("size_bytes"), F.max("size_bytes")).first()
    )
    if max_file_bytes > block_bytes:
        large_files = files.where(col("size_bytes") > block_bytes)
        spans = spans.union(
            _split_at_document_boundaries(large_files, block_bytes, total_bytes)
        )
    listed_files, spans = listing.select(*_LISTING_FIELDS), _spread(
        spans, total_bytes, *_SPAN_KEYS
    )
    return lambda step, fields: Processed(
        listed_files, materialize(_apply_step(spans, step, fields), "dump-rows")
    )


def _split_at_document_boundaries(
    files: DataFrame, block_bytes: int, total_bytes: int
) -> DataFrame:
    """Split each file into one document-aligned span per block, without any task scanning a whole file.

    BSON has no sync markers, so each block guesses the offset of its first document and follows the
    length prefixes from there. A guess is correct if and only if the previous span ends at that offset.
    Misaligned blocks are rescanned from the expected offset until all spans line up, which is rarely needed.
    """
    block_starts = files.withColumn(
        "block_start", explode(expr(f"sequence(0L, size_bytes - 1, {block_bytes}L)"))
    )
    pending = block_starts.selectExpr(
        "*",
        f"least(block_start + {block_bytes}, size_bytes) AS block_end",
        "if(block_start = 0, 0L, NULL) AS span_start",
    )
    preceding_blocks = (
        Window.partitionBy("file_id")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_misaligned = expr(
        "NOT behind_damage AND true_start >= block_start AND true_start IS DISTINCT FROM span_start"
    )
    fields = _FILE_FIELDS | _STORAGE_FIELDS | _SPAN_FIELDS | _BLOCK_FIELDS
    aligned = None
    while True:
        framed = _apply_step(
            _spread(pending, total_bytes, "file_id", "block_start"),
            dump_tasks.frame_block,
            fields,
        )
        with_expected_starts = (
            framed if aligned is None else framed.union(aligned)
        ).withColumns(
            {
                "true_start": coalesce(
                    F.max("span_end").over(preceding_blocks), lit(0)
                ),
                "first_doc_no": coalesce(
                    F.sum("framed").over(preceding_blocks), lit(0)
                ),
                "behind_damage": coalesce(
                    F.max("broken").over(preceding_blocks), lit(False)
                ),
            }
        )
        blocks = write_intermediate(
            with_expected_starts, "dump-blocks", misplaced=count_if(is_misaligned)
        )
        if not blocks.measures["misplaced"]:
            spans = blocks.rows.where("NOT behind_damage AND span_end > span_start")
            unframed = blocks.rows.where("behind_damage OR broken").selectExpr(
                *_FILE_FIELDS,
                "location",
                "if(behind_damage, block_start, span_end)",
                "block_end",
                f"{dump_tasks.UNFRAMED}L",
            )
            return spans.select(
                *_FILE_FIELDS, "location", *_SPAN_FIELDS, "first_doc_no"
            ).union(unframed)
        aligned = blocks.rows.where(~is_misaligned).select(*fields)
        pending = blocks.rows.where(is_misaligned).withColumn(
            "span_start", col("true_start")
        )


class DumpScan:
    """The result of a single decoding pass over dumps: each file's status and the decoded documents."""

    def __init__(self, dumps: Dumps, doc_format: DocumentFormat):
        step = partial(
            dump_tasks.decode_span,
            doc_format.convert,
            doc_format.wanted,
            doc_format.render,
        )
        fields = (
            _FILE_FIELDS
            | {"span_start": "bigint"}
            | _POSITION_FIELDS
            | doc_format.fields
            | _SUMMARY_FIELDS
        )
        self._columns = [*_FILE_FIELDS, *_POSITION_FIELDS, *doc_format.fields]
        self._files, self._decoded = dumps(step, fields)

    def audit(self) -> DataFrame:
        """Return each file's ``status`` (missing, empty, ok or damaged) with its document and byte counts.

        The counts stop at the file's first corrupt document.
        """
        valid_totals = (
            self._spans()
            .where("NOT behind_damage")
            .groupBy("file_id")
            .agg(
                F.sum("span_documents").alias("documents"),
                F.sum("span_good_bytes").alias("good_bytes"),
            )
        )
        status = """CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty'
                         WHEN good_bytes = size_bytes THEN 'ok' ELSE 'damaged' END"""
        files = self._files.join(valid_totals, "file_id", "left").fillna(
            0, ["documents", "good_bytes"]
        )
        return files.selectExpr(
            "file_id",
            "file_path",
            f"{status} AS status",
            "size_bytes",
            "documents",
            "good_bytes",
        )

    @cached_property
    def unusable_files(self) -> DataFrame:
        """The audit rows for missing or damaged files, computed once."""
        return materialize(
            self.audit().where("status IN ('missing', 'damaged')"), "unusable-files"
        )

    def salvaged_documents(self) -> DataFrame:
        """Return each file's documents up to the first corrupt one."""
        return self._documents_outside(self._spans().where("behind_damage"))

    def intact_documents(self) -> DataFrame:
        """Return the documents from files with no corruption."""
        spans = self._decoded.where("doc_no IS NULL")
        return self._documents_outside(
            spans.join(self.unusable_files, "file_id", "left_semi")
        )

    def intact_spans(self) -> DataFrame:
        """Return the spans of files with no corruption, each with its ``span_documents`` count."""
        return self._decoded.where("doc_no IS NULL").join(
            self.unusable_files, "file_id", "left_anti"
        )

    def _spans(self) -> DataFrame:
        preceding_spans = (
            Window.partitionBy("file_id")
            .orderBy("span_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        summaries = self._decoded.where("doc_no IS NULL").select(
            *_SPAN_KEYS, *_SUMMARY_FIELDS
        )
        return summaries.withColumn(
            "behind_damage",
            coalesce(F.max("span_damaged").over(preceding_spans), lit(False)),
        )

    def _documents_outside(self, spans: DataFrame) -> DataFrame:
        """Return the documents not in ``spans``. Span size is bounded, so large files do not skew the anti join."""
        rejected_spans = materialize(spans.select(_SPAN_KEYS), "rejected-spans")
        documents = self._decoded.where("doc_no IS NOT NULL")
        return documents.join(rejected_spans, _SPAN_KEYS, "left_anti").select(
            *self._columns
        )


def _spread(rows: DataFrame, bytes_to_read: int, *by: str) -> DataFrame:
    """Repartition metadata rows based on the size of the data they reference, which Spark cannot estimate."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, min(bytes_to_read // _BYTES_PER_TASK, _MAX_TASKS)), *by
    )


def _apply_step(rows: DataFrame, step: dump_tasks.Step, fields: Fields) -> DataFrame:
    schema = StructType.fromDDL(to_ddl(fields))
    return rows.mapInArrow(
        partial(dump_tasks.on_batches, step, to_arrow_schema(schema)), schema
    )
