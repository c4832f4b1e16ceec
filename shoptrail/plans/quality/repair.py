"""Repair of corrupt dumps, so that one malformed document does not invalidate a whole file."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, length, lit, when

from shoptrail.schemas import DUMP_ARCHIVE_FIELDS, DUMP_PART_FIELDS
from shoptrail.settings import Settings
from shoptrail.sources.datasets import DUMP_ARCHIVE, LEGACY_DUMPS, read_dump_archive
from shoptrail.sources.dump_tasks import repair_span
from shoptrail.sources.dumps import (
    Dumps,
    compute_archive_digests,
    open_archived_dumps,
    open_dumps,
)
from shoptrail.sources.files import save_table, write_folder
from shoptrail.workspace import create_work_folder

log = logging.getLogger(__name__)

_BYTE_RANGE_FIELDS = {
    "file_id": "bigint",
    "modified_at": "timestamp",
    "span_start": "bigint",
    "byte_offset": "bigint",
    "pieces": "bigint",
    "content": "binary",
}


def repair(dumps: Dumps, archive_path: str, quarantine_dir: str) -> DataFrame:
    """Write each file's well-formed documents, unchanged and in order, to a new archive at ``archive_path``.

    Files are split into records by their length prefixes. Malformed records are dropped, as is everything after
    an invalid length. Dropped bytes are written to ``<quarantine_dir>/bytes`` with their file and offset, and missing
    files are listed in ``<quarantine_dir>/files``. The archive preserves each file's path and modification time, which
    a restore uses to select versions. Large files are written as one row per span, so there is no file size limit.

    Returns each file's ``kept`` and ``dropped`` record counts, ``lost_bytes`` and ``repaired_sha256``.
    """
    files, byte_ranges = dumps(repair_span, _BYTE_RANGE_FIELDS)
    is_corrupt = isnotnull("byte_offset")
    corrupt_ranges = (
        byte_ranges.where(is_corrupt)
        .join(files, "file_id")
        .select("file_id", "file_path", "byte_offset", "content")
    )
    log.info(
        "Quarantined %d stretches of bytes",
        write_folder(corrupt_ranges, f"{quarantine_dir}/bytes"),
    )
    if missing_count := write_folder(
        files.where("size_bytes IS NULL"), f"{quarantine_dir}/files", "json"
    ):
        log.warning(
            "%d dump files are missing; each is listed in %s/files",
            missing_count,
            quarantine_dir,
        )

    parts = _to_archive_parts(
        files, byte_ranges.where(~is_corrupt & (col("pieces") > 0))
    )
    repaired = save_table(parts, archive_path)

    counts = byte_ranges.groupBy("file_id").agg(
        F.sum(when(~is_corrupt, col("pieces"))).alias("kept"),
        F.sum(when(is_corrupt, col("pieces"))).alias("dropped"),
        F.sum(when(is_corrupt, length("content"))).alias("lost_bytes"),
    )
    digests = compute_archive_digests(repaired).withColumnRenamed(
        "sha256", "repaired_sha256"
    )
    return (
        files.select("file_id")
        .join(counts, "file_id", "left")
        .fillna(0)
        .join(digests, "file_id", "left")
    )


def _to_archive_parts(files: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert repaired spans to archive rows. Only span sizes are partitioned by file, never the binary content."""
    join_keys = ["file_id", "span_start"]
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("span_start")
    position_columns = {
        "part_start": F.sum("bytes").over(running_window) - col("bytes"),
        "part_doc_no": F.sum("pieces").over(running_window) - col("pieces"),
        "file_bytes": F.sum("bytes").over(file_window),
    }
    part_positions = (
        spans.select(*join_keys, "pieces", length("content").alias("bytes"))
        .withColumns(
            {
                name: when(count("*").over(file_window) > 1, value)
                for name, value in position_columns.items()
            }
        )
        .join(files, "file_id")
    )
    return spans.join(part_positions, join_keys).select(
        *DUMP_ARCHIVE_FIELDS, *DUMP_PART_FIELDS
    )


def run_repair_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Repair ``dumps`` into ``output``, which other jobs read as ``archive:FOLDER``. Source files are not modified."""
    settings.require("dumps", "output", "quarantine")
    return repair(
        open_dumps(spark, settings.dumps), settings.output, settings.quarantine
    )


def repair_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the current and legacy dumps into new archives and return per-file repair statistics."""

    def repair_dataset(name: str) -> DataFrame:
        folder = create_work_folder(spark, "repair")
        dumps = open_archived_dumps(read_dump_archive(spark, data_dir, name))
        return repair(dumps, f"{folder}/{name}", f"{folder}/quarantine").select(
            lit(name).alias("source"), "*"
        )

    return repair_dataset(DUMP_ARCHIVE).union(repair_dataset(LEGACY_DUMPS))
