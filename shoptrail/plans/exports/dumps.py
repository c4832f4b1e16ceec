"""Exports that read BSON dumps directly, without a running database."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from shoptrail.plans.quality.dumps import report_unusable_files
from shoptrail.schemas import BEHAVIOUR_FIELDS, BEHAVIOUR_SCALARS
from shoptrail.settings import Settings
from shoptrail.sources.datasets import read_dump_archive, read_files
from shoptrail.sources.dumps import (
    READABLE_JSON,
    Dumps,
    DumpScan,
    open_archived_dumps,
    open_dumps,
    readable_json_format,
    open_dump_files,
    unpack_archive,
)
from shoptrail.sources.files import export_json_text, empty_dataframe
from shoptrail.workspace import create_work_folder

log = logging.getLogger(__name__)


def export_dump_fields(dumps: Dumps, output_path: str, quarantine_path: str) -> int:
    """Export the behaviour fields of all documents in intact files, preserving types, and return the record count."""
    scan = DumpScan(dumps, readable_json_format(BEHAVIOUR_FIELDS))
    report_unusable_files(scan, quarantine_path)
    return _export_documents(scan.intact_documents(), output_path)


def convert_dumps(dumps: Dumps, output_path: str, quarantine_path: str) -> DataFrame:
    """Export all documents, reading corrupt files up to the corruption, and return them with source metadata."""
    scan = DumpScan(dumps, READABLE_JSON)
    report_unusable_files(scan, quarantine_path)
    documents = scan.salvaged_documents()
    _export_documents(documents, output_path)
    return documents.drop("modified_at")


def _export_documents(documents: DataFrame, output_path: str) -> int:
    count = export_json_text(documents.select("doc_json"), output_path)
    if count:
        log.info("Exported %d records to %s", count, output_path)
    else:
        log.warning(
            "The dumps hold no records, so nothing was written to %s", output_path
        )
    return count


def run_dump_export_job(spark: SparkSession, settings: Settings) -> int:
    """Export the behaviour fields of ``dumps`` to ``output``, listing unusable files in ``quarantine``."""
    settings.require("dumps", "output", "quarantine")
    return export_dump_fields(
        open_dumps(spark, settings.dumps), settings.output, settings.quarantine
    )


def run_dump_conversion_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Convert recoverable documents in ``dumps`` to JSON in ``output``, listing unusable files in ``quarantine``."""
    settings.require("dumps", "output", "quarantine")
    return convert_dumps(
        open_dumps(spark, settings.dumps), settings.output, settings.quarantine
    )


def export_behaviour_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived dumps, export their behaviour fields, and return the records read back as strings."""
    work_dir = create_work_folder(spark, "dump-export")
    files = unpack_archive(read_dump_archive(spark, data_dir), f"{work_dir}/dumps")
    count = export_dump_fields(
        open_dump_files(files), f"{work_dir}/export", f"{work_dir}/quarantine"
    )
    string_schema = dict.fromkeys(BEHAVIOUR_SCALARS, "string") | {
        "option": "array<string>"
    }
    records = (
        read_files(spark, f"{work_dir}/export", string_schema, "json")
        if count
        else empty_dataframe(spark, string_schema)
    )
    return records.select(
        *BEHAVIOUR_SCALARS, array_size("option").alias("option_count")
    )


def dumps_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archived dumps to JSON with readable ids and dates, one row per document."""
    work_dir = create_work_folder(spark, "dump-conversion")
    return convert_dumps(
        open_archived_dumps(read_dump_archive(spark, data_dir)),
        f"{work_dir}/export",
        f"{work_dir}/quarantine",
    )
