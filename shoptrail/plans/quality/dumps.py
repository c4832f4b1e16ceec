"""Validation of dumps before export or restore."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.documents import (
    find_nested_violations,
    find_top_level_violations,
)
from shoptrail.settings import Settings
from shoptrail.sources.datasets import read_dump_archive
from shoptrail.sources.dumps import (
    AUDIT_ONLY,
    EXTENDED_JSON,
    Dumps,
    DumpScan,
    open_archived_dumps,
    open_dumps,
)
from shoptrail.sources.files import write_folder

log = logging.getLogger(__name__)


def report_unusable_files(scan: DumpScan, quarantine_dir: str) -> int:
    """List missing or corrupt files, with the offset where corruption starts, as JSON in ``<quarantine_dir>/files``."""
    report_path = f"{quarantine_dir}/files"
    count = write_folder(scan.unusable_files, report_path, "json")
    if count:
        log.warning(
            "%d dump files are missing or damaged; each is listed in %s",
            count,
            report_path,
        )
    return count


def find_rule_violations(dumps: Dumps) -> DataFrame:
    """Return top-level and nested rule violations for documents in intact files, each with the actual BSON type."""
    documents = DumpScan(dumps, EXTENDED_JSON).intact_documents()
    top_level_violations = find_top_level_violations(
        documents, "file_id", "doc_no", tagged_longs=True
    )
    return top_level_violations.union(
        find_nested_violations(documents, "file_id", "doc_no", tagged_longs=True)
    )


def run_dump_audit_job(spark: SparkSession, settings: Settings) -> int:
    """Write the status of each file in ``dumps`` to ``output`` as JSON and return the file count."""
    settings.require("dumps", "output")
    count = write_folder(
        DumpScan(open_dumps(spark, settings.dumps), AUDIT_ONLY).audit(),
        settings.output,
        "json",
    )
    log.info("Audited %d dump files", count)
    return count


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each dump file exists and is intact, and how much data it contains."""
    return (
        DumpScan(open_archived_dumps(read_dump_archive(spark, data_dir)), AUDIT_ONLY)
        .audit()
        .drop("file_path")
    )


def dump_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violations that would make a restore reject documents, one row per document and invalid path."""
    return find_rule_violations(open_archived_dumps(read_dump_archive(spark, data_dir)))
