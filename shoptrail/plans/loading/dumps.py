"""Backfill the event collection from BSON dumps that overlap with the collection and with each other."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.documents import validate_documents, is_valid, to_events
from shoptrail.operators.ordering import last_per_group
from shoptrail.plans.loading.documents import event_digest
from shoptrail.plans.quality.dumps import report_unusable_files
from shoptrail.settings import Settings
from shoptrail.sources.datasets import EVENTS, dataset_path, read_dump_archive
from shoptrail.sources.dumps import (
    EXTENDED_JSON,
    Dumps,
    DumpScan,
    open_archived_dumps,
    open_dumps,
)
from shoptrail.sources.event_collections import collection_table
from shoptrail.sources.files import write_folder
from shoptrail.sources.tables import FolderTable
from shoptrail.workspace import materialize, create_work_folder

log = logging.getLogger(__name__)

# Sort key that orders the dumped versions of an event from oldest to latest.
_DUMP_ORDER = ("modified_at", "file_id", "doc_no")


def restore_dumps(
    dumps: Dumps, collection: FolderTable, quarantine_path: str
) -> DataFrame:
    """Insert events missing from the collection, using the latest valid version found in intact dump files.

    Existing events are not rewritten. Unusable files are listed in ``<quarantine_path>/files``, and documents
    that fail validation go to ``<quarantine_path>/documents``. Returns the full collection, with the
    source ``file_id`` of each inserted event.
    """
    scan = DumpScan(dumps, EXTENDED_JSON)
    report_unusable_files(scan, quarantine_path)
    documents = materialize(
        validate_documents(scan.intact_documents(), tagged_longs=True), "checked-dumps"
    )
    rejected_documents = documents.where(~is_valid()).select(
        "file_id", "doc_no", "doc_json", "status"
    )
    log.info(
        "Quarantined %d documents",
        write_folder(rejected_documents, f"{quarantine_path}/documents"),
    )

    latest_versions = last_per_group(documents.where(is_valid()), ["_id"], _DUMP_ORDER)
    existing_ids = collection.create_if_absent().read().select("_id")
    missing_events = materialize(
        to_events(latest_versions.join(existing_ids, "_id", "left_anti"), "file_id"),
        "missing-events",
    )
    log.info("Inserted %d events", collection.append(missing_events))
    return collection.read().join(
        missing_events.select("_id", "file_id"), "_id", "left"
    )


def run_restore_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Restore ``dumps`` into the ``collection`` folder."""
    settings.require("dumps", "collection", "quarantine")
    collection = collection_table(spark, settings.collection)
    return restore_dumps(
        open_dumps(spark, settings.dumps), collection, settings.quarantine
    )


def restore_dumps_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived dumps into a copy of the stored events, and return each event's lineage."""
    work_dir = create_work_folder(spark, "restore")
    collection = collection_table(spark, f"{work_dir}/collection")
    collection.create_if_absent(copy_of=dataset_path(data_dir, EVENTS))
    merged = restore_dumps(
        open_archived_dumps(read_dump_archive(spark, data_dir)),
        collection,
        f"{work_dir}/quarantine",
    )
    return event_digest(merged, "file_id")
