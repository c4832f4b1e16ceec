"""Load raw JSON documents into the event collection, with validation and deduplication by id."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from shoptrail.functions.events import cart_units
from shoptrail.operators.documents import (
    as_event,
    validate_documents,
    deduplicate_feed,
    is_valid,
)
from shoptrail.operators.keys import (
    upsert_by_key,
    with_upsert_action,
    with_merge_outcome,
)
from shoptrail.operators.ordering import last_per_group
from shoptrail.operators.skew import skew_join
from shoptrail.schemas import RAW_DOCUMENT_FIELDS
from shoptrail.settings import Settings
from shoptrail.sources.datasets import EVENTS, RAW_DOCUMENTS, dataset_path, read_files
from shoptrail.sources.event_collections import collection_table
from shoptrail.sources.files import write_folder
from shoptrail.sources.tables import FolderTable
from shoptrail.workspace import materialize, create_work_folder

log = logging.getLogger(__name__)

STORED = "stored"
DUPLICATE = "duplicate"


def load_documents(
    feed: DataFrame, collection: FolderTable, quarantine: str, **also: Column
) -> DataFrame:
    """Insert the first valid document for each new id, and quarantine all other lines.

    Returns each line's ``event_id`` and ``status``: malformed, invalid, duplicate or stored.
    ``also`` specifies extra columns to store, derived from the parsed document.
    """
    collection.create_if_absent()
    lines = _validate_lines(feed, **also)
    duplicates = materialize(
        _find_duplicate_lines(lines.where(is_valid()), collection.read()),
        "duplicate-lines",
    )
    status = (
        when(col("is_duplicate"), DUPLICATE)
        .when(is_valid(), STORED)
        .otherwise(col("status"))
    )
    lines = lines.join(duplicates, "line_id", "left").withColumn("status", status)
    _quarantine_lines(lines.where(col("status") != STORED), quarantine)
    new_events = lines.where(col("status") == STORED).select("event.*", *also)
    log.info("Stored %d events", collection.append(new_events))
    return lines.selectExpr("line_id", "_id AS event_id", "status")


def upsert_documents(
    feed: DataFrame, collection: FolderTable, quarantine: str
) -> DataFrame:
    """Upsert the latest valid document for each id, and quarantine lines that fail validation.

    Returns the merged collection with each event's ``action`` and source ``line_id``.
    """
    existing_events = collection.create_if_absent().read()
    lines = _validate_lines(feed)
    _quarantine_lines(lines.where(~is_valid()), quarantine)
    versions = lines.where(is_valid()).select("event.*", "received_at", "line_id")
    latest_versions = last_per_group(versions, ["_id"], ["received_at", "line_id"])
    changes = materialize(
        with_upsert_action(latest_versions, existing_events, "_id"), "changed-events"
    )
    log.info(
        "The collection now holds %d events",
        collection.replace(upsert_by_key(existing_events, changes, "_id")),
    )
    return with_merge_outcome(collection.read(), changes, "_id", "line_id")


def _validate_lines(feed: DataFrame, **also: Column) -> DataFrame:
    return materialize(
        validate_documents(deduplicate_feed(feed), event=as_event(), **also),
        "checked-lines",
    )


def _find_duplicate_lines(
    valid_lines: DataFrame, existing_events: DataFrame
) -> DataFrame:
    """Find valid lines whose id already exists in the collection or appears on an earlier line."""
    incoming_ids = valid_lines.select("_id", "line_id")
    id_counts = (
        incoming_ids.unionByName(
            existing_events.select("_id"), allowMissingColumns=True
        )
        .groupBy("_id")
        .agg(
            F.count("*").alias("claims"),
            expr("if(count(line_id) = count(*), min(line_id), NULL) AS winner"),
        )
    )
    duplicate_ids = materialize(id_counts.where("claims > 1"), "contested-ids")
    duplicate_lines = skew_join(incoming_ids, duplicate_ids, ["_id"], "claims").where(
        "line_id IS DISTINCT FROM winner"
    )
    return duplicate_lines.selectExpr("line_id", "true AS is_duplicate")


def _quarantine_lines(rejected_lines: DataFrame, path: str) -> None:
    count = write_folder(
        rejected_lines.selectExpr(*RAW_DOCUMENT_FIELDS, "_id AS event_id", "status"),
        path,
    )
    log.info("Quarantined %d lines in %s", count, path)


def run_load_job(
    spark: SparkSession, settings: Settings, *, upsert: bool = False
) -> DataFrame:
    """Load ``documents`` into the ``collection`` folder. With ``upsert``, later versions replace existing ones."""
    settings.require("documents", "collection", "quarantine")
    feed = read_files(spark, settings.documents, RAW_DOCUMENT_FIELDS)
    load_fn = upsert_documents if upsert else load_documents
    return load_fn(
        feed, collection_table(spark, settings.collection), settings.quarantine
    )


def event_digest(events: DataFrame, *lineage_cols: str) -> DataFrame:
    """Select the columns needed to identify which version of each event a merge kept."""
    units = cart_units().alias("cart_units")
    return events.select(
        "_id",
        *lineage_cols,
        "time_stamp",
        "collection",
        "current_url",
        "device_id",
        units,
    )


def _create_load_settings(spark: SparkSession, data_dir: str) -> Settings:
    work_dir = create_work_folder(spark, "load")
    documents_path = dataset_path(data_dir, RAW_DOCUMENTS)
    return Settings(
        documents=documents_path,
        collection=f"{work_dir}/collection",
        quarantine=f"{work_dir}/quarantine",
    )


def load_validated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw documents into a new collection, and return each line's load status."""
    return run_load_job(spark, _create_load_settings(spark, data_dir))


def upsert_documents_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw documents into a copy of the stored events, and return each event's merge outcome."""
    settings = _create_load_settings(spark, data_dir)
    collection_table(spark, settings.collection).create_if_absent(
        copy_of=dataset_path(data_dir, EVENTS)
    )
    return event_digest(run_load_job(spark, settings, upsert=True), "action", "line_id")
