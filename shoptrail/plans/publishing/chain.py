"""End-to-end pipeline that loads collector documents, publishes them and aggregates revenue."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.documents import as_message
from shoptrail.plans.loading.documents import load_documents
from shoptrail.plans.publishing.publisher import (
    new_topic_path,
    run_publish_job,
    find_unpublished_events,
)
from shoptrail.plans.revenue.totals import (
    new_target,
    open_totals,
    run_revenue_job,
    topic_revenue,
)
from shoptrail.schemas import EVENT_FIELDS, RAW_DOCUMENT_FIELDS
from shoptrail.settings import Settings
from shoptrail.sources.datasets import EVENTS, RAW_DOCUMENTS, dataset_path, read_files
from shoptrail.sources.tables import FolderTable
from shoptrail.sources.topics import open_topic
from shoptrail.workspace import create_work_folder

log = logging.getLogger(__name__)


def run_chain_job(spark: SparkSession, settings: Settings) -> DataFrame:
    """Load ``documents`` into ``collection``, publish that to ``topic``, and return the revenue in ``target``.

    The collection stores each document's serialized message alongside its columns, because messages must
    preserve the source types: product ``"7"`` is not product ``7``. Every stage skips work completed by an
    earlier run, so the job is safe to rerun after an interruption.
    """
    settings.require("documents", "collection", "quarantine", "topic", "target")
    collection = FolderTable(
        spark, settings.collection, EVENT_FIELDS | {"msg_value": "binary"}
    )
    raw_documents = read_files(spark, settings.documents, RAW_DOCUMENT_FIELDS)
    load_documents(
        raw_documents, collection, settings.quarantine, msg_value=as_message()
    )

    topic = open_topic(spark, settings.topic)
    pending = find_unpublished_events(
        collection.read().select("_id", "msg_value").where("msg_value IS NOT NULL"),
        topic,
    )
    log.info("Published %d records", topic.append(pending))

    revenue_table = open_totals(spark, settings)
    revenue_table.upsert(*topic_revenue(topic))
    return revenue_table.read()


def documents_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw documents, using a new collection, topic and revenue table."""
    work_dir = create_work_folder(spark, "chain")
    settings = Settings(
        documents=dataset_path(data_dir, RAW_DOCUMENTS),
        collection=f"{work_dir}/collection",
        quarantine=f"{work_dir}/quarantine",
        topic=new_topic_path(spark),
        target=new_target(spark),
    )
    return run_chain_job(spark, settings)


def events_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the revenue table from the collection: publish it to a new topic, then run the revenue job."""
    settings = Settings(
        collection=dataset_path(data_dir, EVENTS),
        topic=new_topic_path(spark),
        target=new_target(spark),
    )
    run_publish_job(spark, settings)
    return run_revenue_job(spark, settings)
