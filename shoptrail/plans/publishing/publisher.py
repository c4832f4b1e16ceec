"""Publishing job that writes six fields of each stored event to the topic as one JSON message."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.messages import decode_messages, encode_events
from shoptrail.operators.skew import repartition_small_scan
from shoptrail.schemas import MESSAGE_FIELDS, MESSAGE_SCALARS, TOPIC_NAME
from shoptrail.settings import Settings
from shoptrail.sources.datasets import EVENTS, MESSAGES, dataset_path
from shoptrail.sources.event_collections import read_collection
from shoptrail.sources.topics import FolderTopic, Topic, open_topic
from shoptrail.workspace import create_work_folder

log = logging.getLogger(__name__)


class ResumeResult(NamedTuple):
    """Counts of the events that a resumed run sent, and skipped as already published."""

    sent: int
    skipped: int


def publish(events: DataFrame, topic: Topic | None) -> int:
    """Publish all events regardless of type or validity and return the count. If ``topic`` is None, only count."""
    if topic is None:
        processed_count = events.count()
    else:
        processed_count = topic.append(
            encode_events(repartition_small_scan(events.select(*MESSAGE_FIELDS), "_id"))
        )
    if not processed_count:
        log.warning("The collection is empty")
    log.info("Processed %d records", processed_count)
    return processed_count


def find_unpublished_events(events: DataFrame, topic: Topic) -> DataFrame:
    """Return the events whose id is not yet on the topic."""
    if not topic.exists():
        return events
    published_ids = decode_messages(topic.read(), ["_id"]).select("_id").distinct()
    return events.join(published_ids, "_id", "left_anti")


def resume_publishing(events: DataFrame, topic: Topic) -> ResumeResult:
    """Publish only the events missing from the topic. The topic acts as the checkpoint, so reruns are idempotent."""
    sent_count = topic.append(encode_events(find_unpublished_events(events, topic)))
    result = ResumeResult(sent_count, events.count() - sent_count)
    log.info("Sent %d records and skipped %d", *result)
    return result


def run_publish_job(
    spark: SparkSession, settings: Settings, *, count_only: bool = False
) -> int:
    """Publish ``collection`` to ``topic``. With ``count_only`` no topic is needed and nothing is sent."""
    settings.require("collection", *(() if count_only else ("topic",)))
    events = read_collection(spark, settings.collection)
    return publish(events, None if count_only else open_topic(spark, settings.topic))


def run_resume_job(spark: SparkSession, settings: Settings) -> ResumeResult:
    """Publish the events of ``collection`` that are not on ``topic`` yet."""
    settings.require("collection", "topic")
    return resume_publishing(
        read_collection(spark, settings.collection), open_topic(spark, settings.topic)
    )


def message_overview(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode each message and return its scalar fields, cart item counts and raw text."""
    return decode_messages(messages).selectExpr(
        *extra_cols,
        *MESSAGE_SCALARS,
        "array_size(cart_products) AS cart_items",
        "coalesce(array_size(array_compact(cart_products.product_id)), 0) AS numeric_ids",
        "string(msg_value) AS message",
    )


def new_topic_path(spark: SparkSession) -> str:
    """Return a unique folder path for a new topic."""
    return f"{create_work_folder(spark, 'topic')}/{TOPIC_NAME}"


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored events to a new topic, and return its messages."""
    settings = Settings(
        collection=dataset_path(data_dir, EVENTS), topic=new_topic_path(spark)
    )
    run_publish_job(spark, settings)
    return message_overview(open_topic(spark, settings.topic).read())


def resume_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the missing stored events to a copy of the topic, and return the added messages."""
    topic_path = new_topic_path(spark)
    events = read_collection(spark, dataset_path(data_dir, EVENTS))
    resume_publishing(
        events, FolderTopic(spark, topic_path, copy_of=dataset_path(data_dir, MESSAGES))
    )
    return message_overview(FolderTopic(spark, topic_path).read()).drop(
        "numeric_ids", "message"
    )
