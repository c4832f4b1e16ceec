"""Completeness profiling and deduplication of stored events."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shoptrail.functions.text import fingerprint, is_non_empty, null_to_empty
from shoptrail.operators.revenue import filter_valid_time
from shoptrail.operators.skew import skew_join
from shoptrail.schemas import EVENT_FIELDS
from shoptrail.sources.datasets import read_events
from shoptrail.sources.event_collections import collection_table
from shoptrail.sources.tables import FolderTable
from shoptrail.workspace import materialize, create_work_folder

log = logging.getLogger(__name__)


def profile_completeness(events: DataFrame) -> DataFrame:
    """Return null, empty and exact distinct counts per event type and field.

    All fields are counted in one pass, grouped by value first, so frequent values are combined before the shuffle.
    """
    array_fields = [
        name
        for name, data_type in EVENT_FIELDS.items()
        if data_type.startswith("array")
    ]
    value_exprs = {name: f"string({name})" for name in EVENT_FIELDS}
    # For arrays, only null, empty or non-empty matters. The same applies to ids, since they are unique.
    value_exprs |= {name: f"left('x', array_size({name}))" for name in array_fields}
    value_exprs["_id"] = "left('x', length(_id))"
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in value_exprs.items())
    value_counts = (
        events.withColumn("event_type", null_to_empty("collection"))
        .selectExpr(
            "event_type", f"stack({len(value_exprs)}, {stack_args}) AS (field, value)"
        )
        .groupBy("event_type", "field", "value")
        .agg(count("*").alias("events"))
    )
    distinct_count = F.expr(
        "sum(CASE WHEN value IS NULL THEN 0 WHEN field = '_id' THEN events ELSE 1 END)"
    )
    return value_counts.groupBy("event_type", "field").agg(
        F.sum("events").alias("event_count"),
        F.expr("sum(if(value IS NULL, events, 0)) AS null_count"),
        F.expr("sum(if(value = '', events, 0)) AS empty_count"),
        when(~col("field").isin(array_fields), distinct_count).alias("distinct_count"),
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return the events that match an event with a smaller id (``kept_id``) on all other fields.

    Events without a device id or a valid timestamp are never matched, as they may come from different visitors.
    """
    content_hash = fingerprint(*[name for name in EVENT_FIELDS if name != "_id"])
    eligible = filter_valid_time(events).where(is_non_empty("device_id"))
    fingerprints = materialize(
        eligible.select(
            "_id", "collection", "time_stamp", content_hash.alias("content")
        ),
        "fingerprints",
    )
    groups = fingerprints.groupBy("content").agg(
        F.min("_id").alias("kept_id"), count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.where("copies > 1"), "repeated-events")
    duplicates = skew_join(fingerprints, duplicate_groups, ["content"], "copies")
    return duplicates.where("_id != kept_id").select(
        "_id", "kept_id", "collection", "time_stamp"
    )


def remove_duplicate_events(events: DataFrame, target: FolderTable) -> DataFrame:
    """Overwrite ``target`` with the deduplicated events and return the removed duplicates."""
    duplicates = materialize(find_duplicate_events(events), "removed-events")
    log.info(
        "Kept %d events",
        target.replace(events.join(duplicates.select("_id"), "_id", "left_anti")),
    )
    return duplicates


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 21 fields of the stored events by event type."""
    return profile_completeness(read_events(spark, data_dir))


def remove_double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated collection and return the double-fired events that were removed."""
    return remove_duplicate_events(
        read_events(spark, data_dir),
        collection_table(spark, create_work_folder(spark, "collection")),
    )
