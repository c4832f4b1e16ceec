"""Validate a stream of raw documents, publishing valid ones to the topic and quarantining the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.documents import as_message, validate_documents, is_valid
from shoptrail.plans.publishing.publisher import message_overview
from shoptrail.schemas import RAW_DOCUMENT_FIELDS, TOPIC_NAME
from shoptrail.sources.datasets import (
    RAW_DOCUMENTS,
    dataset_path,
    read_files_or_empty,
    read_partitions,
)
from shoptrail.sources.files import append_partitioned
from shoptrail.sources.topics import FolderTopic, Topic
from shoptrail.streaming.runner import RunConfig, replay
from shoptrail.workspace import create_work_folder, write_intermediate

QUARANTINE_FIELDS = RAW_DOCUMENT_FIELDS | {"status": "string"}

# The ledger of processed lines has 1024 partitions (`shelf`), each holding ranges of 2 ** 20 line IDs.
_LEDGER_PARTITION_EXPR = "pmod(shiftright(line_id, 20), 1024)"


def start_document_publisher(
    raw_documents: DataFrame, topic: Topic, quarantine_path: str, run: RunConfig
) -> StreamingQuery:
    """Start a query that publishes or quarantines each line once, even if it is redelivered.

    Duplicates can arrive at any time, so the query does not use streaming state. Processed line IDs are tracked
    in a ledger under the checkpoint folder, and each batch reads only its own ID range. Duplicates within a batch
    are removed map-side before the shuffle.

    Only the first batch after startup may already have been fully or partially written, so only that
    batch is checked against the line IDs already in the topic and the quarantine.
    """
    ledger_path, may_be_retry = f"{run.checkpoint}/handled", True

    def write_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal may_be_retry
        validated = write_intermediate(
            validate_documents(
                _filter_unprocessed_lines(batch_df, ledger_path), msg_value=as_message()
            ),
            "checked-lines",
        )
        valid_df, invalid_df = validated.rows.where(is_valid()), validated.rows.where(
            ~is_valid()
        )
        if may_be_retry:
            quarantined_df = read_files_or_empty(
                batch_df.sparkSession, quarantine_path, QUARANTINE_FIELDS
            )
            invalid_df = invalid_df.join(quarantined_df, "line_id", "left_anti")
            valid_df = (
                valid_df.join(topic.read(), "line_id", "left_anti")
                if topic.exists()
                else valid_df
            )
        topic.append(valid_df.select("line_id", "msg_value"))
        invalid_df.select(*QUARANTINE_FIELDS).write.parquet(
            quarantine_path, mode="append"
        )
        append_partitioned(
            validated.rows.selectExpr("line_id", f"{_LEDGER_PARTITION_EXPR} AS shelf"),
            ledger_path,
            "shelf",
        )
        validated.discard()
        may_be_retry = False

    return run.start(raw_documents, write_batch)


def _filter_unprocessed_lines(lines: DataFrame, ledger_path: str) -> DataFrame:
    min_id, max_id, partitions = lines.agg(
        F.min("line_id"), F.max("line_id"), collect_set(expr(_LEDGER_PARTITION_EXPR))
    ).first()
    ledger_df = read_partitions(
        lines.sparkSession, ledger_path, {"line_id": "bigint"}, "shelf", partitions
    )
    processed_df = ledger_df.where(col("line_id").between(min_id, max_id)).selectExpr(
        "line_id", "true AS handled"
    )
    # An anti-join would be pushed down below distinct(), shuffling all duplicates of a line to a single task.
    return (
        lines.distinct()
        .join(processed_df, "line_id", "left")
        .where("handled IS NULL")
        .drop("handled")
    )


def stream_publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw documents into a new topic and return its messages with their source line IDs."""
    work_dir = create_work_folder(spark, "publish-stream")
    topic = FolderTopic(spark, f"{work_dir}/{TOPIC_NAME}")
    raw_documents = replay(
        spark, dataset_path(data_dir, RAW_DOCUMENTS), RAW_DOCUMENT_FIELDS
    )
    start_document_publisher(
        raw_documents,
        topic,
        f"{work_dir}/quarantine",
        RunConfig(f"{work_dir}/checkpoint"),
    ).awaitTermination()
    return message_overview(topic.read(), "line_id").drop("numeric_ids")
