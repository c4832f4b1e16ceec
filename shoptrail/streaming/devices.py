"""Maintain device sessions and profiles from events that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.events import is_order, is_tracked, latest_non_empty
from shoptrail.functions.times import DAY, period_index
from shoptrail.operators.sessions import (
    SESSION_GAP_SECONDS,
    assign_time_slots,
    merge_spans,
    aggregate_slots,
)
from shoptrail.sources.files import get_partition_values
from shoptrail.sources.tables import DailyTable, KeyedTable
from shoptrail.streaming.runner import RunConfig, replay_events
from shoptrail.workspace import create_work_folder, write_intermediate

PROFILE_ATTRIBUTES = ("user_id_db", "email_address", "store_id", "product_id")

_SESSION_INPUT_COLUMNS = ("device_id", "time_stamp", "collection")
_COUNT_FIELDS = {"event_count": "bigint", "order_count": "bigint"}


def sessions_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the sessions table: one row per session, partitioned by the day it ends."""
    return DailyTable(
        spark,
        path,
        {
            "device_id": "string",
            "start_time": "bigint",
            "end_time": "bigint",
            **_COUNT_FIELDS,
        },
    )


def start_device_sessions(
    events: DataFrame, table: DailyTable, run: RunConfig, gap: int = SESSION_GAP_SECONDS
) -> StreamingQuery:
    """Start a query that sessionizes events incrementally, extending and merging existing sessions.

    A late event can reopen any session, so the table itself serves as the state. Each batch reads only the
    day partitions it could affect and rewrites only those with changed sessions. The last batch ID is
    committed with the data, so a retry of that batch is skipped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.progress().get(run.checkpoint, -1) >= batch_id:
            return
        count_exprs = [
            count("*").alias("event_count"),
            count_if(is_order()).alias("order_count"),
        ]
        new_spans = write_intermediate(
            aggregate_slots(assign_time_slots(batch_df, gap), *count_exprs).drop(
                "slot"
            ),
            "slots",
            earliest=F.min("start_time"),
        )
        if new_spans.size:
            candidate_sessions = table.read_days(
                [
                    day
                    for day in table.days()
                    if day >= (new_spans.measures["earliest"] - gap) // DAY
                ]
            )
            existing_sessions = candidate_sessions.join(
                new_spans.rows.select("device_id").distinct(), "device_id", "left_semi"
            )
            changes = write_intermediate(
                _get_changed_sessions(existing_sessions, new_spans.rows, gap),
                "changed-sessions",
            )
            updated_sessions = changes.rows.drop("replaced")
            replaced_sessions = changes.rows.select("device_id", inline("replaced"))
            days = get_partition_values(
                updated_sessions.select("day").union(replaced_sessions.select("day")),
                "day",
            )
            unchanged_sessions = table.read_days(days).join(
                replaced_sessions, ["device_id", "start_time"], "left_anti"
            )
            table.replace_days(
                unchanged_sessions.unionByName(updated_sessions),
                days,
                {run.checkpoint: batch_id},
            )
            changes.discard()
        new_spans.discard()

    return run.start(events.select(*_SESSION_INPUT_COLUMNS), write_batch)


def _get_changed_sessions(
    existing_sessions: DataFrame, new_spans: DataFrame, gap: int
) -> DataFrame:
    """Return sessions with new activity, listing the existing sessions each one supersedes in ``replaced``."""
    merged = merge_spans(
        existing_sessions.unionByName(new_spans, allowMissingColumns=True),
        *[F.sum(name).alias(name) for name in _COUNT_FIELDS],
        collect_list(when(isnotnull("day"), struct("start_time", "day"))).alias(
            "replaced"
        ),
        bool_or(isnull("day")).alias("has_news"),
        gap=gap,
    )
    return (
        merged.where("has_news")
        .drop("has_news", "session_no")
        .withColumn("day", period_index("end_time", DAY))
    )


def profiles_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the profiles table: one row per device."""
    fields = {
        "device_id": "string",
        "first_seen": "bigint",
        "last_seen": "bigint",
        **_COUNT_FIELDS,
    }
    return KeyedTable(
        spark, path, fields | dict.fromkeys(PROFILE_ATTRIBUTES, "string"), ["device_id"]
    )


def start_device_profiles(
    events: DataFrame, table: KeyedTable, run: RunConfig
) -> StreamingQuery:
    """Upsert each batch's updated profiles. Attributes are timestamped so late events cannot overwrite newer values."""
    profiles = (
        events.where(is_tracked())
        .groupBy("device_id")
        .agg(
            F.min("time_stamp").alias("first_seen"),
            F.max("time_stamp").alias("last_seen"),
            count("*").alias("event_count"),
            count_if(is_order()).alias("order_count"),
            *[latest_non_empty(name).alias(name) for name in PROFILE_ATTRIBUTES],
        )
    )
    return run.start(profiles, lambda batch_df, _: table.upsert(batch_df))


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events into a new sessions table and return its rows."""
    work_dir = create_work_folder(spark, "session-stream")
    table = sessions_table(spark, f"{work_dir}/sessions")
    events = replay_events(spark, data_dir, *_SESSION_INPUT_COLUMNS)
    start_device_sessions(
        events, table, RunConfig(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return table.read()


def stream_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events into a new device profiles table and return its rows."""
    work_dir = create_work_folder(spark, "profile-stream")
    table = profiles_table(spark, f"{work_dir}/profiles")
    events = replay_events(
        spark,
        data_dir,
        "_id",
        "device_id",
        "time_stamp",
        "collection",
        *PROFILE_ATTRIBUTES,
    )
    start_device_profiles(
        events, table, RunConfig(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return table.read()
