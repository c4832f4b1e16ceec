"""Incremental loading of new messages into the revenue table.

The table stores exact totals alongside those rounded to cents, so rounding errors do not accumulate.
Offsets are committed together with the totals, which makes each run atomic.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from shoptrail.errors import FolderInUseError, MissingSettingError
from shoptrail.operators.revenue import (
    aggregate_exact_totals,
    round_to_cents,
    get_revenue_lines,
)
from shoptrail.plans.revenue.totals import new_target
from shoptrail.schemas import REVENUE_TYPE, TOTAL_COLUMNS, TOTALS_FIELDS, to_ddl
from shoptrail.settings import Settings
from shoptrail.sources.datasets import MESSAGES, STORED_TOTALS, dataset_path
from shoptrail.sources.tables import KeyedTable
from shoptrail.sources.topics import Offsets, Topic, open_topic

log = logging.getLogger(__name__)

_FIELDS = TOTALS_FIELDS | {
    "exact": f"struct<{to_ddl(dict.fromkeys(TOTAL_COLUMNS, REVENUE_TYPE))}>"
}


def running_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a revenue table that supports incremental loads."""
    return KeyedTable(spark, path, _FIELDS, ["product_id"])


def get_saved_offsets(table: KeyedTable) -> dict[int, int]:
    """Return the highest offset committed to the table for each partition."""
    return {
        int(partition): offset
        for partition, offset in table.progress().get("offsets", {}).items()
    }


def load_new_messages(
    topic: Topic, table: KeyedTable, through: Offsets | None = None
) -> bool:
    """Load messages after the saved offsets, up to ``through`` or the topic's end. Return False if there are none."""
    saved_offsets = get_saved_offsets(table)
    end_offsets = topic.end_offsets(after=saved_offsets) if through is None else through
    end_offsets = {
        partition: end
        for partition, end in end_offsets.items()
        if partition not in saved_offsets or end > saved_offsets[partition]
    }
    if not end_offsets:
        log.info("No new messages")
        return False
    batch_totals = aggregate_exact_totals(
        get_revenue_lines(topic.read(after=saved_offsets, through=end_offsets))
    )
    sum_exprs = [
        expr(f"if(count({name}) = count(*), try_sum({name}), NULL) AS {name}")
        for name in TOTAL_COLUMNS
    ]
    totals = (
        _to_exact_totals(table.read())
        .union(batch_totals)
        .groupBy("product_id")
        .agg(*sum_exprs)
    )
    table.replace(
        round_to_cents(totals.withColumn("exact", struct(*TOTAL_COLUMNS)), "exact"),
        {"offsets": saved_offsets | end_offsets},
    )
    log.info("Loaded new messages from %d partitions", len(end_offsets))
    return True


def _to_exact_totals(stored_totals: DataFrame) -> DataFrame:
    """Select exact totals. Rows that predate the first run fall back to their rounded totals, treating null as 0."""
    total_exprs = [
        f"if(exact IS NULL, coalesce({name}, 0), exact.{name}) AS {name}"
        for name in TOTAL_COLUMNS
    ]
    return stored_totals.selectExpr("product_id", *total_exprs)


def split_backlog(
    topic: Topic, runs: int, after: Offsets | None = None
) -> list[Offsets]:
    """Return end offsets that split each partition's backlog evenly into ``runs`` batches."""
    offset_ranges = (
        topic.read(after)
        .groupBy("partition_id")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
        .collect()
    )
    return [
        {
            partition: first + (last - first) * run // runs
            for partition, first, last in offset_ranges
        }
        for run in range(1, runs + 1)
    ]


def run_incremental_revenue_job(
    spark: SparkSession, settings: Settings, runs: int = 1
) -> DataFrame:
    """Load the ``topic`` backlog into the table in the ``target`` folder, in ``runs`` separately committed batches."""
    settings.require("topic", "target")
    if settings.target.startswith("jdbc:"):
        raise MissingSettingError(
            "An incremental load needs a folder as its target; stream into a database instead"
        )
    topic = open_topic(spark, settings.topic)
    table = running_totals_table(spark, settings.target)
    if table.progress().get("streamed"):
        raise FolderInUseError(
            f"A stream keeps {settings.target} current, so adding to it would count messages twice"
        )
    for end_offsets in split_backlog(topic, runs, after=get_saved_offsets(table)):
        load_new_messages(topic, table, end_offsets)
    return round_to_cents(_to_exact_totals(table.read()))


def incremental_revenue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic into a copy of the stored revenue table in three runs and return the table."""
    settings = Settings(
        topic=dataset_path(data_dir, MESSAGES), target=new_target(spark)
    )
    running_totals_table(spark, settings.target).create_if_absent(
        copy_of=dataset_path(data_dir, STORED_TOTALS)
    )
    return run_incremental_revenue_job(spark, settings, runs=3)
