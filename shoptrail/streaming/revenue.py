"""Incrementally update the revenue table from a message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.revenue import (
    aggregate_exact_totals,
    round_to_cents,
    get_revenue_lines,
)
from shoptrail.plans.revenue.totals import TotalsTable
from shoptrail.schemas import TOTALS_FIELDS, TOTALS_TABLE
from shoptrail.sources.tables import KeyedTable
from shoptrail.streaming.runner import RunConfig, replay_messages
from shoptrail.workspace import create_work_folder


def totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a file-backed revenue table that supports efficient upserts."""
    return KeyedTable(spark, path, TOTALS_FIELDS, ["product_id"])


def start_revenue_totals(
    messages: DataFrame, table: TotalsTable, run: RunConfig
) -> StreamingQuery:
    """Start a query that upserts each batch's updated product totals into a file-backed or database table.

    Streaming state holds one row of exact totals per product. Cumulative totals are written rather than
    increments, so batch writes are idempotent.
    """
    totals = round_to_cents(aggregate_exact_totals(get_revenue_lines(messages)))
    return run.start(
        totals, lambda batch_df, _: table.upsert(batch_df, {"streamed": True})
    )


def stream_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic into a new revenue table and return its rows."""
    work_dir = create_work_folder(spark, "revenue-stream")
    table = totals_table(spark, f"{work_dir}/{TOTALS_TABLE}")
    messages = replay_messages(spark, data_dir, "msg_value")
    start_revenue_totals(
        messages, table, RunConfig(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return table.read()
