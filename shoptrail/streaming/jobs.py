"""Start streaming jobs by name, using the source and sink configured in the settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.plans.revenue.totals import open_totals
from shoptrail.schemas import EVENT_FIELDS, RAW_DOCUMENT_FIELDS
from shoptrail.settings import Settings
from shoptrail.sources.datasets import stream_files
from shoptrail.sources.tables import MAX_SEGMENTS
from shoptrail.sources.topics import open_topic
from shoptrail.streaming.archive import start_event_archive
from shoptrail.streaming.carts import matches_table, start_cart_matching
from shoptrail.streaming.counts import (
    hourly_counts_table,
    start_hourly_counts,
    start_trending_products,
    trending_table,
)
from shoptrail.streaming.devices import (
    profiles_table,
    sessions_table,
    start_device_profiles,
    start_device_sessions,
)
from shoptrail.streaming.publishing import start_document_publisher
from shoptrail.streaming.revenue import start_revenue_totals
from shoptrail.streaming.runner import RunConfig

_EVENT_STREAMS = {
    "sessions": (start_device_sessions, sessions_table),
    "profiles": (start_device_profiles, profiles_table),
    "cart-matches": (start_cart_matching, matches_table),
    "trending": (start_trending_products, trending_table),
}

STREAM_NAMES = ("revenue", "publish", "archive", "hourly-counts", *_EVENT_STREAMS)


def start_stream(
    spark: SparkSession, name: str, settings: Settings, interval: str | None = None
) -> StreamingQuery:
    """Start one of ``STREAM_NAMES``. Without a trigger ``interval``, it processes all available data and stops."""
    run = RunConfig(settings.checkpoint, interval)

    def read_topic_stream(*required_settings: str) -> DataFrame:
        settings.require("topic", *required_settings, "checkpoint")
        return open_topic(spark, settings.topic).read_stream()

    if name == "revenue":
        return start_revenue_totals(
            read_topic_stream("target"), open_totals(spark, settings, MAX_SEGMENTS), run
        )
    if name == "archive":
        return start_event_archive(read_topic_stream("output"), settings.output, run)
    if name == "hourly-counts":
        return start_hourly_counts(
            read_topic_stream("output"),
            hourly_counts_table(spark, settings.output),
            run,
        )
    if name == "publish":
        settings.require("documents", "topic", "quarantine", "checkpoint")
        raw_documents = stream_files(spark, settings.documents, RAW_DOCUMENT_FIELDS)
        return start_document_publisher(
            raw_documents, open_topic(spark, settings.topic), settings.quarantine, run
        )
    start_query, table_factory = _EVENT_STREAMS[name]
    settings.require("events", "output", "checkpoint")
    return start_query(
        stream_files(spark, settings.events, EVENT_FIELDS),
        table_factory(spark, settings.output),
        run,
    )
