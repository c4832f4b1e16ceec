"""Export nine behaviour fields of the stored events as JSON Lines, with optional sampling and pseudonymisation."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr, lit, pmod, xxhash64

from shoptrail.functions.text import is_non_empty, normalize_email, pseudonymize
from shoptrail.functions.urls import strip_query
from shoptrail.operators.ordering import top_n_per_group
from shoptrail.schemas import BEHAVIOUR_FIELDS, BEHAVIOUR_SCALARS
from shoptrail.settings import Settings
from shoptrail.sources.datasets import EVENTS, dataset_path, read_events
from shoptrail.sources.event_collections import read_collection
from shoptrail.sources.files import export_json
from shoptrail.workspace import create_work_folder

log = logging.getLogger(__name__)

SAMPLE_SEED = 1

_SAMPLE_RESOLUTION = 1_000_000


class ExportResult(NamedTuple):
    """Result of an export: the record count, the records read back from the output, and an example JSON line."""

    count: int
    records: DataFrame
    example: str | None


def export_records(records: DataFrame, path: str) -> ExportResult:
    """Overwrite the export at ``path`` with the records. Empty input leaves any existing export untouched."""
    count = export_json(records, path)
    if not count:
        log.warning("There are no records, so nothing was written to %s", path)
        return ExportResult(0, records.limit(0), None)
    spark = records.sparkSession
    log.info("Exported %d records to %s", count, path)
    return ExportResult(
        count,
        spark.read.schema(records.schema).json(path),
        spark.read.text(path).first().value,
    )


def pseudonymise_events(events: DataFrame, salt: str) -> DataFrame:
    """Select shareable behaviour fields, tokenising device ids and emails and stripping URL query strings."""
    return events.select(
        "_id",
        pseudonymize("device_id", salt).alias("device_token"),
        pseudonymize(normalize_email("email_address"), salt).alias("email_token"),
        "time_stamp",
        strip_query("current_url").alias("current_page"),
        strip_query("referrer_url").alias("referrer_page"),
        "collection",
        "product_id",
    )


def sample_devices(
    events: DataFrame, fraction: float, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return all events for a ``fraction`` of devices, sampled deterministically by hashing the device id and seed."""
    hash_bucket = pmod(xxhash64(lit(seed), "device_id"), lit(_SAMPLE_RESOLUTION))
    return events.where(
        is_non_empty("device_id") & (hash_bucket < fraction * _SAMPLE_RESOLUTION)
    )


def preview_events(events: DataFrame, rows_per_type: int = 3) -> DataFrame:
    """Return the behaviour fields of the first events of each type, ordered by id for a deterministic result."""
    records = events.withColumn("option_count", array_size("option"))
    first_records = top_n_per_group(
        records, ["collection"], ["_id"], rows_per_type, "sample_no"
    )
    other_cols = [
        name for name in BEHAVIOUR_SCALARS if name not in ("_id", "collection")
    ]
    return first_records.select(
        "_id", "collection", "sample_no", *other_cols, "option_count"
    )


def run_export_job(
    spark: SparkSession,
    settings: Settings,
    *,
    device_share: float | None = None,
    pseudonymise: bool = False,
) -> ExportResult:
    """Export ``collection`` to ``output``, with optional device sampling and pseudonymisation."""
    settings.require("collection", "output", *(("salt",) if pseudonymise else ()))
    records = read_collection(spark, settings.collection).select(*BEHAVIOUR_FIELDS)
    if device_share is not None:
        records = sample_devices(records, device_share)
    return export_records(
        pseudonymise_events(records, settings.salt) if pseudonymise else records,
        settings.output,
    )


def _options_as_text() -> Column:
    field_names = ("option_label", "option_id", "value_label", "value_id")
    fields_sql = ", ".join(f"coalesce(entry.{name}, '')" for name in field_names)
    return expr(
        f"array_join(transform(option, entry -> concat_ws('|', {fields_sql})), ';')"
    )


def _create_export_settings(
    spark: SparkSession, data_dir: str, salt: str | None = None
) -> Settings:
    return Settings(
        collection=dataset_path(data_dir, EVENTS),
        output=create_work_folder(spark, "export"),
        salt=salt,
    )


def export_behaviour_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every stored event, and return the records read back with their options as text."""
    records = run_export_job(spark, _create_export_settings(spark, data_dir)).records
    return records.select(
        *BEHAVIOUR_SCALARS,
        array_size("option").alias("option_count"),
        _options_as_text().alias("option_text"),
    )


def pseudonymised_export(
    spark: SparkSession, data_dir: str, salt: str = "export-salt"
) -> DataFrame:
    """Export every stored event with pseudonymised identifiers. Use a secret ``salt`` if the result will be shared."""
    return run_export_job(
        spark, _create_export_settings(spark, data_dir, salt), pseudonymise=True
    ).records


def device_sample_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full event history for a 10% sample of devices, and return the events read back."""
    records = run_export_job(
        spark, _create_export_settings(spark, data_dir), device_share=0.1
    ).records
    return records.select("_id", "device_id", "time_stamp", "collection", "product_id")


def first_records_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the export with three records of every event type."""
    return preview_events(read_events(spark, data_dir))
