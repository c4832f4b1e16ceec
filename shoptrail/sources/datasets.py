"""Readers for the shop's datasets, stored at ``<data_dir>/NAME.parquet`` as Parquet files or job-managed tables."""

from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoptrail.errors import MissingDatasetError
from shoptrail.schemas import (
    DUMP_ARCHIVE_FIELDS,
    DUMP_PART_FIELDS,
    EVENT_FIELDS,
    RAW_DOCUMENT_FIELDS,
    TOPIC_FIELDS,
    TOTALS_FIELDS,
    Fields,
    to_ddl,
)
from shoptrail.sources.files import empty_dataframe
from shoptrail.sources.paths import StoragePath
from shoptrail.sources.tables import open_table_if_exists

EVENTS = "shop_events"
RAW_DOCUMENTS = "raw_documents"
MESSAGES = "topic_messages"
DUMP_ARCHIVE = "dump_files"
LEGACY_DUMPS = "legacy_dumps"
STORED_TOTALS = "stored_totals"
EVENT_ARCHIVE = "event_archive"


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset."""
    return f"{data_dir}/{name}.parquet"


def read_files(
    spark: SparkSession, path: str, fields: Fields, file_format: str = "parquet"
) -> DataFrame:
    """Read files with an explicit schema to avoid a schema inference job."""
    try:
        return spark.read.load(path, format=file_format, schema=to_ddl(fields))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingDatasetError(f"There is no dataset at {path}") from error
        raise


def read_dataset(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read the given columns from the current version of the table at ``path``, or from plain Parquet files."""
    table = open_table_if_exists(spark, path, fields)
    return table.read().select(*fields) if table else read_files(spark, path, fields)


def read_partitions(
    spark: SparkSession,
    path: str,
    fields: Fields,
    partition_column: str,
    values: Collection,
) -> DataFrame:
    """Read the existing Parquet partitions that match ``values``, without listing files in other partitions."""
    partition_paths = list(
        StoragePath(spark, path).matches(
            f"{partition_column}={{{','.join(map(str, values))}}}"
        )
    )
    return (
        spark.read.schema(to_ddl(fields)).parquet(*partition_paths)
        if partition_paths
        else empty_dataframe(spark, fields)
    )


def read_files_or_empty(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read a job's Parquet output, or return an empty DataFrame if the path does not exist yet."""
    return (
        read_files(spark, path, fields)
        if StoragePath(spark, path).exists()
        else empty_dataframe(spark, fields)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    fields: Fields,
    max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory in micro-batches of bounded size."""
    return (
        spark.readStream.schema(to_ddl(fields))
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(path)
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored events, one row per ``_id``."""
    return read_dataset(spark, dataset_path(data_dir, EVENTS), EVENT_FIELDS)


def read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON documents submitted to the collection. A line may be delivered more than once."""
    return read_dataset(
        spark, dataset_path(data_dir, RAW_DOCUMENTS), RAW_DOCUMENT_FIELDS
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic's messages, one row per partition and offset."""
    return read_dataset(spark, dataset_path(data_dir, MESSAGES), TOPIC_FIELDS)


def read_dump_archive(
    spark: SparkSession, data_dir: str, name: str = DUMP_ARCHIVE
) -> DataFrame:
    """Read the collection's BSON dumps, with one row of binary content per file or file part."""
    return read_dataset(
        spark, dataset_path(data_dir, name), DUMP_ARCHIVE_FIELDS | DUMP_PART_FIELDS
    )


def read_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revenue totals stored by a previous period."""
    return read_dataset(spark, dataset_path(data_dir, STORED_TOTALS), TOTALS_FIELDS)
