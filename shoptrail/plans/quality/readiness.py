"""Pre-run checks that the expected datasets exist and are not empty."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from shoptrail.errors import MissingDatasetError, MissingSettingError
from shoptrail.plans.revenue.totals import read_totals
from shoptrail.settings import Settings
from shoptrail.sources import datasets
from shoptrail.sources.dumps import (
    ARCHIVE_PREFIX,
    AUDIT_ONLY,
    Dumps,
    DumpScan,
    open_dumps,
)
from shoptrail.sources.event_collections import read_collection
from shoptrail.sources.paths import StoragePath
from shoptrail.sources.topics import open_topic

log = logging.getLogger(__name__)

EXPECTED_DATASETS = (
    datasets.EVENTS,
    datasets.RAW_DOCUMENTS,
    datasets.MESSAGES,
    datasets.DUMP_ARCHIVE,
    datasets.STORED_TOTALS,
    datasets.EVENT_ARCHIVE,
)

# Returns a dataset's records or raises ``MissingDatasetError``.
Reader = Callable[[], DataFrame]

_LOG_LEVELS = {
    "missing": logging.ERROR,
    "empty": logging.WARNING,
    "ready": logging.INFO,
}


class DatasetStatus(NamedTuple):
    """A dataset's status (ready, empty or missing) and row count, which is None if the dataset is missing."""

    dataset: str
    status: str
    row_count: int | None


def check_datasets(readers: Mapping[str, Reader]) -> list[DatasetStatus]:
    """Count the rows of all datasets in one query. Log missing datasets as errors and empty ones as warnings."""
    existing_dfs = {}
    for name, reader in readers.items():
        with suppress(MissingDatasetError):
            existing_dfs[name] = reader()
    # A count is only pushed down when it sits directly above its scan. If pushed down, it is null for an empty source.
    count_dfs = [
        df.select(lit(name).alias("name"), F.count("*"))
        for name, df in existing_dfs.items()
    ]
    counts = dict(reduce(DataFrame.union, count_dfs).collect()) if count_dfs else {}
    statuses = []
    for name in readers:
        count = (counts[name] or 0) if name in existing_dfs else None
        status = "missing" if count is None else "ready" if count else "empty"
        log.log(
            _LOG_LEVELS[status],
            "Dataset %s is %s%s",
            name,
            status,
            f" with {count} rows" if count else "",
        )
        statuses.append(DatasetStatus(name, status, count))
    return statuses


def raise_if_missing(statuses: Sequence[DatasetStatus]) -> None:
    """Raise ``MissingDatasetError`` listing all missing datasets, if there are any."""
    if missing := [entry.dataset for entry in statuses if entry.status == "missing"]:
        raise MissingDatasetError(f"Missing datasets: {', '.join(missing)}")


def table_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one placeholder row per record of a Parquet dataset or table, without reading any of its columns."""
    if not StoragePath(spark, path).exists():
        raise MissingDatasetError(f"There is no dataset at {path}")
    return datasets.read_dataset(spark, path, {"_absent": "boolean"})


def dump_records(dumps: Dumps) -> DataFrame:
    """Return one placeholder row per document in the intact dump files."""
    return (
        DumpScan(dumps, AUDIT_ONLY)
        .intact_spans()
        .select(explode(expr("array_repeat(0, int(span_documents))")))
    )


def run_readiness_job(
    spark: SparkSession, settings: Settings, names: Sequence[str] = EXPECTED_DATASETS
) -> None:
    """Check ``names`` in the ``data`` folder and every other configured location, then raise if any is missing."""
    readers_by_kind = {
        "documents": table_records,
        "collection": read_collection,
        "topic": _read_topic_records,
        "target": lambda *_: read_totals(spark, settings),
        "dumps": _read_dump_records,
    }
    readers = (
        _build_folder_readers(spark, settings.data, names) if settings.data else {}
    )
    readers |= {
        kind: partial(reader, spark, location)
        for kind, reader in readers_by_kind.items()
        if (location := getattr(settings, kind))
    }
    if not readers:
        raise MissingSettingError(
            f"Missing settings: one of data, {', '.join(readers_by_kind)}"
        )
    raise_if_missing(check_datasets(readers))


def _build_folder_readers(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, Reader]:
    return {
        name: partial(table_records, spark, datasets.dataset_path(data_dir, name))
        for name in names
    }


def _read_topic_records(spark: SparkSession, location: str) -> DataFrame:
    topic = open_topic(spark, location)
    if not topic.exists():
        raise MissingDatasetError("There is no such topic")
    return topic.read()


def _read_dump_records(spark: SparkSession, location: str) -> DataFrame:
    if not all(
        StoragePath(spark, path).exists()
        for path in location.removeprefix(ARCHIVE_PREFIX).split(",")
    ):
        raise MissingDatasetError(f"Not all of {location} exists")
    return dump_records(open_dumps(spark, location))


def dataset_readiness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readiness status and row count of each expected dataset."""
    columns = zip(
        *check_datasets(_build_folder_readers(spark, data_dir, EXPECTED_DATASETS))
    )
    schema = pa.schema(
        zip(DatasetStatus._fields, [pa.string(), pa.string(), pa.int64()])
    )
    return spark.createDataFrame(pa.table(list(map(list, columns)), schema=schema))
