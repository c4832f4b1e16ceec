"""Read-only discovery and inventory of the datasets in a folder."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.errors import MissingDatasetError
from shoptrail.plans.quality.readiness import (
    Reader,
    check_datasets,
    dump_records,
    raise_if_missing,
    table_records,
)
from shoptrail.plans.revenue.totals import open_totals
from shoptrail.schemas import (
    BEHAVIOUR_FIELDS,
    DUMP_ARCHIVE_FIELDS,
    TOPIC_FIELDS,
    TOPIC_NAME,
)
from shoptrail.settings import Settings
from shoptrail.sources import datasets
from shoptrail.sources.dumps import (
    open_archived_dumps,
    list_dump_files,
    open_dump_files,
    unpack_archive,
)
from shoptrail.sources.event_collections import collection_table
from shoptrail.sources.files import export_json, write_folder
from shoptrail.sources.paths import StoragePath
from shoptrail.sources.tables import open_table_if_exists
from shoptrail.workspace import create_work_folder

# Matches hidden files and superseded or incomplete job output.
_NON_DATA_PATH_PATTERN = re.compile(
    r"(^|/)[._]|\.(replaced|incoming|draft)-[0-9a-f]{12}(/|$)"
)

_V1_SOURCES = "spark.sql.sources.useV1SourceList"
_AGGREGATE_PUSHDOWN = "spark.sql.parquet.aggregatePushdown"


class InventoryEntry(NamedTuple):
    """A dataset's kind (table, topic, json or dumps), status and record count. Kind and count are None if missing."""

    dataset: str
    kind: str | None
    status: str
    record_count: int | None


def build_inventory(
    spark: SparkSession, folder: str, required: Sequence[str] = ()
) -> list[InventoryEntry]:
    """Count the records of every dataset in a folder and report absent ``required`` datasets as missing.

    A dataset is a top-level file or subfolder, named without its ``.parquet`` suffix. For dumps, only
    documents in intact files are counted.
    """
    discovered = {}
    for path in sorted(StoragePath(spark, folder).matches("*")):
        name = path.rpartition("/")[2]
        if not _NON_DATA_PATH_PATTERN.search(name) and (
            kind_and_reader := _detect_dataset_kind(StoragePath(spark, path))
        ):
            stem = name.removesuffix(".parquet")
            discovered[name if stem in discovered else stem] = kind_and_reader
    discovered |= {
        name: (None, _raise_missing_dataset)
        for name in required
        if name not in discovered
    }
    with _parquet_count_pushdown(spark):
        statuses = check_datasets(
            {name: reader for name, (_, reader) in discovered.items()}
        )
    return [
        InventoryEntry(name, discovered[name][0], status, count)
        for name, status, count in statuses
    ]


@contextmanager
def _parquet_count_pushdown(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable aggregate pushdown to read row counts from Parquet footers. Requires the V2 reader."""
    original_conf = {
        name: spark.conf.get(name) for name in (_V1_SOURCES, _AGGREGATE_PUSHDOWN)
    }
    v1_sources = [
        source
        for source in original_conf[_V1_SOURCES].split(",")
        if source.strip().lower() != "parquet"
    ]
    spark.conf.set(_V1_SOURCES, ",".join(v1_sources))
    spark.conf.set(_AGGREGATE_PUSHDOWN, "true")
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _raise_missing_dataset() -> DataFrame:
    raise MissingDatasetError("The folder holds no such dataset")


def _detect_dataset_kind(entry: StoragePath) -> tuple[str, Reader] | None:
    """Infer a dataset's kind from its first data file. Skip streaming checkpoints (folders containing ``offsets``)."""
    spark, path = entry.spark, entry.path
    if open_table_if_exists(spark, path, {}):
        return "table", partial(table_records, spark, path)
    if (entry / "offsets").exists():
        return None
    for file in _iter_data_files(entry):
        if file.endswith(".bson"):
            return "dumps", lambda: dump_records(
                open_dump_files(list_dump_files(spark, [path]))
            )
        if re.search(r"\.jsonl?$|/part-[^/]*\.txt$", file):
            is_record = col("value").rlike(r"^\s*\{")
            return "json", lambda: spark.read.text(
                path, recursiveFileLookup=True
            ).where(is_record)
        if file.endswith(".parquet"):
            columns = set(spark.read.parquet(file).columns)
            if columns >= DUMP_ARCHIVE_FIELDS.keys():
                return "dumps", lambda: dump_records(
                    open_archived_dumps(spark.read.parquet(path))
                )
            return "topic" if columns >= TOPIC_FIELDS.keys() else "table", partial(
                table_records, spark, path
            )
    return None


def _iter_data_files(entry: StoragePath) -> Iterator[str]:
    root = entry.url()
    files = entry.filesystem.listFiles(entry.hadoop_path, True)
    while files.hasNext():
        file = files.next().getPath().toString()
        if not _NON_DATA_PATH_PATTERN.search(file.removeprefix(root)):
            yield file


def run_inventory_job(
    spark: SparkSession, settings: Settings, required: Sequence[str] = ()
) -> list[InventoryEntry]:
    """Build the full inventory of the ``data`` folder, then raise if any ``required`` dataset is missing."""
    settings.require("data")
    inventory = build_inventory(spark, settings.data, required)
    raise_if_missing(inventory)
    return inventory


def write_shop_datasets(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the datasets in the jobs' storage layout: collections, revenue table, JSON export, topic and dumps."""
    events = datasets.read_events(spark, data_dir)
    collection_table(spark, f"{folder}/events").append(events)
    collection_table(spark, f"{folder}/staging").create_if_absent()
    open_totals(spark, Settings(target=f"{folder}/totals")).append(
        datasets.read_stored_totals(spark, data_dir)
    )
    export_json(events.select(*BEHAVIOUR_FIELDS), f"{folder}/export")
    write_folder(datasets.read_messages(spark, data_dir), f"{folder}/{TOPIC_NAME}")
    unpack_archive(datasets.read_dump_archive(spark, data_dir), f"{folder}/dumps")


def storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shop's data to a new folder in the jobs' layout, then discover its datasets and count their records."""
    folder = create_work_folder(spark, "stock")
    write_shop_datasets(spark, data_dir, folder)
    inventory = build_inventory(spark, folder, ["events", datasets.EVENT_ARCHIVE])
    schema = pa.schema(
        zip(InventoryEntry._fields, [pa.string(), pa.string(), pa.string(), pa.int64()])
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([entry._asdict() for entry in inventory], schema)
    )
