"""Materialize intermediate results in storage shared across the cluster.

Materializing a result truncates its lineage: it is computed only once, survives executor loss,
and gives the planner accurate size statistics for choosing a join strategy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from shoptrail.errors import MissingSettingError
from shoptrail.session import is_local
from shoptrail.sources.paths import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_owned_folders: set[str] = set()


class Stored(NamedTuple):
    """A DataFrame materialized in a work folder, with the row count and metrics observed during the write."""

    rows: DataFrame
    size: int
    measures: dict[str, Any]
    folder: str

    def discard(self) -> None:
        """Delete the backing files. ``rows`` cannot be read afterwards."""
        _delete_work_folder(self.rows.sparkSession, self.folder)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise MissingSettingError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder and register it for cleanup."""
    work_dir = f"{get_shared_folder(spark)}/shoptrail/{label}-{uuid.uuid4().hex}"
    _owned_folders.add(work_dir)
    return work_dir


def write_intermediate(
    df: DataFrame, label: str, replaces: Stored | None = None, **metrics: Column
) -> Stored:
    """Write ``df`` to a work folder, computing the row count and aggregate ``metrics`` in the same pass.

    Iterative callers pass the previous result as ``replaces``, which is discarded once the write succeeds.
    """
    spark = df.sparkSession
    work_dir = create_work_folder(spark, label)
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    df.observe(observation, count("*").alias("_rows"), *aggregates).write.parquet(
        work_dir
    )
    observed_metrics = observation.get
    if replaces:
        replaces.discard()
    return Stored(
        spark.read.schema(df.schema).parquet(work_dir),
        observed_metrics.pop("_rows"),
        observed_metrics,
        work_dir,
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a work folder and read it back."""
    work_dir = create_work_folder(df.sparkSession, label)
    df.write.parquet(work_dir)
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the work folders created within the block. Results must be consumed inside it."""
    existing_dirs = set(_owned_folders)
    try:
        yield
    finally:
        for work_dir in _owned_folders - existing_dirs:
            _delete_work_folder(spark, work_dir)


def _delete_work_folder(spark: SparkSession, work_dir: str) -> None:
    if work_dir in _owned_folders:
        path = StoragePath(spark, work_dir)
        path.filesystem.delete(path.hadoop_path, True)
        _owned_folders.discard(work_dir)
