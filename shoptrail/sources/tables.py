"""Parquet tables with atomic commits.

Each write goes to a new segment folder and becomes visible once a small commit file lists it. If a
job fails before committing, the previous version remains readable. The commit also stores the job's
progress, so the data and its checkpoint are always consistent.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from shoptrail.errors import FolderInUseError
from shoptrail.schemas import Fields, to_ddl
from shoptrail.sources.files import (
    rebalance_for_write,
    empty_dataframe,
    write_and_count,
)
from shoptrail.sources.paths import StoragePath

Progress = dict[str, Any]

MAX_SEGMENTS = 32

_VERSION = "_version"


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    base: str | None = None
    segments: list[str] = field(default_factory=list)
    progress: Progress = field(default_factory=dict)
    key: Fields = field(default_factory=dict)

    @property
    def parts(self) -> int:
        return len(self.segments) + bool(self.base)


class FolderTable:
    """A single-writer table that supports append and overwrite. It is empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, fields: Fields):
        self.spark = spark
        self.fields = dict(fields)
        self.key: list[str] = []
        self._stored_fields = self.fields
        self._folder = StoragePath(spark, path)
        self._commits = self._folder / "_commits"
        self._known = _Commit()

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._latest().version > 0

    def create_if_absent(self, copy_of: str | None = None) -> Self:
        """Create the table if it does not exist, either empty or as a shallow clone of ``copy_of``.

        The source may be Parquet files or another table. Its files are shared and never modified.
        """
        if not self.exists():
            self._claim_folder()
            if source := copy_of and open_table_if_exists(self.spark, copy_of, {}):
                source_commit = source._latest()
                self._commit(
                    _Commit(
                        source_commit.version,
                        source_commit.base,
                        source._segment_urls(source_commit.segments),
                    )
                )
            else:
                self._commit(
                    _Commit(
                        version=1,
                        base=copy_of and StoragePath(self.spark, copy_of).url(),
                    )
                )
        return self

    def progress(self) -> Progress:
        """Return the input progress recorded by all committed writes."""
        return self._latest().progress

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the DataFrame."""
        return self._scan(self._latest())

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._write(df, self._latest(), progress)

    def replace(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(
            df, replace(self._latest(), base=None, segments=[]), progress
        )

    def _latest(self) -> _Commit:
        """Return the latest commit.

        A streaming job accumulates commits for months, so they are listed only if the cached one may be stale.
        """
        if (
            not self._known.version
            or self._commit_file(self._known.version + 1).exists()
        ):
            if latest_path := next(self._commits.matches("*.json"), None):
                self._known = _Commit(
                    **json.loads(StoragePath(self.spark, latest_path).read_text())
                )
        return self._known

    def _segment_urls(self, segments: Sequence[str]) -> list[str]:
        """Resolve segments to URLs. Segments shared with another table are already stored as URLs."""
        table_url = self._folder.url()
        return [
            segment if ":" in segment else f"{table_url}/{segment}"
            for segment in segments
        ]

    def _scan(self, commit: _Commit) -> DataFrame:
        paths = self._segment_urls(commit.segments)
        if commit.base:
            paths.append(commit.base)
        if not paths:
            return empty_dataframe(self.spark, self._stored_fields)
        return self.spark.read.schema(to_ddl(self._stored_fields)).parquet(*paths)

    def _write(self, df: DataFrame, parent: _Commit, progress: Progress | None) -> int:
        if parent.version == 0:
            self._claim_folder()
        version = parent.version + 1
        segment = f"segment-{version:08d}-{uuid.uuid4().hex[:12]}"
        row_count, new_segments = self._save(self._to_stored(df, version), segment)
        self._commit(
            _Commit(
                version,
                parent.base,
                parent.segments + new_segments,
                parent.progress | (progress or {}),
            )
        )
        return row_count

    def _save(self, df: DataFrame, segment: str) -> tuple[int, list[str]]:
        return write_and_count(
            df, lambda writer: writer.parquet(f"{self._folder.path}/{segment}")
        ), [segment]

    def _to_stored(self, df: DataFrame, version: int) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self._stored_fields.items()
            ]
        )

    def _claim_folder(self) -> None:
        if self._folder.holds_anything() and not self._commits.exists():
            raise FolderInUseError(
                f"{self._folder.path} holds other data; start a new table as a copy of it"
            )
        self._commits.filesystem.mkdirs(self._commits.hadoop_path)

    def _commit(self, commit: _Commit) -> None:
        commit_json = json.dumps(
            asdict(commit) | {"key": {name: self.fields[name] for name in self.key}}
        )
        self._commit_file(commit.version).create_text(commit_json)
        self._known = _Commit(**json.loads(commit_json))

    def _commit_file(self, version: int) -> StoragePath:
        return self._commits / f"{version:012d}.json"


class DailyTable(FolderTable):
    """A table partitioned by day, so an update rewrites only the affected partitions.

    Input rows must include a ``day`` column (days since the epoch) in addition to the table's fields.
    """

    def __init__(self, spark: SparkSession, path: str, fields: Fields):
        super().__init__(spark, path, fields)
        self._stored_fields = self.fields | {"day": "bigint"}

    def read(self) -> DataFrame:
        return super().read().drop("day")

    def days(self) -> set[int]:
        """Return the days that have rows."""
        return set(map(_parse_partition_day, self._latest().segments))

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read the partitions for the given days, including the ``day`` column."""
        return self._scan(
            _Commit(
                segments=[
                    segment
                    for segment in self._latest().segments
                    if _parse_partition_day(segment) in days
                ]
            )
        )

    def replace_days(
        self, df: DataFrame, days: Collection[int], progress: Progress | None = None
    ) -> int:
        """Overwrite the partitions for the given days with ``df``."""
        retained_segments = [
            segment
            for segment in self._latest().segments
            if _parse_partition_day(segment) not in days
        ]
        return self._write(
            df, replace(self._latest(), segments=retained_segments), progress
        )

    def _save(self, df: DataFrame, segment: str) -> tuple[int, list[str]]:
        folder = self._folder / segment
        rebalanced = rebalance_for_write(
            df.withColumn("on_day", col("day")), ["on_day"]
        )
        row_count = write_and_count(
            rebalanced, lambda writer: writer.parquet(folder.path, partitionBy="on_day")
        )
        return row_count, [
            f"{segment}/on_day={_parse_partition_day(path)}"
            for path in folder.matches("on_day=*")
        ]


def _parse_partition_day(part: str) -> int:
    return int(part.rpartition("=")[2])


class KeyedTable(FolderTable):
    """A merge-on-read table with one row per key, where upsert cost is proportional to the rows changed.

    Changes are appended as new segments, and reads deduplicate to the latest row per key. Once there
    are more than ``max_segments`` segments to scan, they are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Fields,
        key: Sequence[str],
        max_segments: int = MAX_SEGMENTS,
    ):
        super().__init__(spark, path, fields)
        self.key = list(key)
        self._max_segments = max_segments
        self._stored_fields = self.fields | {_VERSION: "bigint"}

    def read(self) -> DataFrame:
        commit = self._latest()
        df = self._scan(commit)
        if commit.parts > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(desc(_VERSION))
            df = df.withColumn("_age", row_number().over(dedup_window)).where(
                "_age = 1"
            )
        return df.select(*self.fields)

    def upsert(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Insert or replace one row per key."""
        commit = self._latest()
        row_count = self._write(df, commit, progress)
        if commit.parts >= self._max_segments:
            self.replace(self.read())
        return row_count

    def _to_stored(self, df: DataFrame, version: int) -> DataFrame:
        return super()._to_stored(df.withColumn(_VERSION, lit(version)), version)


def open_table_if_exists(
    spark: SparkSession, path: str, fields: Fields
) -> FolderTable | None:
    """Open the table at ``path`` to read ``fields`` plus any key columns. Return None if it does not exist."""
    table = FolderTable(spark, path, fields)
    if not table.exists():
        return None
    key_fields = table._latest().key
    return (
        KeyedTable(spark, path, {**fields, **key_fields}, list(key_fields))
        if key_fields
        else table
    )
