"""Write results as plain folders of Parquet or JSON Lines files that any tool can read."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from shoptrail.errors import FolderInUseError
from shoptrail.schemas import Fields
from shoptrail.sources.paths import StoragePath

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Timestamps are exported as ISO 8601 in UTC, regardless of the session time zone.
_ISO_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def empty_dataframe(spark: SparkSession, fields: Fields) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in fields.items()
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrameWriter], None]) -> int:
    """Run a write and return the number of rows written, without recomputing the DataFrame."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")).write)
    return observation.get["rows"]


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Replace a folder's contents with ``df`` and return the row count.

    Previous output stays in place until the new write completes. It is then moved to
    ``<path>.replaced-<id>``, never deleted. Raises ``FolderInUseError`` if the folder holds other data.
    """
    target = StoragePath(df.sparkSession, path)
    options = _SUCCESS_MARKER_OPTIONS | (
        _ISO_TIMESTAMP_OPTIONS if file_format == "json" else {}
    )

    def write_to(folder: StoragePath) -> int:
        return write_and_count(
            df,
            lambda writer: writer.save(
                folder.path, file_format, "append", list(partition_by), **options
            ),
        )

    if not target.holds_anything():
        return write_to(target)
    if not ((target / _SUCCESS_MARKER).exists() or (target / "_temporary").exists()):
        raise FolderInUseError(
            f"{path} holds something other than the result of an earlier run"
        )
    staging = target.sibling("incoming")
    row_count = write_to(staging)
    target.rename(target.sibling("replaced"))
    staging.rename(target)
    return row_count


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet with :func:`write_folder` and return a DataFrame that reads it back."""
    write_folder(rebalance_for_write(df, partition_by), path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the output partition columns to avoid small files. Skewed partitions are split."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Append rows to a Parquet folder partitioned by ``column``."""
    rebalance_for_write(df, [column]).write.parquet(
        path, mode="append", partitionBy=column
    )


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, such as the day."""
    return [value for (value,) in df.select(column).distinct().collect()]


def export_json(df: DataFrame, path: str) -> int:
    """Write one UTF-8 JSON object per row, omitting null fields. Skip the write if there are no rows."""
    return 0 if df.isEmpty() else write_folder(df, path, "json")


def export_json_text(lines: DataFrame, path: str) -> int:
    """Like :func:`export_json`, for a single column of already serialized JSON records."""
    return 0 if lines.isEmpty() else write_folder(lines, path, "text")
