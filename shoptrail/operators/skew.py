"""Utilities for mitigating data skew and balancing work across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    floor,
    getbit,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions import ColumnOrName, to_column

MAX_HOT_KEYS = 1000
BITMAP_BITS = 1 << 26

_TASK_GROUPS = 256
_MIN_BYTES_PER_CORE = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
    heavy_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup table, handling skewed join keys.

    ``lookup_df`` has one row per key, with a ``weight`` column giving that key's row count.
    Materialize it first so that its size is known. If it fits within the session's broadcast
    threshold, it is broadcast in full. Otherwise only the top ``heavy_keys`` keys by weight are
    broadcast. Rows with those hot keys are salted in the shuffle join that resolves the remaining
    keys, none of which can account for more than ``1 / heavy_keys`` of the rows.
    """
    keys = list(keys)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    if estimate_size_bytes(lookup_df) <= _get_broadcast_threshold(df.sparkSession):
        return df.join(broadcast(lookup_df), keys, how).select(*df.columns, *value_cols)
    packed_lookup = lookup_df.select(*keys, struct(*value_cols).alias("_facts"))
    hot_key_lookup = (
        packed_lookup.orderBy(desc(f"_facts.{weight}"), *keys)
        .limit(heavy_keys)
        .withColumnRenamed("_facts", "_heavy")
    )
    salt = when(isnull("_heavy"), xxhash64(*keys)).otherwise(xxhash64(*df.columns))
    joined = (
        df.join(broadcast(hot_key_lookup), keys, "left")
        .withColumn("_lane", salt)
        .join(
            packed_lookup.withColumn("_lane", xxhash64(*keys)), [*keys, "_lane"], "left"
        )
        .withColumn("_facts", coalesce("_heavy", "_facts"))
    )
    if how == "inner":
        joined = joined.where("_facts IS NOT NULL")
    return joined.select(*df.columns, "_facts.*")


def split_by_bitmap(df: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ID may be in ``ids`` and rows whose ID definitely is not.

    ``ids`` must be materialized and have a single integer column, named like the ID column of ``df``.
    It is hashed into a broadcast bitmap of at most ``BITMAP_BITS`` bits. The false positive rate
    grows with the number of IDs.
    """
    (id_col,) = ids.columns

    def get_bit_position(source_df: DataFrame) -> tuple[Column, Column]:
        bit_index = pmod(
            coalesce(source_df[id_col].cast("bigint"), lit(0)), lit(BITMAP_BITS)
        ).cast("int")
        return shiftright(bit_index, 6), bit_index % 64

    word, bit = get_bit_position(ids)
    bit_positions = ids.select(word.alias("word"), bit.alias("bit"))
    bitmap = broadcast(
        bit_positions.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )
    word, bit = get_bit_position(df)
    is_bit_set = (word == bitmap["word"]) & (getbit(bitmap["bits"], bit) == 1)
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )


def shard_salt(
    key_row_count: ColumnOrName, rows_per_shard: int, *hash_cols: ColumnOrName
) -> Column:
    """Return the salt for a row whose key has ``key_row_count`` rows. Keys with few rows use a single shard."""
    return pmod(xxhash64(*hash_cols), _shard_count(key_row_count, rows_per_shard))


def explode_shard_salts(key_row_count: ColumnOrName, rows_per_shard: int) -> Column:
    """Return a generator column that replicates a row for each salt :func:`shard_salt` can assign to its key."""
    return explode(sequence(lit(0), _shard_count(key_row_count, rows_per_shard) - 1))


def _shard_count(key_row_count: ColumnOrName, rows_per_shard: int) -> Column:
    return floor(to_column(key_row_count) / rows_per_shard) + 1


def task_group() -> Column:
    """Map the partition ID to one of a fixed number of task groups.

    Sketches are merged per group first, so that no single task receives all of them.
    """
    return spark_partition_id() % _TASK_GROUPS


def repartition_small_scan(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
    """Repartition a scan that is too small to be split across all cores. Larger scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *partition_cols)
        if estimate_size_bytes(df) < num_cores * _MIN_BYTES_PER_CORE
        else df
    )
