"""Ranking, running totals and lag/lead for groups too large for a single window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shoptrail.functions import ColumnOrName
from shoptrail.operators.skew import estimate_size_bytes
from shoptrail.workspace import materialize

ROWS_PER_CUT = 50_000

_MAX_RANGE_BOUNDARIES = 2048
_BYTES_PER_ROW = 100


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in the column ``place``.

    Spark applies limits of up to 1000 within each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(place, row_number().over(window)).where(col(place) <= count)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group when sorted by ``order_by``."""
    return top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_place"
    ).drop("_place")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], value: str
) -> DataFrame:
    """Add ``total_before`` (the sum of ``value`` over preceding rows in the group) and ``group_total``."""
    summed = _range_partitioned_sum(df, keys, order_by, col(value), _sum_preceding)
    return summed.toDF(*df.columns, "total_before", "group_total")


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``rows_before`` (the number of rows in the group that sort strictly earlier) and ``group_size``."""
    ranked = _range_partitioned_sum(
        df, keys, order_by, lit(1), lambda ordered: rank().over(ordered) - 1
    )
    return ranked.toDF(*df.columns, "rows_before", "group_size")


def _range_partitioned_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    local_prefix_sum: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Append the exclusive prefix sum and the total of ``value`` within each group. Keys must not be null.

    Rows are range-partitioned by sort order into partitions of similar size. Each partition is processed
    independently, and only the partition subtotals are combined per group.
    """
    keys = list(keys) or ["_all"]
    partitioned = df.withColumns(
        {"_value": value, "_all": lit(True)}
    ).repartitionByRange(*keys, *order_by)
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    group_window = Window.partitionBy(*keys)
    range_totals = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("_value").alias("_value"))
        .select(
            *keys,
            "_range",
            _sum_preceding(group_window.orderBy("_range")).alias("_earlier_ranges"),
            F.sum("_value").over(group_window).alias("_all_ranges"),
        )
    )
    prefix_sum = col("_earlier_ranges") + local_prefix_sum(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return partitioned.join(range_totals, [*keys, "_range"]).select(
        *df.columns, prefix_sum, "_all_ranges"
    )


def _sum_preceding(ordered: WindowSpec) -> Column:
    return coalesce(
        F.sum("_value").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return cumulative counts per group and distinct value, for computing exact ranks and percentiles.

    ``ties`` counts rows with the value, ``total_before`` counts rows that precede it in ascending order,
    and ``group_total`` counts all rows in the group.
    """
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("ties"))
    return with_running_total(histogram, keys, [value], "ties")


def covers_percentile(percent: int) -> Column:
    """Test whether a :func:`cumulative_value_counts` row covers the nearest rank, ceil(n × percent / 100)."""
    return expr(
        f"(group_total * {percent} + 99) DIV 100 BETWEEN total_before + 1 AND total_before + ties"
    )


def split_skewed_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_col: str
) -> DataFrame:
    """Renumber ``block_col`` to split skewed blocks into smaller ones, preserving their order.

    A burst of events can make any time block too large. A small sample detects these blocks, and up to
    ``_MAX_RANGE_BOUNDARIES`` sampled rows become split boundaries. Sampling affects only partitioning,
    never results. It costs an extra read of ``df`` unless the input is small, so pass a plain scan.
    """
    if estimate_size_bytes(df) < ROWS_PER_CUT * _BYTES_PER_ROW:
        return df
    sort_key = struct(*keys, *order_by)
    sample = df.where(pmod(xxhash64(*order_by), lit(ROWS_PER_CUT)) == 0)
    skewed = sample.withColumn(
        "_sampled", F.count("*").over(Window.partitionBy(*keys, block_col))
    ).where("_sampled > 2")
    boundary_rows = (
        skewed.orderBy(F.hash(*order_by))
        .limit(_MAX_RANGE_BOUNDARIES)
        .orderBy(sort_key)
        .select(to_json(sort_key))
        .collect()
    )
    if not boundary_rows:
        return df
    boundaries_type = ArrayType(df.select(*keys, *order_by).schema)
    boundaries = from_json(
        lit(f"[{','.join(boundary for (boundary,) in boundary_rows)}]"), boundaries_type
    )
    return df.withColumn(
        block_col,
        col(block_col) + _bisect_right(sort_key, boundaries, len(boundary_rows)),
    )


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    strides = [1 << bit for bit in reversed(range(size.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_col: str,
    value_cols: Sequence[str],
    **offsets: int,
) -> DataFrame:
    """Add one struct column per entry in ``offsets``, holding ``value_cols`` from the row at that offset in the group.

    For example, ``before=-1, after=1`` adds the previous and next rows. Offsets outside the group yield null.
    ``block_col`` must be non-decreasing in sort order, such as a timestamp truncated to the hour. Lag and lead
    are computed within each block, and only the few rows at block boundaries go through a group-wide window.
    """
    value_struct = struct(*value_cols)
    max_offset = max(abs(offset) for offset in offsets.values())
    block_window = Window.partitionBy(*keys, block_col).orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    is_boundary = (
        lag(block_col, max_offset).over(block_window).isNull()
        | lead(block_col, max_offset).over(block_window).isNull()
    )
    block_results = df.withColumns(
        {
            name: lead(value_struct, offset).over(block_window)
            for name, offset in offsets.items()
        }
        | {"_edge": is_boundary}
    )
    boundary_results = block_results.where("_edge").withColumns(
        {
            name: coalesce(name, lead(value_struct, offset).over(group_window))
            for name, offset in offsets.items()
        }
    )
    return block_results.where("NOT _edge").union(boundary_results).drop("_edge")
