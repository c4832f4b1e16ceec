"""Time range joins that avoid enumerating every matching pair of rows.

Time is divided into buckets as long as the range, so any range overlaps two buckets. Rows are first
aggregated per second, which bounds a bucket's row count by its duration, even for hot keys. The
per-second results are then joined back to the probe rows, which are salted to guard against skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from shoptrail.functions.times import period_index

_NUM_SALTS = 1024


def asof_join_forward(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], tolerance_seconds: int
) -> DataFrame:
    """Join each probe row to the earliest target values for its key, from 0 to ``tolerance_seconds`` later.

    Both sides need a ``time_stamp``. The remaining non-key columns of ``targets`` are the values and
    are matched independently. Each must sort by time first and be null in rows where it does not
    apply. Unmatched probe rows are kept.
    """
    value_cols = [name for name in targets.columns if name not in (*keys, "time_stamp")]
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in value_cols)
    per_second = _aggregate_per_second(
        probes, targets, keys, *[F.min(name).alias(name) for name in value_cols]
    )
    # Replicate each target into the previous bucket, whose probe rows can also match it.
    replicated = per_second.withColumn(
        "_cells_back", expr(f"explode(if({has_value}, array(0, 1), array(0)))")
    )
    lookahead_window = (
        Window.partitionBy(
            *keys, period_index("time_stamp", tolerance_seconds) - col("_cells_back")
        )
        .orderBy(desc("time_stamp"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def get_earliest_value(name: str) -> Column:
        delay = F.min(when(isnotnull(name), col("time_stamp"))).over(
            lookahead_window
        ) - col("time_stamp")
        return when(delay <= tolerance_seconds, F.min(name).over(lookahead_window))

    results = (
        replicated.withColumns({name: get_earliest_value(name) for name in value_cols})
        .where("_cells_back = 0")
        .where(has_value)
    )
    return _join_salted_results(probes, results, keys, value_cols)


def with_lookback_summary(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lookback_seconds: int,
) -> DataFrame:
    """Add to each probe row a summary of its key's targets over the preceding ``lookback_seconds``, both ends inclusive.

    Both sides need a ``time_stamp``, and the targets' ``value_col`` must sort by time first. The summary
    columns are ``marks`` (the match count) and the ``first`` and ``last`` value (null if nothing matches).
    """
    agg_exprs = [
        count(value_col).alias("marks"),
        F.min(value_col).alias("first"),
        F.max(value_col).alias("last"),
    ]
    # Replicate each target into the next bucket, at the last second it is still in range. A probe row then
    # only needs its own bucket: the originals at or before its timestamp and the replicas at or after it.
    replicated = (
        _aggregate_per_second(probes, targets, keys, *agg_exprs)
        .withColumn(
            "_repeat", expr("explode(if(marks > 0, array(false, true), array(false)))")
        )
        .withColumn("_at", expr(f"time_stamp + if(_repeat, {lookback_seconds}, 0)"))
        .withColumn("_cell", period_index("_at", lookback_seconds))
    )
    bucket_window = Window.partitionBy(*keys, "_cell")
    is_replica = col("_repeat")

    def aggregate_both_directions(
        agg_func: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        return (
            agg_func(when(~is_replica, col(name))).over(bucket_window.orderBy("_at")),
            agg_func(when(is_replica, col(name))).over(
                bucket_window.orderBy(desc("_at"))
            ),
        )

    current_bucket_count, previous_bucket_count = aggregate_both_directions(
        F.sum, "marks"
    )
    summary_cols = {
        "marks": current_bucket_count + coalesce(previous_bucket_count, lit(0)),
        "first": least(*aggregate_both_directions(F.min, "first")),
        "last": greatest(*aggregate_both_directions(F.max, "last")),
    }
    results = replicated.withColumns(summary_cols).where("NOT _repeat AND marks > 0")
    return _join_salted_results(probes, results, keys, list(summary_cols)).fillna(
        {"marks": 0}
    )


def _salt(probes: DataFrame) -> Column:
    return pmod(xxhash64(*probes.columns), lit(_NUM_SALTS)).alias("_salt")


def _aggregate_per_second(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate both sides to one row per key and second, collecting the salts used by its probe rows."""
    combined = probes.select(*keys, "time_stamp", _salt(probes)).unionByName(
        targets, allowMissingColumns=True
    )
    return combined.groupBy(*keys, "time_stamp").agg(
        collect_set("_salt").alias("_salts"), *agg_exprs
    )


def _join_salted_results(
    probes: DataFrame,
    results: DataFrame,
    keys: Sequence[str],
    result_cols: Sequence[str],
) -> DataFrame:
    salted_results = results.select(
        *keys, "time_stamp", explode("_salts").alias("_salt"), *result_cols
    )
    return (
        probes.select("*", _salt(probes))
        .join(salted_results, [*keys, "time_stamp", "_salt"], "left")
        .drop("_salt")
    )
