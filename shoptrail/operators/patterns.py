"""Sequential pattern mining: find short, frequent subsequences, with gaps allowed.

A set can be represented as a sorted sequence, so the same algorithm also mines frequent itemsets.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shoptrail.functions.text import fingerprint
from shoptrail.operators.skew import skew_join
from shoptrail.workspace import materialize, write_intermediate

# `compact_sequences` preserves all subsequences up to this length.
MAX_PRESERVED_LENGTH = 4


class WeightedSequences(NamedTuple):
    """Distinct ``items`` arrays with their occurrence count as ``weight``, plus the total weight."""

    rows: DataFrame
    total: int


def count_sequences(sequences: DataFrame) -> WeightedSequences:
    """Deduplicate and count ``items`` arrays so that each distinct sequence is mined only once."""
    checkpoint = write_intermediate(
        sequences.groupBy("items").agg(count("*").alias("weight")),
        "sequences",
        total=F.sum("weight"),
    )
    return WeightedSequences(checkpoint.rows, checkpoint.measures["total"] or 0)


def mine_frequent_patterns(
    sequences: WeightedSequences, min_count: int, max_length: int
) -> list[DataFrame]:
    """Find every ``pattern`` that occurs in at least ``min_count`` sequences, with its support ``count``.

    Returns one DataFrame per pattern length, starting at 1. A pattern can only be frequent if its
    items and its prefix are, so infrequent items are pruned from the sequences and each level only
    extends the frequent patterns of the previous level.
    """
    items = sequences.rows.select(
        fingerprint("items").alias("id"),
        "weight",
        posexplode("items").alias("at", "item"),
    )
    distinct_items = sequences.rows.select(
        "weight", explode(array_distinct("items")).alias("item")
    )
    frequent_items = materialize(
        _filter_by_support(distinct_items, "item", min_count), "frequent-items"
    )
    pruned = (
        skew_join(items, frequent_items, ["item"], "count")
        .groupBy("id", "weight")
        .agg(sort_array(collect_list(struct("at", "item")))["item"].alias("rest"))
        .where("size(rest) > 1")
        .selectExpr("CAST(array() AS array<string>) AS pattern", "rest", "weight")
    )
    # Each starting item is searched independently, so rebalancing spreads a long sequence across tasks.
    matches = (
        _extend_matches(pruned)
        .where("size(rest) > 0")
        .hint("rebalance", "pattern", "rest")
    )
    if max_length > 2:
        matches = materialize(matches, "pattern-starts")

    levels = [frequent_items.selectExpr("array(item) AS pattern", "count")]
    for length in range(2, max_length + 1):
        matches = _extend_matches(matches)
        frequent_patterns = _filter_by_support(matches, "pattern", min_count)
        if length < max_length:
            frequent_patterns = materialize(frequent_patterns, "frequent-patterns")
            matches = matches.join(frequent_patterns, "pattern", "left_semi")
        levels.append(frequent_patterns)
    return levels


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match with the first occurrence of each distinct item in its remaining suffix."""
    return matches.selectExpr("*", "explode(array_distinct(rest)) AS item").selectExpr(
        "array_append(pattern, item) AS pattern",
        "slice(rest, int(array_position(rest, item)) + 1, size(rest)) AS rest",
        "weight",
    )


def _filter_by_support(matches: DataFrame, key: str, min_count: int) -> DataFrame:
    return (
        matches.groupBy(key)
        .agg(F.sum("weight").alias("count"))
        .where(col("count") >= min_count)
    )


def compact_sequences(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Drop redundant rows from each group while preserving all subsequences of up to four items.

    A group with k distinct items is reduced to at most k^2 + 3k rows.

    ``a b c d`` occurs if and only if the first ``b`` after the first ``a`` precedes the last ``c``
    before the last ``d``. A row is therefore only needed if some item has had its first occurrence
    since the previous row with this row's item, or has its last occurrence before the next such row.
    The first and last rows of a group are always kept. Compacting chunks of a sequence and then
    their concatenation gives the same guarantees as compacting the whole sequence.
    """
    item_window = Window.partitionBy(*keys, item_col).orderBy(*order_cols)
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flagged = df.withColumns(
        {
            "_first": lag(lit(0), 1, 1).over(item_window),
            "_last": lead(lit(0), 1, 1).over(item_window),
        }
    )
    prior_distinct_count = F.sum("_first").over(cumulative_window) - col("_first")
    with_counts = flagged.withColumns(
        {
            "_appeared": prior_distinct_count,
            "_gone": F.sum("_last").over(cumulative_window),
        }
    )
    follows_first_occurrence = lag("_appeared", 1, -1).over(item_window) != col(
        "_appeared"
    )
    precedes_last_occurrence = lead("_gone", 1, -1).over(item_window) != col("_gone")
    return (
        with_counts.withColumn(
            "_needed", follows_first_occurrence | precedes_last_occurrence
        )
        .where("_needed")
        .select(*df.columns)
    )
