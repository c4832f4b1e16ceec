"""Market basket analysis. Baskets are never truncated, regardless of size."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from shoptrail.operators.orders import baskets
from shoptrail.operators.patterns import count_sequences, mine_frequent_patterns
from shoptrail.operators.skew import skew_join
from shoptrail.sources.datasets import read_events


def find_product_pairs(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_counts = count_sequences(baskets(events))
    singletons, pairs = mine_frequent_patterns(basket_counts, min_baskets, max_length=2)
    pairs = pairs.selectExpr(
        "pattern[0] AS product_a", "pattern[1] AS product_b", "count AS pair_baskets"
    )
    for side in "ab":
        product_counts = singletons.selectExpr(
            f"pattern[0] AS product_{side}", f"count AS baskets_{side}"
        )
        pairs = skew_join(pairs, product_counts, [f"product_{side}"], f"baskets_{side}")
    return pairs.selectExpr(
        "*",
        "pair_baskets / baskets_a AS confidence",
        f"double(pair_baskets) * {basket_counts.total} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_itemsets(
    events: DataFrame,
    min_support: Fraction = Fraction("0.002"),
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of up to ``max_size`` products that meet both ``min_baskets`` and ``min_support``."""
    basket_counts = count_sequences(baskets(events))
    itemsets = mine_frequent_patterns(
        basket_counts,
        max(min_baskets, math.ceil(min_support * basket_counts.total)),
        max_size,
    )
    return reduce(DataFrame.union, itemsets).select(
        array_join("pattern", ",").alias("products"),
        size("pattern").alias("set_size"),
        col("count").alias("baskets"),
        (col("count") / basket_counts.total).alias("support"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought in the same order, for cross-selling."""
    return find_product_pairs(read_events(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four products as bundle candidates."""
    return find_frequent_itemsets(read_events(spark, data_dir))
