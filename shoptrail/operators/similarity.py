"""Set similarity join using prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from shoptrail.operators.ordering import with_rank
from shoptrail.operators.skew import explode_shard_salts, skew_join, shard_salt
from shoptrail.workspace import materialize

_SETS_PER_SHARD = 2_000
_MEMBERS_PER_SHARD = 100_000


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``memberships`` has the columns ``set_id`` and ``member`` and may contain duplicates. The result has
    ``set_a`` and ``set_b`` (with ``set_a < set_b``), the number of ``shared`` members and the ``similarity``.

    With each set's members sorted by ascending frequency, two similar sets must share a member in
    their prefixes. Only prefix members are used as join keys, so a member that occurs in nearly
    every set does not blow up the number of candidate pairs.
    """
    deduplicated = materialize(
        memberships.select("set_id", "member").distinct(), "memberships"
    )
    member_counts = materialize(
        deduplicated.groupBy("member").agg(count("*").alias("member_sets")),
        "member-counts",
    )
    with_counts = skew_join(deduplicated, member_counts, ["member"], "member_sets")
    ranked = with_rank(with_counts, ["set_id"], ["member_sets", "member"])
    eligible_members = ranked.where(
        f"group_size >= {min_size} AND member_sets > 1"
    ).selectExpr(
        "set_id",
        "member",
        "member_sets",
        "group_size AS size",
        "group_size - rows_before AS remaining",
    )
    members = materialize(eligible_members, "ranked-members")
    overlaps = _count_shared_members(
        _generate_candidate_pairs(members, threshold), members
    )
    return overlaps.where(
        _jaccard_predicate("shared", "small_size + large_size", threshold)
    ).selectExpr(
        "least(small, large) AS set_a",
        "greatest(small, large) AS set_b",
        "shared",
        "shared / (small_size + large_size - shared) AS similarity",
    )


def _jaccard_predicate(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Build the SQL predicate ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    return f"({overlap}) * {threshold.numerator + threshold.denominator} >= ({size_sum}) * {threshold.numerator}"


def _generate_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a prefix member and have enough members remaining to reach ``threshold``."""
    small_prefixes = members.where(
        _jaccard_predicate("remaining", "2 * size", threshold)
    ).select(
        "member",
        shard_salt("member_sets", _SETS_PER_SHARD, "set_id").alias("shard"),
        struct("size", "set_id").alias("small"),
        col("remaining").alias("small_remaining"),
    )
    large_prefixes = members.where(
        _jaccard_predicate("remaining", "size + remaining", threshold)
    ).select(
        "member",
        explode_shard_salts("member_sets", _SETS_PER_SHARD).alias("shard"),
        struct("size", "set_id").alias("large"),
        col("remaining").alias("large_remaining"),
    )
    positional_filter = _jaccard_predicate(
        "least(small_remaining, large_remaining)", "small.size + large.size", threshold
    )
    return (
        small_prefixes.join(large_prefixes, ["member", "shard"])
        .where(f"small < large AND {positional_filter}")
        .select("small.set_id", "small.size", "large.set_id", "large.size")
        .toDF("small", "small_size", "large", "large_size")
        .distinct()
    )


def _count_shared_members(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each candidate pair's intersection size by looking up the smaller set's members in the larger set."""
    small_set_members = members.select(
        col("set_id").alias("small"),
        shard_salt("size", _MEMBERS_PER_SHARD, "member").alias("shard"),
        "member",
    )
    return (
        candidates.withColumn(
            "shard", explode_shard_salts("small_size", _MEMBERS_PER_SHARD)
        )
        .join(small_set_members, ["small", "shard"])
        .join(
            members.selectExpr("set_id AS large", "member"),
            ["large", "member"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
    )
