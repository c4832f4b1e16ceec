"""Partitions potentially similar sets into small tiles, without materializing all candidate pairs.

Each posting list is keyed by its representative set, and lists with the same key form a *cell*. A cluster of
near-duplicates therefore lands in a few cells, however many tokens it shares. An oversized cell is split into
chunks, which are first self-joined. This resolves nearly all members of a true duplicate cluster.
Only the unresolved members then probe the remaining chunks, which keeps the result exact.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, lit, struct, xxhash64

from shoptrail.llm.batches import Batches, split_batches, rebatch_by_key
from shoptrail.llm.set_filters import (
    JaccardThreshold,
    generate_candidate_pairs,
    distinct_pairs,
    count_overlaps,
)
from shoptrail.llm.words import extend_hashes, shingles, tokenize_whitespace
from shoptrail.operators.skew import explode_shard_salts, skew_join, shard_salt
from shoptrail.workspace import Stored, materialize, write_intermediate

SETS_PER_CHUNK = 256

_TOKENS_PER_SET = 2048
_MEMBER_COLUMNS = ("cell", "member", "text", "entries")


class Matches(NamedTuple):
    """Similar pairs as indices into ``rows``, in ascending order. Each row has a ``cell`` and a ``member``."""

    rows: pa.RecordBatch
    later: np.ndarray
    earlier: np.ndarray
    similarity: np.ndarray


class JoinSpec(NamedTuple):
    """Defines the output of a similarity join.

    ``answer`` aggregates matches into rows of ``schema``. Given those rows, ``settled`` returns the resolved members,
    globally or per cell: those whose pairs with each other cannot change the result.
    """

    answer: Callable[[Matches], pa.RecordBatch]
    schema: str
    settled: Callable[[DataFrame], DataFrame]


def join_in_cells(
    postings: DataFrame,
    get_texts: Callable[[DataFrame], DataFrame],
    width: int,
    threshold: JaccardThreshold,
    spec: JoinSpec,
) -> DataFrame:
    """Return the join results of all tiles. Every similar pair shares a tile, unless both its sets are resolved.

    ``postings`` must be materialized, with one row per prefix ``token`` of a ``member``, including the set's ``size``
    and the token's ``position``. ``get_texts`` returns ``member`` and ``text`` for at least the requested
    members. A member's set consists of the ``width``-word shingles of its text.
    """
    memberships = _assign_cells(postings, threshold)
    with_texts = memberships.rows.join(
        get_texts(memberships.rows.select("member")), "member"
    )
    members = write_intermediate(with_texts, "cell-members", replaces=memberships)
    cell_weights = members.rows.groupBy("cell").agg(F.sum("weight").alias("crowd"))
    oversized_cells = write_intermediate(
        cell_weights.where(col("crowd") >= SETS_PER_CHUNK), "crowded-cells"
    )
    chunked = skew_join(
        members.rows, oversized_cells.rows, ["cell"], "crowd", "left"
    ).fillna(0, ["crowd"])
    chunked = chunked.withColumn("chunk", shard_salt("crowd", SETS_PER_CHUNK, "member"))

    def run_tile_join(tiles: DataFrame) -> DataFrame:
        return materialize(
            _join_within_tiles(tiles, width, threshold, spec.answer, spec.schema),
            "tile-answers",
        )

    results = run_tile_join(_assign_chunks(chunked))
    if oversized_cells.size:
        build_side = chunked.where("crowd > 0")
        resolved = spec.settled(results)
        unresolved = write_intermediate(
            build_side.join(resolved, resolved.columns, "left_anti"), "visitors"
        )
        if unresolved.size:
            results = results.unionByName(
                run_tile_join(_build_probe_tiles(build_side, unresolved.rows))
            )
        unresolved.discard()
    members.discard()
    return results


def _assign_cells(postings: DataFrame, threshold: JaccardThreshold) -> Stored:
    """Assign members to cells, keyed by each posting list's representative set.

    The representative is the set with the fewest tokens rarer than the list's token.
    """
    list_stats = postings.groupBy("token").agg(
        count("*").alias("length"),
        F.min(struct("position", "member"))["member"].alias("cell"),
        F.min("size").alias("smallest"),
    )
    shared_tokens = write_intermediate(list_stats.where("length > 1"), "index-lists")
    size = col("size").cast("bigint")
    max_overlap = size - col("position")
    min_size_sum = size + col("smallest")
    memberships = (
        skew_join(postings, shared_tokens.rows, ["token"], "length")
        .where(
            max_overlap * (threshold.shared + threshold.whole)
            >= min_size_sum * threshold.shared
        )
        .groupBy("cell", "member", ceil(size / _TOKENS_PER_SET).alias("weight"))
        .agg(collect_list(struct("token", "position")).alias("entries"))
    )
    return write_intermediate(memberships, "memberships", replaces=shared_tokens)


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, replicating each cell's representative to all its chunks to link their clusters."""
    chunk_tiles = _as_tile(members, xxhash64("cell", "chunk"))
    representatives = _replicate_to_other_chunks(
        members.where("crowd > 0 AND member = cell")
    )
    return chunk_tiles.unionByName(
        _as_tile(representatives, xxhash64("cell", "other_chunk"))
    )


def _build_probe_tiles(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    """Salt probe rows into groups of bounded size, and build a tile for each group and each chunk of its cell."""
    probe_weights = materialize(
        probe_side.groupBy("cell").agg(
            F.sum("weight").alias("traffic"), F.max("crowd")
        ),
        "traffic",
    )
    build_side, probe_side = (
        skew_join(df, probe_weights.toDF("cell", "traffic", "hosts"), ["cell"], "hosts")
        for df in (build_side, probe_side)
    )
    build_side = build_side.withColumn(
        "party", explode_shard_salts("traffic", SETS_PER_CHUNK)
    )
    probe_side = _replicate_to_other_chunks(probe_side).withColumn(
        "party", shard_salt("traffic", SETS_PER_CHUNK, "cell", "member")
    )
    return _as_tile(build_side, xxhash64("cell", "chunk", "party"), side=1).unionByName(
        _as_tile(probe_side, xxhash64("cell", "other_chunk", "party"), side=-1)
    )


def _replicate_to_other_chunks(members: DataFrame) -> DataFrame:
    return members.withColumn(
        "other_chunk", explode_shard_salts("crowd", SETS_PER_CHUNK)
    ).where("other_chunk != chunk")


def _as_tile(members: DataFrame, tile_key: Column, side: int = 0) -> DataFrame:
    """Tag members with a tile key and join side. Sets on the same side are not compared, except on side 0."""
    return members.select(
        tile_key.alias("tile"), lit(side).alias("side"), *_MEMBER_COLUMNS
    )


def _join_within_tiles(
    tiles: DataFrame,
    width: int,
    threshold: JaccardThreshold,
    aggregate: Callable[[Matches], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def join_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(split_batches(batches), "tile"):
            yield aggregate(_find_matches(batch, width, threshold))

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "member")
        .mapInArrow(join_tiles, schema)
    )


def _find_matches(
    batch: pa.RecordBatch, width: int, threshold: JaccardThreshold
) -> Matches:
    sets = shingles(tokenize_whitespace(batch["text"]), width).as_sets()
    set_ids = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["entries"]).to_numpy()
    )
    tokens, positions = (
        field.to_numpy() for field in batch["entries"].flatten().flatten()
    )
    list_keys = extend_hashes(
        batch["tile"].to_numpy().view(np.uint64)[set_ids], tokens.astype(np.uint64)
    )
    later, earlier = distinct_pairs(
        generate_candidate_pairs(list_keys, sets.sizes[set_ids], positions, threshold),
        set_ids,
    )
    sides = batch["side"].to_numpy()
    should_compare = sides[later] * sides[earlier] <= 0
    later = later[should_compare]
    earlier = earlier[should_compare]
    overlaps = count_overlaps(sets, later, earlier)
    is_similar = overlaps >= threshold.least_overlap(
        sets.sizes[later], sets.sizes[earlier]
    )
    similarity = overlaps / (sets.sizes[later] + sets.sizes[earlier] - overlaps)
    return Matches(
        batch, later[is_similar], earlier[is_similar], similarity[is_similar]
    )
