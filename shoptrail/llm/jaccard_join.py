"""Near-duplicate detection using an exact Jaccard similarity join on word shingles, pruned by set relations.

Text is split on ASCII whitespace, and only A to Z are lowercased. Each document is represented by its set of
distinct ``width``-word shingles. A shorter document has a single shingle containing all its words. Null text or
text with no words gives an empty set, which matches nothing. Shingles are compared by 64-bit hash. Rows with a
null id are dropped, and for duplicate ids the lexicographically greatest text is used.

1. Collapse identical sets to their smallest document id, so duplicates add no further work.
2. Prune sets with too many unique shingles to reach the threshold. This eliminates most of a corpus.
3. Sort the shingles of the remaining sets by ascending frequency and build posting lists from their prefixes.
4. Within each tile, probe the posting lists with block skipping and derive overlaps from those of a highly
   similar set (see ``set_cells`` and ``set_filters``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shoptrail.llm.batches import (
    Batches,
    pack_by_shard,
    shard_count,
    split_batches,
    unpack_array,
)
from shoptrail.llm.corpus import (
    semi_join,
    deduplicate_by_id,
    short_lived_shuffles,
    anti_join,
)
from shoptrail.llm.ragged import Ragged, run_starts
from shoptrail.llm.set_cells import Matches, JoinSpec, join_in_cells
from shoptrail.llm.set_filters import JaccardThreshold
from shoptrail.llm.words import mix64, shingles, tokenize_whitespace
from shoptrail.operators.connectivity import connected_components
from shoptrail.operators.skew import skew_join
from shoptrail.workspace import Stored, materialize, write_intermediate


def group_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id``.

    ``component_id`` is the smallest id in the document's connected component of the similarity graph, and
    ``set_id`` is the smallest id with an identical shingle set. Pairs already known to be connected are skipped,
    so the cost of a large cluster grows linearly rather than quadratically with its size.
    """
    with short_lived_shuffles(docs.sparkSession):
        join_spec = JoinSpec(
            _local_components,
            "cell bigint, member bigint, root bigint, central boolean",
            _connected_to_pivot,
        )
        sets, connections = _similarity_join(
            docs, width, JaccardThreshold(similarity), join_spec
        )
        edges = connections.where("member != root").selectExpr(
            "member AS source", "root AS target"
        )
        components = _assign_component_ids(edges)
    return skew_join(
        sets, _with_duplicate_counts(components, sets), ["set_id"], "copies", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "set_id").alias("component_id"),
        "set_id",
    )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    The pairs have ``set_id``, a smaller ``other_set_id`` and ``similarity``. The mapping has ``doc_id``,
    ``n_shingles`` and ``set_id``. The number of pairs can be quadratic in the size of a near-duplicate cluster.
    """
    with short_lived_shuffles(docs.sparkSession):
        schema = "set_id bigint, other_set_id bigint, similarity double"
        join_spec = JoinSpec(
            _matches_to_edges,
            schema,
            lambda df: df.selectExpr("set_id AS member").where(lit(False)),
        )
        sets, edges = _similarity_join(
            docs, width, JaccardThreshold(similarity), join_spec
        )
    return edges.distinct(), sets


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster. Rows with a null id are kept."""
    duplicate_ids = (
        group_near_duplicates(docs, width, similarity)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return anti_join(docs, materialize(duplicate_ids, "near-copies"))


def _similarity_join(
    docs: DataFrame, width: int, threshold: JaccardThreshold, join_spec: JoinSpec
) -> tuple[DataFrame, DataFrame]:
    docs = deduplicate_by_id(docs)
    digests = write_intermediate(
        _set_digests(docs, width), "set-digests", shingles=F.sum("n_shingles")
    )
    sets = materialize(_assign_set_ids(digests.rows), "sets")
    unique_counts = _count_unique_shingles(
        docs, width, shard_count(digests.measures["shingles"] or 0)
    )
    candidate_sets = (
        sets.where("doc_id = set_id AND n_shingles > 0")
        .join(unique_counts, "doc_id", "left")
        .where(coalesce("own", lit(0)) < _prefix_length(col("n_shingles"), threshold))
    )
    candidates = write_intermediate(
        semi_join(docs, materialize(candidate_sets.select("doc_id"), "hopeful")),
        "candidates",
    )
    postings = _build_postings(candidates.rows, width, threshold)
    texts = candidates.rows.withColumnRenamed("doc_id", "member")
    result = join_in_cells(postings.rows, lambda _: texts, width, threshold, join_spec)
    for intermediate in (digests, candidates, postings):
        intermediate.discard()
    return sets, result


def _iter_shingle_sets(
    batches: Batches, width: int
) -> Iterator[tuple[np.ndarray, Ragged]]:
    for batch in split_batches(batches):
        yield batch["doc_id"].to_numpy(), shingles(
            tokenize_whitespace(batch["text"]), width
        ).as_sets()


def _prefix_length(size: Column, threshold: JaccardThreshold) -> Column:
    numerator = size.cast("bigint") * (threshold.whole - threshold.shared)
    return call_function("div", numerator, lit(threshold.whole)) + 1


def _set_digests(docs: DataFrame, width: int) -> DataFrame:
    def compute_digests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_sets(batches, width):
            high, low = (
                sets.reduce(values).view(np.int64)
                for values in (sets.values, mix64(sets.values))
            )
            yield pa.record_batch(
                {"doc_id": ids, "n_shingles": sets.sizes, "high": high, "low": low}
            )

    return docs.mapInArrow(
        compute_digests, "doc_id bigint, n_shingles bigint, high bigint, low bigint"
    )


def _assign_set_ids(digests: DataFrame) -> DataFrame:
    groups = digests.where("n_shingles > 0").groupBy("high", "low")
    duplicate_sets = groups.agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    ).where("copies > 1")
    joined = skew_join(
        digests,
        materialize(duplicate_sets, "equal-sets"),
        ["high", "low"],
        "copies",
        "left",
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("set_id", "doc_id").alias("set_id")
    )


def _count_unique_shingles(docs: DataFrame, width: int, num_shards: int) -> DataFrame:
    """Compute ``own``, a lower bound on the number of shingles unique to each document.

    Only shingle fingerprints are shuffled, once per batch. Shingles whose fingerprints collide are
    counted as shared, which can add false-positive candidates but never misses a match.
    """

    def deduplicate_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(tokens)
        group_starts = np.flatnonzero(run_starts(tokens[order]))
        return order[group_starts], np.diff(group_starts, append=len(order)) == 1

    def shard_fingerprints(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_sets(batches, width):
            indices, occurs_once = deduplicate_tokens(sets.values)
            emit_mask, is_unique = np.zeros((2, len(sets.values)), bool)
            emit_mask[indices], is_unique[indices] = True, occurs_once
            tokens = sets.values[emit_mask]
            doc_ids = sets.per_value(ids)[emit_mask]
            yield pack_by_shard(
                (tokens >> 32) % num_shards,
                token=tokens.astype(np.int32),
                doc_id=doc_ids,
                alone=is_unique[emit_mask],
            )

    def count_unique(shard: pa.Table) -> pa.Table:
        indices, occurs_once = deduplicate_tokens(unpack_array(shard, "token"))
        unique_indices = indices[occurs_once & unpack_array(shard, "alone")[indices]]
        ids, counts = np.unique(
            unpack_array(shard, "doc_id")[unique_indices], return_counts=True
        )
        return pa.table({"doc_id": ids, "own": counts})

    fingerprints = docs.mapInArrow(
        shard_fingerprints,
        "shard bigint, token array<int>, doc_id array<bigint>, alone array<boolean>",
    )
    counts = fingerprints.groupBy("shard").applyInArrow(
        count_unique, "doc_id bigint, own bigint"
    )
    return counts.groupBy("doc_id").agg(F.sum("own").alias("own"))


def _build_postings(docs: DataFrame, width: int, threshold: JaccardThreshold) -> Stored:
    """Build postings for the shared shingles in each set's prefix. Unique shingles sort first and need no postings."""

    def to_token_arrays(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_sets(batches, width):
            tokens = Ragged(sets.values.view(np.int64), sets.offsets)
            yield pa.record_batch({"member": ids, "tokens": tokens.to_arrow()})

    tokens = docs.mapInArrow(
        to_token_arrays, "member bigint, tokens array<bigint>"
    ).select("member", F.size("tokens").alias("size"), explode("tokens").alias("token"))
    frequencies = write_intermediate(
        tokens.groupBy("token").count().where("count > 1"), "shingle-frequencies"
    )
    unique_count = col("size") - F.size("shared")
    shared_prefix_length = greatest(
        _prefix_length(col("size"), threshold) - unique_count, lit(0)
    ).cast("int")
    postings = (
        skew_join(tokens, frequencies.rows, ["token"], "count")
        .groupBy("member", "size")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("shared")
        )
        .select(
            "member",
            "size",
            unique_count.alias("own"),
            posexplode(F.slice("shared", 1, shared_prefix_length)),
        )
        .selectExpr("col AS token", "member", "size", "own + pos AS position")
    )
    return write_intermediate(postings, "postings", replaces=frequencies)


def _matches_to_edges(matches: Matches) -> pa.RecordBatch:
    members = matches.rows["member"]
    set_ids = members.take(matches.later)
    other_set_ids = members.take(matches.earlier)
    return pa.record_batch(
        {
            "set_id": set_ids,
            "other_set_id": other_set_ids,
            "similarity": matches.similarity,
        }
    )


def _local_components(matches: Matches) -> pa.RecordBatch:
    """Return each set's component root within its tile, and whether it is connected to the cell's pivot."""
    cells = matches.rows["cell"]
    members = matches.rows["member"]
    roots = np.arange(len(members))
    endpoints = np.stack([matches.later, matches.earlier])
    while (roots[matches.later] != roots[matches.earlier]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    in_pivot_component = np.isin(
        roots, roots[pc.equal(cells, members).to_numpy(zero_copy_only=False)]
    )
    return pa.record_batch(
        {
            "cell": cells,
            "member": members,
            "root": members.take(roots),
            "central": in_pivot_component,
        }
    )


def _connected_to_pivot(connections: DataFrame) -> DataFrame:
    return connections.where("central").select("cell", "member")


def _assign_component_ids(edges: DataFrame) -> DataFrame:
    # Sort to co-locate related edges, so they are merged without an extra pass.
    components = materialize(
        connected_components(edges.distinct().orderBy("target", "source")), "components"
    )
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id"), count("*").alias("sets")
    )
    labelled = skew_join(
        components, materialize(component_ids, "component-names"), ["component"], "sets"
    )
    return labelled.selectExpr("node AS set_id", "component_id")


def _with_duplicate_counts(components: DataFrame, sets: DataFrame) -> DataFrame:
    """Add per-set duplicate counts, including duplicated sets in no component, which can also be hot join keys."""
    duplicates = sets.where("doc_id != set_id").select(
        "set_id", lit(None).alias("component_id")
    )
    grouped = components.unionByName(duplicates).groupBy("set_id")
    return materialize(
        grouped.agg(
            F.min("component_id").alias("component_id"), count("*").alias("copies")
        ),
        "groups",
    )
