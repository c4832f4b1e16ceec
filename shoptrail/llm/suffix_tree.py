"""Scores texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, "The power of amnesia", 1996).

Texts are split on ASCII whitespace, with A to Z lower-cased and one end token appended.
Tokens and n-grams are compared by 64-bit hashes. A null or empty text is just the end token.

The tree is stored as one table per n-gram length. It grows with the corpus and is never collected to the driver.

1. The root is a unigram model with add-one smoothing over the whole vocabulary.
2. Longer n-grams are counted over all training texts, one length at a time. Each is joined to its
   *suffix* (all but its first token) and grouped by its *context* (all but its last token).
3. Contexts are pruned with a divergence test, from longest to shortest.
4. Each n-gram gets a weight: how much it changes the prediction of the next shorter context. The weights along
   a path of the tree add up to the prediction of its longest state, so a text's score is the sum over its n-grams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnull,
    lit,
    ln,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptrail.llm.batches import (
    Batches,
    concat_batches,
    limit_arrow_batches,
    pack_bytes_by_shard,
    shard_count,
    split_batches,
    unpack_bytes,
)
from shoptrail.llm.corpus import short_lived_shuffles, select_texts
from shoptrail.llm.lookups import CACHE_BATCH_BYTES, KeyFilter, lookup_and_sum
from shoptrail.llm.ragged import Ragged, run_starts
from shoptrail.llm.words import extend_hashes, mix64, tokenize_whitespace
from shoptrail.operators.skew import skew_join
from shoptrail.workspace import Stored, materialize, write_intermediate

# Sentinel tokens, distinct from any word hash. The start token is only used as context and is never predicted.
_START, _END = 1, 2

_DISCOUNT = 0.75
_EMIT_BATCH_SIZE = 1 << 16
_SALTS_PER_SHARD = 16
_COMMON_SUFFIXES = 1 << 16


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. ``levels[n]`` holds the ``key``, ``count`` and ``weight`` of sequences of ``n + 1`` tokens.

    An n-gram that is also a retained context has an extra row, and the two weights are summed.
    The first level is the whole vocabulary, and also has ``known`` and ``root``, a token's log add-one count.
    ``filters[n]`` rejects most infrequent n-grams of that length. It is only an optimization.
    """

    train_tokens: int
    distinct_tokens: int
    levels: list[DataFrame]
    filters: list[KeyFilter]


def fit_suffix_tree(
    docs: DataFrame, depth: int = 3, min_count: int = 3, min_gain: float = 3.0
) -> SuffixTree:
    """Learn contexts of up to ``depth`` tokens from the ``text`` of every row, including duplicates.

    Tokens that follow a context at least ``min_count`` times get discounted probabilities, and the remaining
    mass backs off to the context that is one token shorter. A context is retained if its divergence from the shorter
    one, times its count, is at least ``min_gain`` nats per continuation, or if it is a suffix of a retained context.
    With empty input, the tree models only the out-of-vocabulary word.
    """
    limit_arrow_batches(docs.sparkSession)
    train_texts = docs.select("text")
    with short_lived_shuffles(docs.sparkSession):
        target_count = when(col("key") != _START, col("count"))
        is_frequent = col("count") >= min_count
        metrics = {
            "total": F.sum(target_count),
            "distinct": F.count(target_count),
            "frequent": count_if(is_frequent),
        }
        vocabulary = write_intermediate(
            _count_tokens(train_texts), "vocabulary", **metrics
        )
        num_tokens, num_distinct, num_frequent = (
            vocabulary.measures[name] or 0 for name in metrics
        )
        root_cols = {
            "suffix": lit(None).cast("bigint"),
            "suffix_count": lit(num_tokens + num_distinct + 1),
        }
        unigrams = vocabulary.rows.where(is_frequent).withColumns(root_cols)
        lower_order, filters, ngrams = unigrams, [KeyFilter(unigrams, num_frequent)], []
        while len(ngrams) < depth and all(level.size for level in ngrams):
            suffixes = lower_order.selectExpr("key AS suffix", "count AS suffix_count")
            counts = _count_sequences(
                train_texts,
                tuple(filters),
                min_count,
                _SuffixPartitioner(suffixes, num_tokens),
            )
            ngrams.append(
                write_intermediate(
                    skew_join(counts, suffixes, ["suffix"], "suffix_count"), "sequences"
                )
            )
            lower_order = ngrams[-1].rows
            filters.append(KeyFilter(lower_order, ngrams[-1].size))
        return SuffixTree(
            num_tokens,
            num_distinct,
            _weighted_levels(vocabulary.rows, unigrams, ngrams, min_gain),
            filters,
        )


def score_texts(
    docs: DataFrame, tree: SuffixTree, hot_share: float = 2e-7
) -> DataFrame:
    """Return each row's ``doc_id`` with ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text: ``base_score`` uses only the root, while ``score`` predicts
    each token from its longest retained context. Rows are scored independently, even with null or duplicate ids.

    N-grams with a count of at least ``hot_share`` of the training tokens are broadcast and the rest are joined.
    This does not affect the scores. At most ``2 / hot_share`` n-grams of each length can be that frequent.
    """
    limit_arrow_batches(docs.sparkSession)
    hot_threshold = ceil(hot_share * tree.train_tokens)
    num_shards = shard_count(tree.train_tokens)
    with short_lived_shuffles(docs.sparkSession):
        keyed_docs = _with_row_keys(select_texts(docs))
        weights = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tree.levels
        ).fillna(0.0)
        sums = lookup_and_sum(
            keyed_docs,
            _tokenize,
            weights,
            hot_threshold,
            num_shards,
            partial(_known_sequences, tree.filters),
        )
        partial_sums = keyed_docs.select("row", lit(1).alias("copies")).unionByName(
            sums, allowMissingColumns=True
        )
        totals = partial_sums.groupBy("row").agg(
            *[F.sum(name).alias(name) for name in partial_sums.columns[1:]]
        )
        totals = materialize(totals, "scores")
    n_tokens = expr("n_keys DIV copies - 1")
    base_score = col("root") / col("copies") - n_tokens * log10(
        tree.train_tokens + tree.distinct_tokens + 1
    )
    # The partition id distinguishes identical rows, so the skew join can spread out heavily duplicated ones.
    ids = keyed_docs.select("doc_id", "row", spark_partition_id().alias("origin"))
    return skew_join(ids, totals, ["row"], "copies").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        expr("CAST(known AS bigint) DIV copies").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("weight") / col("copies")).alias("score"),
    )


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Add a ``row`` key that only identical rows share and that is stable across task retries.

    Uses ``doc_id`` if it is unique and non-null, since plain ids produce a smaller shuffle than hashes.
    """
    has_unique_ids = (
        docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty()
    )
    return docs.withColumn(
        "row", col("doc_id") if has_unique_ids else xxhash64("doc_id", "text")
    )


def _tokenize(column: pa.Array) -> Ragged:
    words = tokenize_whitespace(column)
    tokens = Ragged.of_sizes(
        np.full(len(words.values) + 2 * len(words), _END, np.int64), words.sizes + 2
    )
    tokens.values[tokens.offsets[:-1]] = _START
    tokens.values[np.arange(len(words.values)) + 2 * words.owners() + 1] = (
        words.values.view(np.int64)
    )
    return tokens


def _sequence_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(
        extend_hashes(contexts.view(np.uint64), suffixes.view(np.uint64))
    ).view(np.int64)


def _frequent_sequences(
    tokens: Ragged, filters: Sequence[KeyFilter]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each filter, yield the end positions and keys of n-grams that pass it and whose sub-n-grams all passed."""
    ends = np.arange(len(tokens.values))
    keys = tokens.values
    for length, key_filter in enumerate(filters, 1):
        if length > 1:
            ends, contexts, suffixes = _extend_sequences(ends, keys)
            keys = _sequence_keys(contexts, suffixes)
        passed = np.flatnonzero(key_filter.may_hold(keys))
        ends, keys = ends[passed], keys[passed]
        yield ends, keys


def _extend_sequences(
    ends: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the end position, context and suffix of each (n+1)-gram formed by two consecutive input n-grams."""
    indices = np.flatnonzero((np.diff(ends) == 1) & (keys[1:] != _START))
    return ends[1:][indices], keys[indices], keys[1:][indices]


def _known_sequences(filters: Sequence[KeyFilter], tokens: Ragged) -> list[Ragged]:
    """Return each text's n-grams that pass the filters, for every length from bigrams up."""
    _, *higher_orders = _frequent_sequences(tokens, filters)
    return [
        Ragged(keys, np.searchsorted(ends, tokens.offsets))
        for ends, keys in higher_orders
    ]


def _token_batches(batches: Batches) -> Iterator[Ragged]:
    return (
        _tokenize(batch["text"]) for batch in split_batches(batches, CACHE_BATCH_BYTES)
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    def emit_partial_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for (tokens,) in concat_batches(
            [tokens.values] for tokens in _token_batches(batches)
        ):
            keys, counts = np.unique(tokens, return_counts=True)
            yield from pa.table({"key": keys, "count": counts}).to_batches(1 << 16)

    return (
        docs.mapInArrow(emit_partial_counts, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _approximate_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort unsigned integers by their high bits. Packing the indices into the low bits allows a fast plain sort."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    return (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)


class _SuffixPartitioner:
    """Partitions n-grams into shards by suffix, because hashes only compress in a shuffle when they repeat.

    Each suffix is salted in proportion to its count, so that it fills only a small part of any shard.
    Only suffixes with more than ``1 / _COMMON_SUFFIXES`` of the tokens are broadcast, which bounds their number.
    All others get as many salts as a suffix at that threshold.
    """

    def __init__(self, suffixes: DataFrame, tokens: int):
        # Salt buckets fill shards less evenly than individual n-grams, so give each shard 2x headroom.
        self.count = 2 * shard_count(tokens)
        tokens_per_salt = tokens // (self.count * _SALTS_PER_SHARD) + 1
        threshold = max(tokens_per_salt, tokens // _COMMON_SUFFIXES)
        hot_keys = suffixes.where(col("suffix_count") > threshold).toArrow()
        num_salts = np.ceil(
            np.append(hot_keys["suffix_count"].to_numpy(), threshold) / tokens_per_salt
        ).astype(np.uint64)
        self._lanes = suffixes.sparkSession.sparkContext.broadcast(
            (pd.Index(hot_keys["suffix"].to_numpy()), num_salts)
        )

    def of(self, keys: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the shard of each n-gram. Unlisted suffixes get index -1, which selects the threshold's salt count."""
        hot_keys, num_salts = self._lanes.value
        return (
            suffixes.view(np.uint64) + keys % num_salts[hot_keys.get_indexer(suffixes)]
        ) % self.count


def _count_sequences(
    docs: DataFrame,
    filters: Sequence[KeyFilter],
    min_count: int,
    shards: _SuffixPartitioner,
) -> DataFrame:
    """Return ``key``, ``context``, ``suffix`` and ``count`` for frequent n-grams of length ``len(filters) + 1``."""
    shard_bits = shards.count.bit_length()

    def generate_candidates(tokens: Ragged) -> list[np.ndarray]:
        *_, longest = _frequent_sequences(tokens, filters)
        _, contexts, suffixes = _extend_sequences(*longest)
        keys = _sequence_keys(contexts, suffixes).view(np.uint64)
        # Within a shard, this sort key groups equal n-grams, and also equal suffixes so that they compress.
        local_sort_keys = suffixes.view(np.uint64) >> 48 << 48 | keys >> 16
        return [
            shards.of(keys, suffixes) << (64 - shard_bits)
            | local_sort_keys >> shard_bits,
            contexts,
            suffixes,
        ]

    def emit_partial_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for sort_keys, contexts, suffixes in concat_batches(
            map(generate_candidates, _token_batches(batches))
        ):
            order = _approximate_argsort(sort_keys)
            for chunk in np.split(
                order, range(_EMIT_BATCH_SIZE, len(order), _EMIT_BATCH_SIZE)
            ):
                context, suffix = contexts[chunk], suffixes[chunk]
                starts = np.flatnonzero(run_starts(context) | run_starts(suffix))
                context = context[starts]
                suffix = suffix[starts]
                count = np.diff(starts, append=len(chunk))
                shard = sort_keys[chunk[starts]] >> (64 - shard_bits)
                yield pack_bytes_by_shard(
                    shard, context=context, suffix=suffix, count=count.astype(np.int32)
                )

    def merge_counts(shard: pa.Table) -> pa.Table:
        contexts = unpack_bytes(shard, "context")
        suffixes = unpack_bytes(shard, "suffix")
        keys = _sequence_keys(contexts, suffixes)
        counts = unpack_bytes(shard, "count", np.int32)
        # Most n-grams fall in hash buckets whose total is below min_count, so drop them before sorting.
        buckets = (keys.view(np.uint64) >> (64 - len(keys).bit_length())).view(np.int64)
        candidates = np.flatnonzero(
            (np.bincount(buckets, counts) >= min_count)[buckets]
        )
        order = candidates[np.argsort(keys[candidates])]
        starts = np.flatnonzero(run_starts(keys[order]))
        counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
        indices = order[starts[counts >= min_count]]
        counts = counts[counts >= min_count]
        frequent = pa.table(
            {
                "key": keys[indices],
                "context": contexts[indices],
                "suffix": suffixes[indices],
                "count": counts,
            }
        )
        # Keep equal suffixes together for the next shuffle, which uses them as the join key.
        return frequent.sort_by("suffix")

    partial_counts = docs.mapInArrow(
        emit_partial_counts, "shard bigint, context binary, suffix binary, count binary"
    )
    return partial_counts.groupBy("shard").applyInArrow(
        merge_counts, "key bigint, context bigint, suffix bigint, count bigint"
    )


def _prune_contexts(
    terms: DataFrame,
    lower_order: DataFrame,
    child_contexts: DataFrame | None,
    min_gain: float,
) -> DataFrame:
    """Return the ``lower_order`` contexts that pass the divergence test or have a child in ``child_contexts``.

    A continuation's probability is ``own`` over the context's count. In the context's ``parent`` (its suffix), it is
    ``inherited`` over the parent's count. Both counts are the same for all continuations, so they are applied last.
    """
    terms = terms.select("context", "own", "inherited")
    if child_contexts is not None:
        terms = terms.unionByName(
            child_contexts.selectExpr("parent AS context"), allowMissingColumns=True
        )
    sums = terms.groupBy("context").agg(
        F.count("own").alias("followers"),
        bool_or(isnull("own")).alias("is_parent"),
        F.sum("own").alias("own"),
        F.sum("inherited").alias("inherited"),
        F.sum(expr("own * ln(own / inherited)")).alias("listed_gain"),
    )
    contexts = sums.join(
        lower_order.selectExpr(
            "key AS context", "count", "suffix AS parent", "suffix_count"
        ),
        "context",
    )
    scale = col("suffix_count") / col("count")
    leftover_mass = col("count") - col("own")
    backoff = scale * leftover_mass / (col("suffix_count") - col("inherited"))
    gain = col("listed_gain") + col("own") * ln(scale) + leftover_mass * ln(backoff)
    retained = contexts.where(col("is_parent") | (gain >= min_gain * col("followers")))
    log_cols = [
        F.log10(backoff).alias("log_backoff"),
        F.log10(scale / backoff).alias("shift"),
    ]
    return retained.select("context", "parent", "count", "followers", *log_cols)


def _weighted_levels(
    vocabulary: DataFrame, unigrams: DataFrame, ngrams: list[Stored], min_gain: float
) -> list[DataFrame]:
    """Prune contexts and compute the weights for each level of the tree.

    A retained context applies its back-off weight to every next token. The weight of an explicitly stored
    continuation corrects that estimate to its discounted probability.
    """
    levels, child_contexts = [], None
    for i, level in reversed(list(enumerate(ngrams))):
        lower_order, smoothing = (
            (ngrams[i - 1].rows, -_DISCOUNT) if i else (unigrams, 1)
        )
        discounted_count = col("count") - _DISCOUNT
        smoothed_suffix_count = col("suffix_count") + smoothing
        terms = level.rows.withColumns(
            {"own": discounted_count, "inherited": smoothed_suffix_count}
        )
        retained = materialize(
            _prune_contexts(terms, lower_order, child_contexts, min_gain), "contexts"
        )
        lifts = level.rows.select(
            "key",
            "count",
            "context",
            F.log10(discounted_count / smoothed_suffix_count).alias("lift"),
        )
        continuations = skew_join(
            lifts,
            retained.select("context", "followers", "shift"),
            ["context"],
            "followers",
        )
        weighted = materialize(
            continuations.selectExpr("key", "count", "lift + shift AS weight"),
            "tree-level",
        )
        levels.insert(0, _with_backoffs(weighted, child_contexts))
        level.discard()
        child_contexts = retained
    is_known = (col("key") != _START).cast("double")
    root_cols = {
        "weight": lit(0.0),
        "known": is_known,
        "root": is_known * F.log10(col("count") + 1),
    }
    return [_with_backoffs(vocabulary.withColumns(root_cols), child_contexts), *levels]


def _with_backoffs(level: DataFrame, contexts: DataFrame | None) -> DataFrame:
    """Append one row per retained context to ``level``, with its log back-off as ``weight``."""
    if contexts is None:
        return level
    backoff_weights = contexts.selectExpr(
        "context AS key", "count", "log_backoff AS weight"
    )
    return level.unionByName(backoff_weights, allowMissingColumns=True)
