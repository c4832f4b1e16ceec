"""Remove near-duplicate lines across the corpus with an exact set-similarity join.

1. Count tokens over all lines, and sort each line's tokens by ascending frequency.
2. Deduplicate lines with identical token sets, keeping the first occurrence.
3. Build an inverted index on the prefixes of the remaining lines. Keep a posting only if it is in a candidate pair
   that passes the length and positional filters, and a bitmap filter that bounds the pair's symmetric difference.
4. Re-read only the lines of those postings and verify their Jaccard similarity (see ``set_cells``).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from shoptrail.llm.batches import (
    Batches,
    limit_arrow_batches,
    pack_by_shard,
    shard_count,
    split_batches,
    unpack_array,
)
from shoptrail.llm.corpus import deduplicate_by_id, short_lived_shuffles
from shoptrail.llm.ragged import Ragged, run_starts
from shoptrail.llm.set_cells import Matches, JoinSpec, join_in_cells
from shoptrail.llm.set_filters import JaccardThreshold, generate_candidate_pairs
from shoptrail.llm.words import mix64, shingles, tokenize_whitespace
from shoptrail.operators.skew import skew_join, split_by_bitmap
from shoptrail.schemas import to_ddl
from shoptrail.workspace import materialize, write_intermediate

# Tokens are counted in a fixed-size hash table. A collision only overestimates a token's frequency,
# which affects the token order but never the result. Each count is stored on a log scale in one byte.
COUNT_SLOTS = 1 << 23
_NUM_COUNT_SHARDS = 64
_LEVELS_PER_DOUBLING = 6

# Two kinds of posting list skip filtering and go straight to the cell join: lists too long for one task, and hot
# lists, where so many pairs are candidates that filtering would take quadratic time for no benefit.
LONGEST_SCREENED_LEVEL = 18 * _LEVELS_PER_DOUBLING
LEAST_CROWD = 512
_HOT_LIST_CANDIDATE_RATIO = 0.1

_LINE_ID_TYPE = "struct<doc_id: bigint, line_no: int>"
_SET_FIELDS = {
    "size": "int",
    "digest": "bigint",
    "bits_low": "bigint",
    "bits_high": "bigint",
}
_ENTRY_FIELDS = {
    "doc_id": "bigint",
    "line_no": "int",
    "size": "int",
    "bits_low": "bigint",
    "bits_high": "bigint",
}
_POSTING_FIELDS = {
    "token": "int",
    "doc_id": "bigint",
    "line_no": "int",
    "size": "int",
    "position": "int",
}


def repeated_lines(
    docs: DataFrame, similarity: float = 0.8, width: int = 1
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of each line that is similar to an earlier line.

    Lines are split on line feeds and ordered by id and line number. The earlier line may itself be a duplicate.
    A line's token set is its distinct words, with A to Z lower-cased, or its shingles of ``width`` words. Lines
    without words are never duplicates. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the maximum text.

    Single-word posting lists get longer as a corpus outgrows its vocabulary. A ``width`` of 2 or 3 keeps them short.
    """
    with short_lived_shuffles(docs.sparkSession):
        return _find_duplicates(
            deduplicate_by_id(docs), JaccardThreshold(similarity), width
        ).distinct()


def drop_duplicate_lines(
    docs: DataFrame, similarity: float = 0.8, width: int = 1
) -> DataFrame:
    """Return each ``doc_id`` with ``n_lines``, ``n_removed``, ``removed_lines`` and its deduplicated ``text``.

    See :func:`repeated_lines` for which lines are removed. A null or empty text counts as one blank line, and a
    document that loses all its lines is kept with an empty text.
    """
    with short_lived_shuffles(docs.sparkSession):
        docs = deduplicate_by_id(docs)
        duplicates_by_doc = _find_duplicates(
            docs, JaccardThreshold(similarity), width
        ).groupBy("doc_id")
        removals = materialize(
            duplicates_by_doc.agg(sort_array(collect_set("line_no")).alias("numbers")),
            "removals",
        )
    candidate_docs, unaffected_docs = split_by_bitmap(docs, removals.select("doc_id"))
    # Use a shuffle hash join to avoid sorting the texts.
    joined = candidate_docs.join(removals.hint("shuffle_hash"), "doc_id", "left")
    annotated = joined.unionByName(unaffected_docs, allowMissingColumns=True)
    kept_line_numbers = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    return annotated.select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("numbers", array()).alias("removed_lines"),
    ).select(
        "doc_id",
        size("lines").alias("n_lines"),
        size("removed_lines").alias("n_removed"),
        "removed_lines",
        array_join(
            transform(kept_line_numbers, lambda line_no: get("lines", line_no)), "\n"
        ).alias("text"),
    )


def _find_duplicates(
    docs: DataFrame, threshold: JaccardThreshold, width: int
) -> DataFrame:
    def extract_tokens(batches: Batches) -> Iterator[np.ndarray]:
        return (
            _tokenize_lines(batch["text"], width)[0].values
            for batch in split_batches(batches)
        )

    limit_arrow_batches(docs.sparkSession)
    levels = _frequency_levels(docs.select("text"), extract_tokens)
    lines = write_intermediate(
        _build_line_sets(docs, levels, threshold, width), "line-sets"
    )
    first_lines = lines.rows.groupBy(*_SET_FIELDS).agg(
        F.min(struct("doc_id", "line_no", "prefix")).alias("first"),
        count("*").alias("copies"),
    )
    sets = write_intermediate(
        first_lines.select(*_SET_FIELDS, "first.*", "copies"),
        "distinct-lines",
        entries=F.sum(size("prefix")),
    )
    exact_duplicates = write_intermediate(
        _find_exact_duplicate_lines(lines.rows, sets.rows),
        "copied-lines",
        replaces=lines,
    )
    filtered_postings = _filter_postings(
        sets.rows, threshold, shard_count(sets.measures["entries"] or 0)
    )
    postings = write_intermediate(filtered_postings, "postings", replaces=sets)
    join_spec = JoinSpec(
        _matched_lines, f"member {_LINE_ID_TYPE}", lambda matched: matched
    )
    matched = join_in_cells(
        postings.rows,
        lambda members: _lookup_line_texts(docs, members),
        width,
        threshold,
        join_spec,
    )
    postings.discard()
    return exact_duplicates.rows.unionByName(matched.select("member.*"))


def _tokenize_lines(texts: pa.Array, width: int) -> tuple[Ragged, np.ndarray]:
    """Return the tokens of each line and the number of lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    return (
        shingles(tokenize_whitespace(lines.flatten()), width),
        pc.list_value_length(lines).to_numpy(),
    )


def _token_slots(tokens: np.ndarray) -> np.ndarray:
    return tokens.astype(np.int32) & (COUNT_SLOTS - 1)


def _frequency_levels(
    df: DataFrame, extract_tokens: Callable[[Batches], Iterator[np.ndarray]]
) -> Broadcast:
    """Broadcast the log-scaled token frequency of each hash slot. Level 0 means at most one occurrence in ``df``."""

    def count_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.uint32)
        for tokens in extract_tokens(batches):
            np.add.at(counts, _token_slots(tokens), np.uint32(1))
        slots = np.flatnonzero(counts).astype(np.int32)
        yield pack_by_shard(
            slots % _NUM_COUNT_SHARDS, slot=slots, count=counts[slots].astype(np.int64)
        )

    def compute_levels(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            np.add.at(counts, unpack_array(batch, "slot"), unpack_array(batch, "count"))
        slots = np.flatnonzero(counts > 1).astype(np.int32)
        level = (
            np.ceil(_LEVELS_PER_DOUBLING * np.log2(counts[slots]))
            .clip(max=255)
            .astype(np.int16)
        )
        yield pack_by_shard(slots % _NUM_COUNT_SHARDS, slot=slots, level=level)

    partial_counts = df.mapInArrow(
        count_tokens, "shard bigint, slot array<int>, count array<bigint>"
    )
    slot_levels = partial_counts.repartition("shard").mapInArrow(
        compute_levels, "shard bigint, slot array<int>, level array<smallint>"
    )
    table = slot_levels.toArrow()
    levels = np.zeros(COUNT_SLOTS, np.uint8)
    levels[unpack_array(table, "slot")] = unpack_array(table, "level")
    return df.sparkSession.sparkContext.broadcast(levels)


def _build_line_sets(
    docs: DataFrame, levels: Broadcast, threshold: JaccardThreshold, width: int
) -> DataFrame:
    """Return the token set size, digest, 128-bit parity bitmap and trimmed prefix of each line that has words.

    Tokens that occur only once in the corpus sort first. They need no posting list and are trimmed from the prefix.
    """

    def compute_signatures(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens, line_counts = _tokenize_lines(batch["text"], width)
            level = levels.value[_token_slots(tokens.values)].astype(np.uint64)
            sets = Ragged(
                level << 56 | tokens.values << 8 >> 8, tokens.offsets
            ).as_sets()
            in_prefix = sets.positions() < sets.per_value(
                threshold.prefix_length(sets.sizes)
            )
            prefix = sets.where(in_prefix & (sets.values >> 56 > 0))
            bit = np.uint64(1) << (sets.values >> 32 & 63)
            half = sets.values >> 38 & 1
            lines = Ragged.of_sizes(sets.sizes, line_counts)
            columns = {
                "doc_id": lines.per_value(batch["doc_id"].to_numpy()),
                "line_no": lines.positions().astype(np.int32),
                "size": sets.sizes.astype(np.int32),
                "digest": sets.reduce(mix64(sets.values)).view(np.int64),
                "bits_low": sets.reduce(bit * (1 - half), np.bitwise_xor).view(
                    np.int64
                ),
                "bits_high": sets.reduce(bit * half, np.bitwise_xor).view(np.int64),
                "prefix": Ragged(
                    prefix.values.astype(np.int32), prefix.offsets
                ).to_arrow(),
            }
            yield pa.record_batch(columns).filter(sets.sizes > 0)

    return docs.mapInArrow(
        compute_signatures,
        f"doc_id bigint, line_no int, {to_ddl(_SET_FIELDS)}, prefix array<int>",
    )


def _find_exact_duplicate_lines(lines: DataFrame, sets: DataFrame) -> DataFrame:
    duplicated_sets = sets.where("copies > 1").select(
        *_SET_FIELDS, struct("doc_id", "line_no").alias("first"), "copies"
    )
    occurrences = skew_join(
        lines.drop("prefix"),
        materialize(duplicated_sets, "repeated-lines"),
        list(_SET_FIELDS),
        "copies",
    )
    return occurrences.where(struct("doc_id", "line_no") != col("first")).select(
        "doc_id", "line_no"
    )


def _filter_postings(
    sets: DataFrame, threshold: JaccardThreshold, shards: int
) -> DataFrame:
    """Return the postings that may match another set in the same posting list."""
    levels = _frequency_levels(
        sets.select("prefix"),
        lambda batches: (unpack_array(batch, "prefix") for batch in batches),
    )

    def in_long_list(tokens: np.ndarray) -> np.ndarray:
        return levels.value[_token_slots(tokens)] > LONGEST_SCREENED_LEVEL

    def emit_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = Ragged.of_sizes(
                unpack_array(batch, "prefix"),
                pc.list_value_length(batch["prefix"]).to_numpy(),
            )
            n_trimmed = (
                threshold.prefix_length(batch["size"].to_numpy().astype(np.int64))
                - prefix.sizes
            )
            position = (prefix.positions() + prefix.per_value(n_trimmed)).astype(
                np.int32
            )
            digests = prefix.per_value(batch["digest"].to_numpy())
            shard = (
                np.where(in_long_list(prefix.values), digests, prefix.values) % shards
            )
            fields = {
                name: prefix.per_value(batch[name].to_numpy()) for name in _ENTRY_FIELDS
            }
            yield pack_by_shard(shard, token=prefix.values, position=position, **fields)

    def filter_shard(shard: pa.Table) -> pa.Table:
        fields = {
            name: unpack_array(shard, name)
            for name in shard.column_names
            if name != "shard"
        }
        keep_mask = _apply_bitmap_filter(
            fields, in_long_list(fields["token"]), threshold
        )
        return pa.table({name: fields[name][keep_mask] for name in _POSTING_FIELDS})

    packed_fields = {
        name: f"array<{dtype}>"
        for name, dtype in ({"token": "int", "position": "int"} | _ENTRY_FIELDS).items()
    }
    entries = sets.mapInArrow(emit_postings, f"shard bigint, {to_ddl(packed_fields)}")
    filtered = entries.groupBy("shard").applyInArrow(
        filter_shard, to_ddl(_POSTING_FIELDS)
    )
    return filtered.select(
        "token", struct("doc_id", "line_no").alias("member"), "size", "position"
    )


def _apply_bitmap_filter(
    entries: dict[str, np.ndarray], skip_filter: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return a mask of postings to keep, using bitmap Hamming distance as a lower bound on symmetric difference."""
    tokens = entries["token"]
    sizes = entries["size"].astype(np.int64)
    bitmaps = [entries[half].view(np.uint64) for half in ("bits_low", "bits_high")]

    def may_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hamming_distance = sum(
            np.bitwise_count(bits[left] ^ bits[right]) for bits in bitmaps
        )
        return hamming_distance <= sizes[left] + sizes[
            right
        ] - 2 * threshold.least_overlap(sizes[left], sizes[right])

    order = np.argsort(tokens)
    posting_lists = Ragged(
        order, np.append(np.flatnonzero(run_starts(tokens[order])), len(order))
    )
    adjacent_matches = posting_lists.reduce(may_match(order, np.roll(order, 1)))
    is_hot = (posting_lists.sizes >= LEAST_CROWD) & (
        adjacent_matches >= _HOT_LIST_CANDIDATE_RATIO * posting_lists.sizes
    )
    keep_mask = skip_filter.copy()
    keep_mask[order[posting_lists.per_value(is_hot)]] = True
    to_check = order[
        posting_lists.per_value(posting_lists.sizes > 1) & ~keep_mask[order]
    ]
    for left, right in generate_candidate_pairs(
        tokens[to_check], sizes[to_check], entries["position"][to_check], threshold
    ):
        is_candidate = may_match(to_check[left], to_check[right])
        keep_mask[to_check[left[is_candidate]]] = keep_mask[
            to_check[right[is_candidate]]
        ] = True
    return keep_mask


def _lookup_line_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the lines that may be in ``members``, filtering map-side to avoid shuffling whole documents."""
    key = expr("shiftleft(member.doc_id, 6) | member.line_no % 64 AS key")
    candidate_docs, _ = split_by_bitmap(docs, members.select("member.doc_id"))
    lines = (
        candidate_docs.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_no", "text")
        )
        .select(struct("doc_id", "line_no").alias("member"), "text")
        .select("*", key)
    )
    return split_by_bitmap(lines, members.select(key))[0].drop("key")


def _matched_lines(matches: Matches) -> pa.RecordBatch:
    return matches.rows.select(["member"]).take(
        matches.later[run_starts(matches.later)]
    )
