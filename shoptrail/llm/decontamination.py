"""Detect benchmark items in documents, allowing for a few word substitutions, insertions or deletions.

An item with an edit budget of ``k`` is split into ``k + 1`` pieces. By the pigeonhole principle, every
occurrence contains at least one piece unchanged. Only the windows around these exact hits are verified, using
Myers' bit-parallel edit distance ("A fast bit-vector algorithm for approximate string matching", 1999).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.llm.batches import Batches, split_batches
from shoptrail.llm.corpus import select_texts, select_unicode_texts, anti_join
from shoptrail.llm.ragged import Ragged
from shoptrail.llm.words import tokenize_alphanumeric, extend_hashes
from shoptrail.workspace import materialize, write_intermediate

BLOCK_BYTES = 8 << 20

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, distance bigint, end_word bigint"


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``distance`` and ``end_word`` for each item found in each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Texts are compared as alphanumeric words, ignoring case
    and ASCII punctuation. An item matches if its word-level edit distance to some span of the document is at most
    ``error_percent`` percent of the item's word count, rounded down. ``distance`` is the minimum edit distance, and
    ``end_word`` is the exclusive end offset, in words, of the first span at that distance. Null texts and texts with
    no words never match. Duplicate benchmark rows are ignored.

    The benchmark is broadcast in blocks of about ``BLOCK_BYTES``, and the documents are scanned once per block.
    """
    if not 0 <= error_percent < 100:
        raise ValueError(f"error_percent lies between 0 and 99, not at {error_percent}")
    normalized = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    items = write_intermediate(
        normalized.distinct(), "benchmark", bytes=F.sum(octet_length("text"))
    )
    num_blocks = ceil((items.measures["bytes"] or 1) / BLOCK_BYTES)
    blocks = [
        items.rows.where(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]
    block_leaks = [
        _find_block_leaks(select_unicode_texts(docs), block, error_percent)
        for block in blocks
    ]
    items.discard()
    return reduce(DataFrame.union, block_leaks)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, ``n_items`` and ``leaks``.

    ``leaks`` holds the matches from :func:`find_benchmark_leaks`. Rows with the same id, including a null id,
    are treated as one document.
    """
    leaks = find_benchmark_leaks(docs, benchmark, error_percent)
    leak_structs = leaks.select(
        "doc_id", struct("item_id", "distance", "end_word").alias("leak")
    )
    item_count = F.size(array_distinct("leaks.item_id"))
    return (
        leak_structs.unionByName(
            select_texts(docs).select("doc_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("leak")).alias("leaks"))
        .select(
            "doc_id",
            (item_count > 0).alias("contaminated"),
            item_count.alias("n_items"),
            "leaks",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_percent: int = 20
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    return anti_join(
        docs, find_benchmark_leaks(docs, benchmark, error_percent).select("doc_id")
    )


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the first such span's end."""
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        best = min(best, (distance, end))
    return best


class _PieceIndex:
    """Inverted index of the pieces of a block of benchmark items, keyed by word count and hash."""

    def __init__(self, items: Ragged, error_percent: int):
        self.items = items
        self.budgets = (items.sizes * error_percent // 100).tolist()
        starts_by_length = defaultdict(list)
        for item in np.flatnonzero(items.sizes).tolist():
            size, num_pieces = int(items.sizes[item]), self.budgets[item] + 1
            for start, end in pairwise(
                size * i // num_pieces for i in range(num_pieces + 1)
            ):
                starts_by_length[end - start].append((item, start))
        self.pieces = {}
        for length, hashes in self._runs(items.values, set(starts_by_length)):
            postings = defaultdict(list)
            for item, start in starts_by_length[length]:
                postings[hashes[items.offsets[item] + start]].append((item, start))
            self.pieces[length] = (
                pd.Index(np.array(list(postings), np.uint64)),
                list(postings.values()),
            )

    @staticmethod
    def _runs(words: np.ndarray, lengths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
        hashes = words
        for length in range(1, max(lengths, default=0) + 1):
            if length in lengths:
                yield length, hashes
            hashes = extend_hashes(hashes[:-1], words[length:])

    def leaks(self, docs: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield the document index, item index, edit distance and end offset of each match."""
        alignments = defaultdict(set)
        for length, hashes in self._runs(docs.values, set(self.pieces)):
            index, postings = self.pieces[length]
            piece_indices = index.get_indexer(hashes)
            hits = np.flatnonzero(piece_indices >= 0)
            doc_indices = np.searchsorted(docs.offsets, hits, "right") - 1
            for doc, offset, piece in zip(
                doc_indices.tolist(),
                (hits - docs.offsets[doc_indices]).tolist(),
                piece_indices[hits].tolist(),
            ):
                for item, start in postings[piece]:
                    alignments[doc, item].add(offset - start)
        for (doc, item), starts in alignments.items():
            distance, end = min(self._verified(docs[doc], item, sorted(starts)))
            if distance <= self.budgets[item]:
                yield doc, item, distance, end

    def _verified(
        self, words: np.ndarray, item: int, starts: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the edit distance and end offset of the best match in each candidate window.

        Overlapping windows are merged so that no word is compared with an item twice.
        """
        pattern = self.items[item].tolist()
        budget = self.budgets[item]
        windows: list[list[int]] = []
        for start in starts:
            if not windows or start - budget > windows[-1][1]:
                windows.append([max(start - budget, 0), 0])
            windows[-1][1] = start + len(pattern) + budget
        for window_start, window_end in windows:
            distance, end = find_closest_match(
                pattern, words[window_start:window_end].tolist()
            )
            yield distance, window_start + end


def _find_block_leaks(
    docs: DataFrame, items: DataFrame, error_percent: int
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        item_ids, item_texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        index = _PieceIndex(tokenize_alphanumeric(item_texts), error_percent)
        for batch in split_batches(batches):
            doc_indices, item_indices, distances, ends = (
                np.array(
                    list(index.leaks(tokenize_alphanumeric(batch["text"]))), np.int64
                )
                .reshape(-1, 4)
                .T
            )
            ids = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "item_id": item_ids.take(item_indices),
            }
            yield pa.record_batch({**ids, "distance": distances, "end_word": ends})

    leaks = materialize(docs.mapInArrow(search_partition, _LEAK_SCHEMA), "leaks")
    broadcast_items.destroy()
    return leaks
