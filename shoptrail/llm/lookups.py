"""Look up the hashed words or n-grams of texts in tables that grow with the corpus."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.llm.batches import (
    Batches,
    concat_batches,
    pack_bytes_by_shard,
    split_batches,
    unpack_bytes,
)
from shoptrail.llm.ragged import Ragged, run_starts
from shoptrail.llm.words import mix64
from shoptrail.operators.skew import BITMAP_BITS

# Small enough that the arrays built from one batch of text fit in the CPU cache.
CACHE_BATCH_BYTES = 256 << 10

# Packed row kinds, in the order a shard reads them: table entries, lookup requests and partial sums.
_FACTS, _QUESTIONS, _ANSWERS = range(3)

_BITS_PER_KEY = 8
_MAX_FILTER_BITS = 1 << 29
_FILTER_SLICES = 64


class KeyFilter:
    """A broadcast bitmap filter on the ``key`` column of a table with about ``size`` rows.

    The bitmap scales with ``size`` up to ``_MAX_FILTER_BITS``. Beyond that, more keys raise the false positive rate.
    """

    def __init__(self, table: DataFrame, size: int = 0):
        n_bits = min(
            max(1 << (size * _BITS_PER_KEY).bit_length(), BITMAP_BITS), _MAX_FILTER_BITS
        )
        slice_bits = n_bits // _FILTER_SLICES

        def partition_slots(batches: Batches) -> Iterator[pa.RecordBatch]:
            for (slots,) in concat_batches(
                [batch["key"].to_numpy() & (n_bits - 1)] for batch in batches
            ):
                yield pack_bytes_by_shard(
                    slots // slice_bits,
                    slot=(slots & (slice_bits - 1)).astype(np.int32),
                )

        def build_slice(shard: pa.Table) -> pa.Table:
            bitmap = np.zeros(slice_bits, bool)
            bitmap[unpack_bytes(shard, "slot", np.int32)] = True
            return pa.table(
                {
                    "shard": shard["shard"][:1],
                    "marks": [np.packbits(bitmap, bitorder="little").tobytes()],
                }
            )

        sharded_slots = table.select("key").mapInArrow(
            partition_slots, "shard bigint, slot binary"
        )
        bitmaps = (
            sharded_slots.groupBy("shard")
            .applyInArrow(build_slice, "shard bigint, marks binary")
            .toArrow()
        )
        slices = np.zeros((_FILTER_SLICES, slice_bits // 8), np.uint8)
        slices[bitmaps["shard"].to_numpy()] = unpack_bytes(
            bitmaps, "marks", np.uint8
        ).reshape(-1, slice_bits // 8)
        self._bytes = table.sparkSession.sparkContext.broadcast(slices.ravel())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be in the table, with possible false positives but no false negatives."""
        bitmap = self._bytes.value
        return (
            bitmap[(keys >> 3) & (len(bitmap) - 1)] >> (keys.astype(np.uint8) & 7) & 1
        ).view(bool)


def lookup_and_sum(
    docs: DataFrame,
    extract_keys: Callable[[pa.Array], Ragged],
    table: DataFrame,
    min_hot_count: int,
    shards: int,
    derive_keys: Callable[[Ragged], Iterable[Ragged]] = lambda keys: (),
) -> DataFrame:
    """For each ``row`` of ``docs``, return the number of keys in its ``text`` (``n_keys``) and their summed values.

    ``table`` has a ``key``, its ``count`` in the corpus, and value columns of type double. Rows with the same key are
    summed, and missing keys contribute nothing. Keys with a count of at least ``min_hot_count`` are broadcast, so
    choose it to bound the broadcast size. Other keys are shuffled to their table shard for a streaming hash join.

    Keys that ``derive_keys`` builds from a text's base keys are looked up in the same pass, but are not counted.
    """
    value_cols = [name for name in table.columns if name not in ("key", "count")]
    is_hot = col("count") >= min_hot_count
    dtypes = dict.fromkeys(("key", "row", "n_keys"), np.int64) | dict.fromkeys(
        value_cols, np.float64
    )
    packed_schema = ", ".join(
        ["shard bigint, kind int", *(f"{name} binary" for name in dtypes)]
    )
    hot_rows = table.where(is_hot).select("key", *value_cols).toArrow()
    hot_table = docs.sparkSession.sparkContext.broadcast(
        _sum_by_key(*(column.to_numpy() for column in hot_rows.columns))
    )

    def pack_rows(
        kind: int, shard_keys: np.ndarray, **fields: np.ndarray
    ) -> pa.RecordBatch:
        rows = pack_bytes_by_shard(mix64(shard_keys.view(np.uint64)) % shards, **fields)
        columns = {
            name: rows[name] if name in fields else pa.nulls(len(rows), pa.binary())
            for name in dtypes
        }
        return pa.record_batch(
            {"shard": rows["shard"], "kind": np.full(len(rows), kind, np.int32)}
            | columns
        )

    def unpack_columns(
        rows: pa.Table | pa.RecordBatch, *names: str
    ) -> list[np.ndarray]:
        return [unpack_bytes(rows, name, dtypes[name]) for name in names]

    def sum_by_row(*columns: np.ndarray) -> dict[str, np.ndarray]:
        row_ids, n_keys, *sums = _sum_by_key(*columns)
        return {
            "row": row_ids,
            "n_keys": n_keys.astype(np.int64),
            **dict(zip(value_cols, sums)),
        }

    def emit_entries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for keys, *value_arrays in concat_batches(
            [column.to_numpy() for column in batch.columns] for batch in batches
        ):
            yield pack_rows(
                _FACTS, keys, key=keys, **dict(zip(value_cols, value_arrays))
            )

    def probe_hot_keys(batches: Batches) -> Iterator[list[np.ndarray]]:
        index = pd.Index(hot_table.value[0])
        value_arrays = hot_table.value[1:]
        for batch in split_batches(batches, CACHE_BATCH_BYTES):
            row_ids = batch["row"].to_numpy().copy()
            base_keys = extract_keys(batch["text"])
            sums = np.zeros((len(value_cols), len(row_ids)))
            request_keys = []
            request_row_ids = []
            for keys in (base_keys, *derive_keys(base_keys)):
                positions = index.get_indexer(keys.values)
                hits, misses = Ragged(positions, keys.offsets).where(
                    positions >= 0
                ), keys.where(positions < 0)
                sums += [hits.reduce(array[hits.values]) for array in value_arrays]
                request_keys.append(misses.values)
                request_row_ids.append(misses.per_value(row_ids))
            yield [
                np.concatenate(request_keys),
                np.concatenate(request_row_ids),
                row_ids,
                base_keys.sizes,
                *sums,
            ]

    def emit_hot_sums_and_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        for request_keys, request_row_ids, row_ids, n_keys, *sums in concat_batches(
            probe_hot_keys(batches)
        ):
            yield pack_rows(
                _ANSWERS,
                row_ids,
                row=row_ids,
                n_keys=n_keys,
                **dict(zip(value_cols, sums)),
            )
            yield pack_rows(
                _QUESTIONS, request_keys, key=request_keys, row=request_row_ids
            )

    def probe_shards(batches: Batches) -> Iterator[list[np.ndarray]]:
        for _, runs in groupby(_runs(batches), itemgetter(0)):
            entries, index = [], None
            for _, kind, rows in runs:
                if kind == _FACTS:
                    entries.append(unpack_columns(rows, "key", *value_cols))
                elif kind == _ANSWERS:
                    yield unpack_columns(rows, "row", "n_keys", *value_cols)
                elif entries:
                    if index is None:
                        keys, *value_arrays = _sum_by_key(
                            *map(np.concatenate, zip(*entries))
                        )
                        index = pd.Index(keys)
                    positions = index.get_indexer(unpack_bytes(rows, "key"))
                    hits = np.flatnonzero(positions >= 0)
                    row_ids, positions = (
                        unpack_bytes(rows, "row")[hits],
                        positions[hits],
                    )
                    yield [
                        row_ids,
                        np.zeros_like(row_ids),
                        *(array[positions] for array in value_arrays),
                    ]

    def emit_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        for hits in concat_batches(probe_shards(batches)):
            sums = sum_by_row(*hits)
            yield pack_rows(_ANSWERS, sums["row"], **sums)

    def merge_sums(shard: pa.Table) -> pa.Table:
        return pa.table(
            sum_by_row(*unpack_columns(shard, "row", "n_keys", *value_cols))
        )

    cold_entries = (
        table.where(~is_hot)
        .select("key", *value_cols)
        .mapInArrow(emit_entries, packed_schema)
    )
    return (
        docs.select("row", "text")
        .mapInArrow(emit_hot_sums_and_requests, packed_schema)
        .union(cold_entries)
        .repartition("shard")
        .sortWithinPartitions("shard", "kind")
        .mapInArrow(emit_partial_sums, packed_schema)
        .groupBy("shard")
        .applyInArrow(
            merge_sums,
            ", ".join(
                [
                    "row bigint, n_keys bigint",
                    *(f"{name} double" for name in value_cols),
                ]
            ),
        )
    )


def _sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys, followed by the per-key sums of each value array."""
    codes, distinct_keys = pd.factorize(keys)
    return [distinct_keys, *(np.bincount(codes, array) for array in value_arrays)]


def _runs(batches: Batches) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        kinds = batch["kind"].to_numpy()
        starts = np.flatnonzero(run_starts(shards) | run_starts(kinds)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield shards[start], kinds[start], batch[start:end]
