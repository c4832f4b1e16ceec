"""Executor-side Arrow utilities for limiting batch sizes and packing small entries before a shuffle."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from shoptrail.llm.ragged import Ragged, run_starts, split_by_weight
from shoptrail.llm.words import to_utf8_bytes

Batches = Iterable[pa.RecordBatch]

TEXT_BATCH_BYTES = 2 << 20
ARROW_BATCH_BYTES = 4 << 20

_CONCAT_BATCH_SIZE = 1 << 21
_MIN_SHARDS = 256
_ENTRIES_PER_SHARD = 1 << 20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches the session sends to Python workers, keeping any existing lower limit.

    Executors and workers retain several off-heap buffers sized for their largest batch.
    """
    limit = min(spark._jconf.arrowMaxBytesPerBatch(), ARROW_BATCH_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", limit)


def split_batches(
    batches: Batches, limit: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into non-empty batches with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in split_by_weight(text_sizes, limit):
            yield batch[start:end]


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch so that rows with the same key share a batch. Input must be sorted by the integer column ``key``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        keys = pending[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pending[:last_group_start]
            pending = pending[last_group_start:]
    if pending is not None:
        yield pending


def concat_batches(
    batches: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate small batches column-wise until they are large enough to benefit from partial aggregation."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += max(map(len, batch))
        if size >= _CONCAT_BATCH_SIZE:
            combined = list(map(np.concatenate, zip(*pending)))
            pending = []
            size = 0
            yield combined
    if size:
        yield list(map(np.concatenate, zip(*pending)))


def shard_count(num_entries: int) -> int:
    """Return a shard count large enough for each shard to fit in a task's memory."""
    return max(_MIN_SHARDS, num_entries // _ENTRIES_PER_SHARD)


def pack_by_shard(shard: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per ``shard``, with an array per field, to reduce shuffled rows and bytes."""
    order = np.argsort(
        shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_starts(shard[order]))
    offsets = np.append(starts, len(order))
    arrays = {
        name: Ragged(values[order], offsets).to_arrow()
        for name, values in fields.items()
    }
    return pa.record_batch({"shard": shard[order[starts]].astype(np.int64), **arrays})


def unpack_array(batch: pa.Table | pa.RecordBatch, col_name: str) -> np.ndarray:
    """Flatten an array column into a NumPy array in row order."""
    return pc.list_flatten(batch[col_name]).to_numpy()


def pack_bytes_by_shard(shard: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack like :func:`pack_by_shard`, but into binary columns, which Spark copies in bulk rather than per element."""
    batch = pack_by_shard(shard, **fields)
    columns = {"shard": batch["shard"]}
    for name, values in fields.items():
        buffers = [
            None,
            pa.py_buffer(batch[name].offsets.to_numpy() * values.itemsize),
            batch[name].values.buffers()[1],
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
    return pa.record_batch(columns)


def unpack_bytes(
    batch: pa.Table | pa.RecordBatch, col_name: str, dtype: type = np.int64
) -> np.ndarray:
    """Reinterpret a binary column as a flat NumPy array of ``dtype`` in row order."""
    column = batch[col_name]
    return to_utf8_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).values.view(dtype)
