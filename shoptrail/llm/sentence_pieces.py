"""Encodes and decodes texts with a SentencePiece model, without a shuffle.

Each task normalises a large batch of texts, splits them into words prefixed with the whitespace marker, and segments
each distinct word once (see ``piece_trie``). The ``sentencepiece`` package only loads the model and normalises text.
Unigram and BPE models are supported, unless they have user-defined symbols or pieces that span words.
"""

import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from shoptrail.errors import MissingSettingError
from shoptrail.llm.batches import Batches, limit_arrow_batches, split_batches
from shoptrail.llm.corpus import select_unicode_texts
from shoptrail.llm.piece_trie import PieceTrie, make_bpe_scorer, make_unigram_scorer
from shoptrail.llm.ragged import Ragged, split_by_weight
from shoptrail.llm.words import to_utf8_bytes

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

SPACE_MARK = "▁"

_BYTES_PER_TRIE = 6 << 20
_IDS_PER_STEP = 1 << 20


class PieceModel:
    """Executor-side encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, serialized: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=serialized)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = range(processor.get_piece_size())
        self.ids = {
            processor.id_to_piece(i): i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        self.byte_ids = {
            int(processor.id_to_piece(i)[1:-1], 16): i
            for i in piece_ids
            if processor.is_byte(i)
        }
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", piece) for piece in self.ids):
            raise ValueError(
                "The model has pieces that span words, so its words cannot be encoded one by one"
            )

    @cached_property
    def trie(self) -> PieceTrie:
        """The segmentation trie. The model type is detected via n-best encoding, which only unigram models support."""
        scores = {
            piece: self.processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }
        try:
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return PieceTrie(scores, make_bpe_scorer(scores))
        return PieceTrie(scores, make_unigram_scorer(scores))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, text_offsets = self._marked_words(texts)
        dict_encoded = words.dictionary_encode()
        order = pc.sort_indices(dict_encoded.dictionary)
        ids, sizes, get_id = [], [], self.ids.get
        for pieces in self.trie.segment(
            dict_encoded.dictionary.take(order).to_numpy(zero_copy_only=False)
        ):
            piece_ids = list(map(get_id, pieces))
            piece_ids = self._with_unknown(pieces) if None in piece_ids else piece_ids
            ids += piece_ids
            sizes.append(len(piece_ids))
        ids_by_word = Ragged.of_sizes(
            np.array(ids, np.int32), np.array(sizes, np.int64)
        ).to_arrow()
        ids_by_occurrence = ids_by_word.take(pc.sort_indices(order)).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_by_occurrence.offsets.take(text_offsets), ids_by_occurrence.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = to_utf8_bytes(
            self._surfaces.take(
                np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            )
        )
        ids_by_row = Ragged.of_sizes(
            ids, pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        text_bytes = Ragged(surfaces.values, surfaces.offsets[ids_by_row.offsets])
        dummy_prefix = (
            " " if self.processor.normalize("a").startswith(SPACE_MARK) else ""
        )
        decoded = (
            str(text_bytes[i], "utf-8", "replace").removeprefix(dummy_prefix)
            for i in range(len(text_bytes))
        )
        return pa.array(decoded, pa.string())

    @cached_property
    def _unknown(self) -> int:
        return self.processor.unk_id()

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece, piece_id in self.ids.items()
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self.byte_ids.items()
        }
        surfaces[self._unknown] = self.processor.decode([self._unknown]).encode()
        return pa.array(
            [surfaces.get(i, b"") for i in range(self.processor.get_piece_size())],
            pa.binary(),
        )

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words with their leading whitespace markers, and the offset of each text's first word."""
        normalized = to_utf8_bytes(
            pa.array(
                map(self.processor.normalize, texts.fill_null("").to_pylist()),
                pa.large_string(),
            )
        )
        data, (byte0, byte1, byte2) = normalized.values, SPACE_MARK.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = (
            is_boundary[normalized.offsets]
        ) = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(offsets, normalized.offsets)

    def _with_unknown(self, pieces: list[str]) -> list[int]:
        """Map pieces to ids. Unknown characters use byte fallback if available, otherwise one unknown id per run."""
        piece_ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                piece_ids.append(self.ids[piece])
            elif self.byte_ids:
                piece_ids += [self.byte_ids[byte] for byte in piece.encode()]
            elif piece_ids[-1:] != [self._unknown]:
                piece_ids.append(self._unknown)
        return piece_ids


def tokenize(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row, including rows with null or duplicate ids.

    No BOS or EOS ids are added, and a null or empty text has no tokens. ``verify`` adds a ``round_trip`` column that
    shows whether decoding the ids reproduces the text. The model defaults to ``DEFAULT_MODEL`` in the directory set by
    ``TOKENIZER_DIR``. It is broadcast, so executors do not need a copy of the file.
    """
    limit_arrow_batches(docs.sparkSession)
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        model = _get_cached_model(model_broadcast.value)
        for batch in split_batches(batches, _BYTES_PER_TRIE):
            ids = model.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "token_ids": ids,
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    model.decode(ids), batch["text"].cast(pa.string())
                )
            yield pa.record_batch(columns)
            pa.default_memory_pool().release_unused()

    schema = "doc_id bigint, n_tokens bigint, token_ids array<int>"
    return select_unicode_texts(docs).mapInArrow(
        encode_batches, f"{schema}, round_trip boolean" if verify else schema
    )


def detokenize(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``. A null array decodes to an empty string.

    Control ids are dropped, null or out-of-range ids are treated as unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    model_broadcast = _broadcast_model(encoded.sparkSession, model_path)

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        model = _get_cached_model(model_broadcast.value)
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for chunk in (
                batch[start:end]
                for start, end in split_by_weight(lengths, _IDS_PER_STEP)
            ):
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "text": model.decode(chunk["token_ids"]),
                    }
                )

    typed = encoded.select(
        col("doc_id").cast("bigint"), col("token_ids").cast("array<int>")
    )
    return typed.mapInArrow(decode_batches, "doc_id bigint, text string")


def _broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    if path is None and MODEL_DIR_ENV_VAR not in os.environ:
        raise MissingSettingError(
            f"Name a SentencePiece model, or set {MODEL_DIR_ENV_VAR}"
        )
    with open(
        path or os.path.join(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL), "rb"
    ) as file:
        return spark.sparkContext.broadcast({"serialized": file.read()})


def _get_cached_model(broadcast_value: dict) -> PieceModel:
    """Return the model, cached in the broadcast value so a worker reuses it and its trie's cache across tasks."""
    if "model" not in broadcast_value:
        broadcast_value["model"] = PieceModel(broadcast_value["serialized"])
    return broadcast_value["model"]
