"""Tokenize and shingle batches of text into 64-bit hashes that are deterministic across machines."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.ragged import Ragged

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokenize_whitespace(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and return the token hashes."""
    return tokenize_whitespace_with_lengths(texts)[0]


def tokenize_whitespace_with_lengths(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Tokenize like :func:`tokenize_whitespace` and also return each token's length in bytes."""
    encoded = to_utf8_bytes(pc.ascii_lower(texts))
    return _extract_words(
        encoded, (encoded.values != ord(" ")) & ~_between(encoded.values, "\t", "\r")
    )


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Hash alphanumeric tokens after Unicode lowercasing. All non-ASCII characters count as letters."""
    encoded = to_utf8_bytes(pc.utf8_lower(texts))
    return _extract_words(
        encoded,
        _between(encoded.values, "a", "z")
        | _between(encoded.values, "0", "9")
        | (encoded.values > 127),
    )[0]


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every n-gram of ``width`` words. Shorter texts yield a single shingle, or none if they have no words."""
    if width == 1:
        return words
    positions = words.positions()
    remaining_words = words.per_value(words.sizes) - positions
    hashes = words.values.copy()
    for offset in range(1, width):
        extended_hashes = extend_hashes(hashes[:-offset], words.values[offset:])
        np.copyto(
            hashes[:-offset], extended_hashes, where=remaining_words[:-offset] > offset
        )
    return Ragged(mix64(hashes), words.offsets).where(
        (remaining_words >= width) | (positions == 0)
    )


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend the polynomial hash of each word sequence by one word."""
    return prefix_hashes * _ODD_MULTIPLIER + word_hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _between(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    return (data >= ord(min_char)) & (data <= ord(max_char))


def _extract_words(encoded: Ragged, word_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[encoded.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return (
        Ragged(
            _hash_words(encoded.values, starts, lengths),
            np.searchsorted(starts, encoded.offsets),
        ),
        lengths,
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorized 8-byte steps, falling back to per-word BLAKE2b for the rare long words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        extend_hashes(
            lengths.astype(np.uint64),
            uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)],
        )
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(extend_hashes(hashes[pending], block))
        pending = pending[remaining_bytes > 8]
    for idx in pending:
        hashes[idx] = int.from_bytes(
            blake2b(data[starts[idx] :][: lengths[idx]], digest_size=8).digest()
        )
    return hashes
