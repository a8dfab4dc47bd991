"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from comove.llm.batches import from_byte_buffer, to_byte_buffer
from comove.llm.ragged import lengths_to_offsets, concat_ranges

WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(value for value in range(0x80) if not chr(value).isalnum())

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


def byte_flags(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(value in byte_set for value in range(256))), bool
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span ``data[start:end]``."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_BASE
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[remaining.clip(max=8)]
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class Words:
    """A batch of texts tokenized into words, defined as maximal runs of bytes not in ``separators``.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        data, self.text_offsets = to_byte_buffer(texts)
        self.data = data.lower() if lower else data
        is_word_byte = ~byte_flags(self.data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte ^ continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte ^ continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def numbered(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share an id if and only if their bytes are equal."""
        words_and_gaps = from_byte_buffer(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return (
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``size``-word n-gram within a text, and per-text offsets into that array."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


class RollingHash:
    """A 64-bit polynomial rolling hash that hashes any word n-gram in constant time."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        self._prefix = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
            out=self._prefix[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._prefix[starts + sizes] - self._prefix[starts])
            * self._unshift[starts]
        )
