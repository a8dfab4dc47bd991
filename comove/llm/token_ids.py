"""Encode texts as token IDs, caching results so that each distinct word is tokenized only once per worker."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from comove.errors import SetupError
from comove.llm.batches import to_byte_buffer
from comove.llm.ragged import lengths_to_offsets, concat_ranges
from comove.llm.words import WHITESPACE, byte_flags, hash_spans

END_ID = 1

_WORDS_PER_CALL = 4096
_IDS_PER_SLOT = 3
_WORD_END_BYTES = string.ascii_letters.encode()
_TRAILING_PUNCTUATION = b'.,;:!?)]"#$%&*'
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = np.array([0xC2, 0x9A, 0xA0, 0x80, 0x81])
_PROBE_TEXT = (
    "It's  3.14, isn't it?!\n\n\tCafé (x).\r\n  \"12345 items\": a*b, c.d \u00a0 end.  "
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SetupError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache:
    """A fixed-size, direct-mapped cache of the token IDs from ``encode_words``, keyed by 64-bit word hash."""

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Sequence[Sequence[int]]],
        slots: int = 1 << 21,
    ):
        self._encode_words = encode_words
        self._table = np.zeros(
            slots, [("hash", np.uint64), ("start", np.int32), ("length", np.int32)]
        )
        self._pool = np.empty((_IDS_PER_SLOT + 1) * slots, np.int32)
        self._used = 0

    def encode(
        self, data: bytes, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets for ``data``. ``is_word_start`` flags the first byte of each word."""
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_boundaries = np.flatnonzero(is_word_start)
        hashes = hash_spans(data, word_boundaries[:-1], word_boundaries[1:])
        if self._used > _IDS_PER_SLOT * len(self._table):
            self._table[:], self._used = 0, 0

        slots = (hashes & len(self._table) - 1).view(np.int64)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse_indices = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_entries = self._learn(
            data, word_boundaries[unique_misses], word_boundaries[unique_misses + 1]
        )
        new_entries["hash"] = hashes[unique_misses]
        self._table[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse_indices],
        )

        token_ids = self._pool.take(concat_ranges(entries["start"], entries["length"]))
        return (
            token_ids,
            lengths_to_offsets(entries["length"])[
                np.searchsorted(word_boundaries, offsets)
            ],
        )

    def _learn(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        entries = np.empty(len(starts), self._table.dtype)
        for chunk_start in range(0, len(starts), _WORDS_PER_CALL):
            chunk = slice(chunk_start, chunk_start + _WORDS_PER_CALL)
            spans = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
            encoded = self._encode_words([data[start:end] for start, end in spans])
            offsets = self._used + lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int32)
            )
            if offsets[-1] > len(self._pool):
                self._pool = np.resize(self._pool, offsets[-1] * 5 // 4)
            self._pool[self._used : offsets[-1]] = np.fromiter(
                chain.from_iterable(encoded), np.int32
            )
            entries["start"][chunk], entries["length"][chunk], self._used = (
                offsets[:-1],
                np.diff(offsets),
                offsets[-1],
            )
        return entries


class TextEncoder:
    """Encodes texts with a ``tokenizers`` model, appending ``end_id`` instead of adding the model's special tokens.

    Texts are split at boundaries that common pre-tokenizers already use: before whitespace that follows a visible
    character, and between a letter and punctuation. If a probe shows that the model merges tokens across these
    boundaries, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, end_id: int = END_ID):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self._cache = WordCache(self._encode_words)
        probe = _PROBE_TEXT.encode()
        split_token_ids, _ = self._cache.encode(
            probe, np.array([0, len(probe)]), _find_word_starts(probe)
        )
        self._can_cut = [split_token_ids.tolist()] == self._encode_words([probe])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offset into them. ``texts`` must not contain nulls."""
        data, offsets = to_byte_buffer(texts)
        is_word_start = (
            _find_word_starts(data) if self._can_cut else np.zeros(len(data), bool)
        )
        token_ids, offsets = self._cache.encode(data, offsets, is_word_start)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        decoded = [word.decode(errors="replace") for word in words]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int = END_ID
) -> WorkerSingleton:
    """Return a per-worker :class:`TextEncoder`. The fixed-size vocabulary file is read only on the driver."""
    return WorkerSingleton(
        spark,
        _create_single_threaded_encoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id,
    )


def _create_single_threaded_encoder(tokenizer_json: str, end_id: int) -> TextEncoder:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json, end_id)


def _find_word_starts(data: bytes) -> np.ndarray:
    byte_values = np.frombuffer(data, np.uint8)
    is_word_start = np.zeros(len(data), bool)
    is_word_start[1:] = byte_flags(data, WHITESPACE)[1:] & (byte_values[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_word_start[1:] & (byte_values[:-1] >= 0x80)) + 1
    is_word_start[
        after_multibyte[np.isin(byte_values[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_word_start[1:] |= (
        byte_flags(data, _TRAILING_PUNCTUATION)[1:]
        & byte_flags(data, _WORD_END_BYTES)[:-1]
    )
    return is_word_start
