"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

A double-array trie finds all matching pieces at each position, and Viterbi search picks the segmentation with the
highest sum of log scores. Out-of-vocabulary characters use byte fallback, so encoding is lossless.
Encoding and decoding are both narrow transformations and need no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from comove.errors import SetupError
from comove.llm.batches import (
    Columns,
    from_byte_buffer,
    to_list_array,
    map_slices,
    to_byte_buffer,
    decode_strings,
)
from comove.llm.corpus import texts
from comove.llm.double_array import DoubleArrayTrie
from comove.llm.ragged import lengths_to_offsets, concat_ranges
from comove.llm.token_ids import WorkerSingleton, WordCache

WHITESPACE_MARKER = "▁"
# Subtracted from the lowest piece score to get the score of a byte-fallback character.
FALLBACK_PENALTY = 10.0

_LATTICE_BYTES = 1 << 16


def encode_pieces(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Tokenize each row into ``doc_id`` and piece ``ids``, keeping rows with a null or duplicate ``doc_id``.

    Null and empty texts produce no ids. Other texts get a leading whitespace marker and no further normalisation;
    a literal marker in the text is encoded as bytes. Ties go to the segmentation with the longer last piece.
    With ``verify``, also decode the ids and add a ``round_trip`` column indicating whether they match the input.
    """
    shared_model = _broadcast_model(docs.sparkSession, model_file)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids, offsets = shared_model.get().encode(batch["text"])
        columns = {"ids": to_list_array(ids, offsets)}
        if verify:
            columns["round_trip"] = pc.equal(
                shared_model.get().decode(ids, offsets),
                batch["text"].cast(pa.large_binary()),
            )
        return columns

    return map_slices(
        texts(docs),
        encode,
        "doc_id bigint, ids array<int>" + ", round_trip boolean" * verify,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    The leading marker is stripped and the others become spaces. Null lists and null, control or unknown ids produce
    no text. Invalid UTF-8 is replaced with U+FFFD.
    """
    shared_model = _broadcast_model(encoded.sparkSession, model_file)

    def decode(batch: pa.RecordBatch) -> Columns:
        offsets = lengths_to_offsets(
            pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        )
        return {
            "text": decode_strings(
                shared_model.get().decode(
                    batch["ids"].flatten().fill_null(-1).to_numpy(), offsets
                )
            )
        }

    ids_df = encoded.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("ids").alias("ids")
    )
    return map_slices(ids_df, decode, "doc_id bigint, text string")


def read_pieces(model_file: str) -> tuple[dict[int, tuple[str, float]], list[int]]:
    """Load a model's normal pieces and log scores keyed by id, along with the ids of its 256 byte pieces.

    BPE models store negated merge ranks instead of scores. These are converted to log probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise SetupError(f"{model_file} has no byte pieces to fall back to.")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {piece_id: model.get_score(piece_id) for piece_id in ids}
    if all(score.is_integer() for score in scores.values()):
        harmonic_sum = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = {
            piece_id: -math.log(rank * harmonic_sum)
            for rank, piece_id in enumerate(ids, 1)
        }
    return {
        piece_id: (model.id_to_piece(piece_id), scores[piece_id]) for piece_id in ids
    }, byte_ids


class UnigramModel:
    """Unigram tokenizer. The trie stores the whitespace marker as a plain space, so texts need no substitution."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        vocab = {
            piece_id: piece.replace(WHITESPACE_MARKER, " ").encode()
            for piece_id, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {piece_bytes: piece_id for piece_id, piece_bytes in vocab.items()}
        )
        self._longest = max(4, *map(len, vocab.values()))
        # If no piece spans two adjacent characters, every segmentation splits there, so it is a safe word boundary.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for byte_pair in {
            byte_pair
            for piece_bytes in vocab.values()
            for byte_pair in pairwise(piece_bytes)
        }:
            self._can_cut[byte_pair] = False
        self._byte_ids = list(byte_ids)
        self._cache = WordCache(self._viterbi)

        # The last entry (index -1) is a sentinel that holds the byte-fallback score and decodes to empty text.
        n_entries = max(*pieces, *byte_ids) + 2
        self._scores = np.full(
            n_entries, min(score for _, score in pieces.values()) - FALLBACK_PENALTY
        )
        self._scores[list(pieces)] = [score for _, score in pieces.values()]
        vocab |= {piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)}
        data, self._spelling_offsets = to_byte_buffer(
            pa.array([vocab.get(piece_id, b"") for piece_id in range(n_entries)])
        )
        self._spellings = np.frombuffer(data, np.uint8)

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(batch)
        is_nonempty = np.diff(offsets) > 0
        prefixed = np.insert(
            np.frombuffer(data, np.uint8), offsets[:-1][is_nonempty], ord(" ")
        )
        is_word_start = np.zeros(len(prefixed), bool)
        is_word_start[1:] = self._can_cut.take(
            prefixed[:-1].astype(np.uint16) << 8 | prefixed[1:]
        )
        return self._cache.encode(
            prefixed.tobytes(), offsets + lengths_to_offsets(is_nonempty), is_word_start
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = ids.clip(-1, len(self._scores) - 1)
        lengths = np.diff(self._spelling_offsets)[ids]
        data = self._spellings[concat_ranges(self._spelling_offsets[:-1][ids], lengths)]
        offsets = lengths_to_offsets(lengths)[offsets]
        has_prefix = (np.diff(offsets) > 0) & (
            np.append(data, np.uint8(0))[offsets[:-1]] == ord(" ")
        )
        return from_byte_buffer(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - lengths_to_offsets(has_prefix),
        )

    def _viterbi(self, words: list[bytes]) -> list[list[int]]:
        """Find each word's highest-scoring segmentation. A separator byte keeps words from sharing lattice nodes."""
        data = b"\0".join(words) + b"\0"
        word_offsets = lengths_to_offsets([len(word) + 1 for word in words])
        word_ends = np.repeat(word_offsets[1:] - 1, np.diff(word_offsets))
        best_scores = [-math.inf] * len(data)
        backpointers = [(0, 0)] * len(data)
        for start in word_offsets[:-1].tolist():
            best_scores[start] = 0.0
        for chunk_start in range(0, len(data), _LATTICE_BYTES):
            for start, end, piece_id, score in zip(
                *self._lattice(data, word_ends, chunk_start), strict=True
            ):
                score += best_scores[start]
                if score > best_scores[end]:
                    best_scores[end], backpointers[end] = score, (start, piece_id)

        paths = []
        for word_start, next_word_start in pairwise(word_offsets.tolist()):
            end, path = next_word_start - 1, []
            while end > word_start:
                start, piece_id = backpointers[end]
                path += (
                    [piece_id]
                    if piece_id >= 0
                    else [self._byte_ids[value] for value in reversed(data[start:end])]
                )
                end = start
            paths.append(path[::-1])
        return paths

    def _lattice(
        self, data: bytes, word_ends: np.ndarray, chunk_start: int
    ) -> list[list]:
        """Return the starts, ends, piece ids and scores of the arcs that begin in one chunk, sorted by start."""
        chunk = np.frombuffer(
            data[chunk_start : chunk_start + _LATTICE_BYTES + self._longest], np.uint8
        )
        word_ends = np.minimum(
            word_ends[chunk_start : chunk_start + len(chunk)] - chunk_start, len(chunk)
        )
        arcs = [
            (starts, starts + length, ids)
            for starts, length, ids in self._trie.prefixes(chunk, word_ends)
        ]
        char_starts = np.flatnonzero(chunk & 0xC0 != 0x80)
        fallback_ends = np.zeros(len(chunk), np.int64)
        fallback_ends[char_starts] = np.append(char_starts, len(chunk))[1:]
        for starts, ends, _ in arcs:
            fallback_ends[starts[fallback_ends[starts] == ends]] = 0
        fallback_starts = np.flatnonzero(fallback_ends)
        arcs.append(
            (
                fallback_starts,
                fallback_ends[fallback_starts],
                np.full(len(fallback_starts), -1),
            )
        )
        starts, ends, ids = map(np.concatenate, zip(*arcs, strict=True))
        order = np.argsort(starts, kind="stable")
        order = order[((starts < _LATTICE_BYTES) & (ends <= word_ends[starts]))[order]]
        return [
            values[order].tolist()
            for values in (
                starts + chunk_start,
                ends + chunk_start,
                ids,
                self._scores[ids],
            )
        ]


def _broadcast_model(spark: SparkSession, model_file: str) -> WorkerSingleton:
    return WorkerSingleton(spark, UnigramModel, *read_pieces(model_file))
