import math
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from comove.llm.double_array import DoubleArrayTrie
from comove.llm.token_ids import get_vocabulary_path
from comove.llm.unigram import UnigramModel, decode_pieces, encode_pieces, read_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame, collect_sorted_rows

BYTE_IDS = range(100, 356)


@pytest.fixture(scope="module")
def model_file():
    return get_vocabulary_path("piece_bpe_32k.model")


def encode_text(model, text):
    return model.encode(pa.array([text]))[0].tolist()


def field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(pieces):
    """Serialize a SentencePiece unigram model with the given pieces and scores, byte fallback, and no normalization."""
    entries = [
        ("<unk>", 0.0, 2),
        ("<s>", 0.0, 3),
        ("</s>", 0.0, 3),
        *((f"<0x{byte:02X}>", 0.0, 6) for byte in range(256)),
    ]
    entries += [(piece, score, 1) for piece, score in pieces]
    serialized = (
        field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in entries
    )
    trainer_spec = field(2, b"\x18\x01\x98\x02\x01")
    normalizer_spec = field(3, field(1, b"identity") + b"\x20\x00")
    return (
        b"".join(field(1, entry) for entry in serialized)
        + trainer_spec
        + normalizer_spec
    )


@settings(deadline=None)
@given(
    st.sets(
        st.binary(min_size=1, max_size=4)
        | st.text("ab", min_size=1, max_size=5).map(str.encode)
    ),
    st.data(),
)
def test_trie_finds_all_key_occurrences(keys, data):
    key_to_id = {key: key_id for key_id, key in enumerate(sorted(keys))}
    text = b"".join(
        data.draw(
            st.lists(
                st.sampled_from([b"a", b"b", b"\0", b"\xff", *key_to_id]), max_size=12
            )
        )
    )
    matches = DoubleArrayTrie(key_to_id).prefixes(
        np.frombuffer(text, np.uint8), np.full(len(text), len(text))
    )
    actual = {
        (start, key_id)
        for starts, _, key_ids in matches
        for start, key_id in zip(starts, key_ids, strict=True)
    }
    assert actual == {
        (start, key_to_id[key])
        for key in keys
        for start in range(len(text))
        if text.startswith(key, start)
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=2, max_size=4), st.floats(-9, -1), max_size=12
    ),
    st.text("abé ", min_size=1, max_size=10),
)
def test_viterbi_finds_optimal_segmentation(scores, text):
    scores |= dict.fromkeys("abé▁", -4.0)

    def compute_best_score(suffix):
        candidates = (
            score + compute_best_score(suffix[len(piece) :])
            for piece, score in scores.items()
            if suffix.startswith(piece)
        )
        return max(candidates, default=0.0)

    pieces = dict(enumerate(scores.items()))
    escaped_text = f" {text}".replace(" ", "▁")
    segmentation = [
        pieces[piece_id]
        for piece_id in encode_text(UnigramModel(pieces, BYTE_IDS), text)
    ]
    assert "".join(piece for piece, _ in segmentation) == escaped_text
    assert sum(score for _, score in segmentation) == pytest.approx(
        compute_best_score(escaped_text)
    )


def test_ties_prefer_longer_last_piece_and_unknown_characters_use_byte_fallback():
    model = UnigramModel(
        dict(enumerate([("▁", -1.0), ("a", -1.0), ("aa", -2.0)])), BYTE_IDS
    )
    assert encode_text(model, "aaa é") == [0, 1, 2, 0, 100 + 0xC3, 100 + 0xA9]


def test_token_ids_match_sentencepiece(model_file, tmp_path):
    pieces, _ = read_pieces(model_file)
    assert sum(math.exp(score) for _, score in pieces.values()) == pytest.approx(1)
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(pieces.values()))
    model = UnigramModel(*read_pieces(f"{tmp_path}/unigram.model"))
    reference = SentencePieceProcessor(model_file=f"{tmp_path}/unigram.model")
    for text in (
        "Internationalisation isn't\tfree: 42 €.\n",
        "Größenwahn 漢字 🦆 ꙮ",
        " unbelievable tokenizers ",
    ):
        assert encode_text(model, text) == reference.encode(text)


def test_encode_decode_round_trip(spark, model_file):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 200_000),
                "é" * 40_000 + "🦆ab" * 20_000,
            ]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    encoded = encode_pieces(documents(spark, rows), model_file, verify=True).toArrow()
    assert encoded["round_trip"].to_pylist() == [True] * len(rows)
    decoded_df = decode_pieces(
        spark.createDataFrame(encoded).withColumnRenamed("round_trip", "text"),
        model_file,
    )
    assert Counter(collect_sorted_rows(decoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_skips_null_control_and_out_of_range_ids(spark, model_file):
    first_byte_id = 3
    rows = [
        (0, None),
        (1, []),
        (2, [1, None, first_byte_id + ord("a"), -7, 99_999, 2]),
        (3, [first_byte_id + 0xC3]),
    ]
    decoded_df = decode_pieces(
        frame(spark, "doc_id bigint, ids array<int>", rows), model_file
    )
    assert collect_sorted_rows(decoded_df) == [
        (0, ""),
        (1, ""),
        (2, "a"),
        (3, "\ufffd"),
    ]
