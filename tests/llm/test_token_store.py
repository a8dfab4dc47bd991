import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from comove.errors import SetupError
from comove.llm import elias_fano
from comove.llm.token_ids import TextEncoder, WordCache, get_vocabulary_path
from comove.llm.token_store import TokenFile, read_token_store, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    unpack_token_ids,
)

FRAGMENTS = [
    *"aZ1.,!'\"#*<|)é€İΣ\u0301\u0338 \n\t\r\x0b\x1c\x00\u0085\u00a0\u1680\u180e\u2003\u2028\u205f\u3000",
    *("'s", "'ll", "  ", "word", "<|endoftext|>"),
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(request.param))
    return TextEncoder(tokenizer.to_str()), tokenizer


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_encodes_full_text_when_model_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"s": 2, " ": 3, "s ": 4}, [("s", " ")]))
    assert TextEncoder(tokenizer.to_str()).encode(pa.array(["s s"]))[0].tolist() == [
        4,
        2,
        1,
    ]


def test_full_word_cache_returns_correct_ids():
    cache = WordCache(lambda words: [list(word) for word in words], slots=4)
    for seed in (0, 0, 1):
        data = generate_text(seed, 50, vocabulary=20).encode()
        ids, _ = cache.encode(
            data, np.array([0, len(data)]), np.frombuffer(data, np.uint8) == ord(" ")
        )
        assert ids.tolist() == list(data)


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9)).map(sorted))
@example([-(2**63), 2**63 - 1])
@example([0] * 600 + [10**6] * 600)
def test_elias_fano_supports_random_access(values):
    encoded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
    assert encoded.take(np.arange(len(encoded))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 50_000))
    encoded = elias_fano.encode(boundaries)
    assert 8 * len(encoded) / len(boundaries) < 2.2 + math.log2(1000)
    assert (elias_fano.EliasFano(encoded).take(np.arange(50_000)) == boundaries).all()


def test_token_store_round_trips_in_doc_id_order(spark, tmp_path):
    tokenizer_file = get_vocabulary_path("word_bpe_49k.json")
    path = f"{tmp_path}/a store"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *(generate_text(seed, seed) for seed in range(90)),
    ]
    rows = [
        (-(2**62), "first"),
        *enumerate(texts),
        (500, "twice"),
        (500, "twice"),
        (None, "last"),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest = write_token_store(
            documents(spark, rows), path, tokenizer_file, file_tokens=500
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(manifest) > len({file.task for file in manifest}) > 1

    # Simulate an orphaned partial file left by a failed task.
    (tmp_path / "a store/tokens/00000-0000-lost.bin").write_bytes(b"half a file")
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded_docs[:-1]), initial=0)
    all_rows = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, encoded_docs, strict=True)
    ]
    for id_range, expected in (
        (None, all_rows),
        ((20, 40), all_rows[21:42]),
        ((200, 300), []),
    ):
        stored = read_token_store(spark, path, id_range).orderBy("start").collect()
        assert [(*row[:3], unpack_token_ids(row.ids)) for row in stored] == expected

    with pytest.raises(SetupError, match="not empty"):
        write_token_store(documents(spark, rows), path, tokenizer_file)


def test_rejects_truncated_token_file():
    with pytest.raises(ValueError, match="cut off"):
        TokenFile(pa.BufferReader(bytes(100)))
