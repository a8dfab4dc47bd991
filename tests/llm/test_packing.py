import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from comove.llm.bm25 import K1, B, InvertedIndex, count_terms
from comove.llm.packing import (
    SEQUENCES_PER_SHARD,
    PackingRules,
    assemble_sequences,
    greedy_order,
    pack_by_retrieval,
)
from comove.llm.token_ids import get_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    unpack_token_ids,
    split_words,
)
from tests.support import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_vocabulary_path("byte_bpe_50k.json")


def build_inverted_index(texts):
    return InvertedIndex(*count_terms(pa.array(texts)))


def test_scores_match_bm25_formula():
    texts = ["", *(generate_text(seed, 5 + seed, vocabulary=60) for seed in range(20))]
    term_freqs = [Counter(split_words(text)) for text in texts]
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(texts)

    def score_term(term, tf):
        doc_freq = sum(term in doc_terms for doc_terms in term_freqs)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * (K1 + 1)
            / (tf[term] + K1 * (1 - B + B * tf.total() / avg_doc_length))
        )

    expected = [
        sum(score_term(term, tf) for term in term_freqs[-1]) for tf in term_freqs[:-1]
    ]
    assert build_inverted_index(texts).scores(len(texts) - 1)[:-1] == pytest.approx(
        expected, rel=1e-5
    )


def test_greedy_order_picks_top_unused_neighbours_and_seeds_next_sequence_with_overflow():
    texts = [
        "Red, green, blue.",
        "alone",
        "blue sky",
        "red green",
        "sky high",
        "apart",
        "",
    ]
    lengths = [4, 1, 4, 4, 1, 1, 1]
    rules = PackingRules(sequence_tokens=10)
    assert greedy_order(build_inverted_index(texts), lengths, 0, rules) == [
        0,
        3,
        2,
        4,
        1,
        5,
        6,
    ]


def test_query_uses_all_seed_document_terms():
    frequent_terms, infrequent_terms = (
        " ".join(f"{prefix}{i}" for i in range(n_terms))
        for prefix, n_terms in (("heavy", 32), ("light", 90))
    )
    texts = [
        f"{frequent_terms} {frequent_terms} {infrequent_terms}",
        frequent_terms,
        infrequent_terms,
        *["apart"] * 20,
    ]
    assert greedy_order(
        build_inverted_index(texts), [1] * len(texts), 0, PackingRules()
    )[:3] == [0, 2, 1]


def test_finds_neighbours_across_shard_of_long_documents(spark, tokenizer_file):
    long_text = generate_text(0, 200_000)
    rows = [
        (0, "red green blue"),
        *((doc_id, long_text) for doc_id in range(1, 13)),
        (13, "red green"),
    ]
    first_sequence_df = pack_by_retrieval(documents(spark, rows), tokenizer_file).where(
        "sequence_id = 0"
    )
    assert [
        doc_id
        for _, doc_id in sorted(first_sequence_df.select("offset", "doc_id").collect())
    ] == [0, 13, 1]


def test_each_token_is_packed_once_and_only_last_sequence_per_shard_is_partial(
    spark, tokenizer_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 200_000),
        *(generate_text(seed, seed) for seed in range(150)),
    ]
    rows = [
        (i, text, None if i % 5 else "en", "hot" if i % 3 else str(i))
        for i, text in enumerate(texts)
    ]
    rows += [rows[20], (None, "no id", None, None)]
    rules = PackingRules(sequence_tokens=256, shard_docs=50, spill_bytes=9000)
    packed_df = pack_by_retrieval(documents(spark, rows), tokenizer_file, rules)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    sequence_lengths, rebuilt_docs = Counter(), []
    for piece in pieces:
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.offset, piece.start) == (
            sequence_lengths[piece.sequence_id],
            len(rebuilt_docs[-1][2]),
        )
        assert piece.length == len(unpack_token_ids(piece.ids)) > 0
        sequence_lengths[piece.sequence_id] += piece.length
        rebuilt_docs[-1][2].extend(unpack_token_ids(piece.ids))
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected_tokens = [
        (row[0], (*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1))
        for row in rows
    ]
    assert Counter(
        (doc_id, n_tokens, tuple(token_ids))
        for doc_id, n_tokens, token_ids in rebuilt_docs
    ) == Counter((k, len(v), v) for k, v in expected_tokens)
    assert (
        len({sequence_id // SEQUENCES_PER_SHARD for sequence_id in sequence_lengths})
        == 4
    )
    assert all(
        n_tokens == 256 or (n_tokens < 256 and sequence_id + 1 not in sequence_lengths)
        for sequence_id, n_tokens in sequence_lengths.items()
    )

    repacked_df = pack_by_retrieval(
        documents(spark, rows[::-1]).coalesce(1), tokenizer_file, rules
    )
    assert collect_sorted_rows(repacked_df.drop("ids")) == collect_sorted_rows(
        packed_df.drop("ids")
    )


def test_sequences_group_documents_by_topic(spark, tokenizer_file):
    def generate_topic_text(doc_id):
        return " ".join(
            f"{word}{'abcdef'[doc_id % 6]}"
            for word in split_words(generate_text(doc_id, 20, vocabulary=40))
        )

    docs = documents(
        spark, [(doc_id, generate_topic_text(doc_id)) for doc_id in range(300)]
    )
    topics_by_sequence = defaultdict(set)
    for piece in pack_by_retrieval(
        docs, tokenizer_file, PackingRules(sequence_tokens=256)
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 6)
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) > 0.85 * len(
        topics_by_sequence
    )


def test_pieces_are_assembled_in_order_and_padded_to_sequence_length(spark):
    piece_specs = [
        (0, 3, 7, [70_000]),
        (0, 0, 9, [5, 6, 1]),
        (1, 1, None, [1]),
        (1, 0, 7, [1]),
    ]
    rows = [
        (*metadata, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for *metadata, token_ids in piece_specs
    ]
    pieces_df = frame(
        spark,
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
        rows,
    )
    sequences = collect_sorted_rows(
        assemble_sequences(
            pieces_df.repartition(3), PackingRules(sequence_tokens=4), pad_id=300
        )
    )
    assert [
        (n_tokens, unpack_token_ids(packed_ids), list(doc_ids), list(offsets))
        for _, n_tokens, packed_ids, doc_ids, offsets in sequences
    ] == [
        (4, [5, 6, 1, 70_000], [9, 7], [0, 3]),
        (2, [1, 1, 300, 300], [7, None], [0, 1]),
    ]
    assert assemble_sequences(pieces_df.limit(0)).collect() == []
