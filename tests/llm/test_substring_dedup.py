import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comove.llm import substring_dedup
from comove.llm.fm_index import FMIndex
from comove.llm.ragged import lengths_to_offsets
from comove.llm.substring_dedup import cut_repeated_spans, drop_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(rows, window):
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, words in sorted(tokenized, reverse=True):
        min_id_by_ngram |= {
            tuple(words[i : i + window]): doc_id for i in range(len(words) - window + 1)
        }
    results = []
    for doc_id, words in tokenized:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if min_id_by_ngram[tuple(words[i : i + window])] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        results.append(
            (
                doc_id,
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return sorted(results)


def dedup_with_index(spark, rows, window):
    deduped_rows = collect_sorted_rows(
        cut_repeated_spans(documents(spark, rows), window),
        "doc_id",
        "n_removed",
        "text",
    )
    return sorted(
        (doc_id, n_removed, split_words(text))
        for doc_id, n_removed, text in deduped_rows
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(-2, 3), st.text("abc", min_size=4, max_size=25)),
        min_size=1,
        max_size=7,
    ),
    st.integers(1, 4),
)
def test_fm_index_finds_maximal_matches_with_earlier_documents(sequences, min_length):
    doc_ids = np.array([doc_id for doc_id, _ in sequences])
    offsets = lengths_to_offsets([len(text) for _, text in sequences])
    symbols = np.array(
        [ord(letter) - ord("a") for _, text in sequences for letter in text]
    )
    expected = []
    for i, (query_id, text) in enumerate(sequences):
        spans = {
            (start, end)
            for start in range(len(text))
            for end in range(start + min_length, len(text) + 1)
            if any(
                text[start:end] in other_text
                for doc_id, other_text in sequences
                if doc_id < query_id
            )
        }
        maximal = [
            (start, end)
            for start, end in spans
            if not {(start - 1, end), (start, end + 1)} & spans
        ]
        expected += [
            (i, offsets[i] + start, offsets[i] + end) for start, end in sorted(maximal)
        ]
    matches = FMIndex(symbols, offsets, doc_ids).long_matches(
        symbols, offsets[:-1], offsets[1:], doc_ids, min_length
    )
    assert list(zip(*matches, strict=True)) == expected


def test_fm_index_is_smaller_than_source_text():
    text = generate_text(0, 60_000)
    _, symbols = np.unique(split_words(text), return_inverse=True)
    assert FMIndex(symbols, np.arange(0, 60_001, 60), np.arange(1000)).nbytes < len(
        text
    )


@pytest.mark.parametrize("crowd", [512, 3], ids=["whole passages", "crowded anchors"])
def test_substring_dedup_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "MAX_ANCHOR_PASSAGES", crowd)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 20_000)
    base_text = generate_text(1, 400)
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(seed, seed % 40)} {generate_text(3, 70)} {generate_text(-seed, seed % 7)}"
            for seed in range(100, 160)
        ),
        *(
            f"{generate_text(200 + copy, 30)} {generate_text(size, size)} own{copy}"
            for size in (49, 50, 51)
            for copy in (size, -size)
        ),
        *(apply_random_edits(base_text, seed, seed) for seed in range(8)),
        base_text.upper(),
        generate_text(4, 60) + " " + generate_text(4, 60),
        "ha " * 500,
        "ha " * 49,
        "ho " + "ha " * 50,
        long_text,
        long_text[-500:],
    ]
    rows = list(
        zip(
            (np.random.default_rng(0).permutation(len(texts)) - 9).tolist(),
            texts,
            strict=True,
        )
    )
    rows += [rows[20], (rows[21][0], base_text)]
    assert dedup_with_index(spark, rows, 50) == brute_force_substring_dedup(rows, 50)


def test_short_window_with_small_vocabulary_matches_brute_force(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10 + 3 * doc_id, vocabulary=3))
        for doc_id in range(30)
    ]
    assert dedup_with_index(spark, rows, 7) == brute_force_substring_dedup(rows, 7)


def test_removes_only_repeated_spans(spark):
    unchanged = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "a b c"),
        (None, "x y z"),
        (3, "x y z"),
        (4, None),
    ]
    docs_df = documents(
        spark, [*unchanged, (2, " keep\tthis\na  b\nc\n\nand this "), (5, "a b c")]
    )
    expected_df = documents(spark, [*unchanged, (2, " keep\tthis\nand this "), (5, "")])
    deduped_df = drop_repeated_spans(docs_df, window=3)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df)) == (
        docs_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_passage_matching_multiple_documents_yields_one_row():
    ids = [1, 2, 3]
    texts = [b"a b c x", b"y b c d", b"a b c d e"]
    shard = pa.record_batch(
        {
            "anchor": [0] * 3,
            "digest": ids,
            "doc_id": ids,
            "last_id": [1, 2, 9],
            "text": texts,
        }
    )
    assert pa.table(substring_dedup._search_shard(shard, window=3)).to_pylist() == [
        {
            "anchor": 0,
            "digest": 3,
            "first_id": 3,
            "first_start": 0,
            "first_end": 4,
            "later_start": 0,
            "later_end": 5,
        }
    ]
