import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comove.llm import corpus
from comove.llm.corpus import SIEVE_BITS, BitmapFilter, join_lookup, collapse_whitespace
from comove.llm.ragged import chunks, segment_sums
from comove.llm.words import RollingHash, Words
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import frame, collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é\u00a0 \n\t", max_size=30), max_size=6))
def test_words_and_hashes_match_reference_split(texts):
    texts = [*texts, *filter(None, EDGE_CASE_TEXTS)]
    words = Words(pa.array(["ignored", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for word_ids in (words.hashes(), words.numbered()):
        assert (
            len(set(word_ids))
            == len(set(expected))
            == len(set(zip(word_ids, expected, strict=True)))
        )

    window_starts, _ = words.windows(2)
    bigrams = [tuple(expected[start : start + 2]) for start in window_starts]
    hashes = RollingHash(words).of(window_starts, 2)
    assert (
        len(set(hashes))
        == len(set(bigrams))
        == len(set(zip(hashes, bigrams, strict=True)))
    )


def test_ragged_helpers_handle_empty_segments_and_oversized_elements():
    assert segment_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert list(chunks(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_collapse_whitespace_does_not_trim_or_replace_nbsp(spark):
    df = frame(spark, "text string", [("\ta  b \r\nc d\x0be\u00a0 ",)])
    assert collect_sorted_rows(df.select(collapse_whitespace(F.col("text")))) == [
        (" a b c d e\u00a0 ",)
    ]


def test_bitmap_filter_splits_rows_without_false_negatives(spark):
    members = [None, -1, 5, 63, 2**63 - 1, -(2**63)]
    bitmap_filter = BitmapFilter(frame(spark, "x bigint", [(x,) for x in members]), "x")
    df = frame(spark, "x bigint", [(x,) for x in (*members, 5 + SIEVE_BITS, 4, 64)])
    assert {x for (x,) in collect_sorted_rows(bitmap_filter.passed(df))} == {
        *members,
        5 + SIEVE_BITS,
    }
    assert collect_sorted_rows(bitmap_filter.stopped(df)) == [(4,), (64,)]


def test_join_lookup_above_broadcast_threshold_matches_broadcast_join(
    spark, monkeypatch
):
    df = frame(
        spark, "id int, name string", [(i, "hot" if i else "cold") for i in range(99)]
    )
    lookup_df = frame(spark, "name string, x int", [("hot", 1)])
    broadcast_rows = collect_sorted_rows(
        join_lookup(df, lookup_df, "name", ["id"], F.lit(8)), "id", "x"
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 7)
    assert (
        collect_sorted_rows(
            join_lookup(df, lookup_df, "name", ["id"], F.lit(8)), "id", "x"
        )
        == broadcast_rows
    )
    assert broadcast_rows[:2] == [(0, None), (1, 1)]
