from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from comove.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    first_128_bits,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

LONG_TEXT = generate_text(0, 300_000)
ROWS = [
    (7, "a b"),
    (3, "a \t\nb"),
    (3, "a \t\nb"),
    (None, "a b"),
    (4, " a b"),
    (5, "A b"),
    (5, "a\u00a0b"),
    (8, None),
    (9, ""),
    (None, "alone"),
    (-1, LONG_TEXT),
    (10, LONG_TEXT.replace("\n", "  ")),
    (11, f"{LONG_TEXT}."),
]

hashes = pytest.mark.parametrize(
    "content_hash", [first_128_bits, lambda _: F.lit("0")], ids=["real", "colliding"]
)


@hashes
def test_groups_by_content_despite_hash_collisions(spark, content_hash):
    result_df = find_exact_duplicates(documents(spark, ROWS), content_hash)
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, None, 1, True),
        (None, 3, 4, False),
        (-1, -1, 2, True),
        (3, 3, 4, False),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (5, 5, 1, True),
        (7, 3, 4, False),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, -1, 2, False),
        (11, 11, 1, True),
    ]
    digests = dict(collect_sorted_rows(result_df, "doc_id", "text_sha256"))
    assert [digests[7], digests[4], digests[8]] == [
        sha256(text).hexdigest() for text in (b"a b", b" a b", b"")
    ]


@hashes
def test_retained_rows_are_unchanged(spark, content_hash):
    expected_df = documents(spark, [ROWS[i] for i in (1, 4, 5, 6, 7, 9, 10, 12)])
    deduped_df = drop_exact_duplicates(documents(spark, ROWS), content_hash)
    assert (deduped_df.columns, collect_sorted_rows(deduped_df)) == (
        expected_df.columns,
        collect_sorted_rows(expected_df),
    )


def test_hot_key_group_size_includes_all_rows(spark):
    docs = documents(
        spark,
        [(doc_id, "same" if doc_id % 3 == 1 else str(doc_id)) for doc_id in range(900)],
    )
    duplicates = collect_sorted_rows(
        find_exact_duplicates(docs).where("group_size > 1"),
        "keep_id",
        "group_size",
        "kept",
    )
    assert duplicates == [(1, 300, False)] * 299 + [(1, 300, True)]
