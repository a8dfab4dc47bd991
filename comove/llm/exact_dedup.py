"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Texts are compared after collapsing each run of ASCII whitespace to one space. Only hashes are shuffled for the
whole corpus. Texts are shuffled only for duplicate hashes, and duplicates are first combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comove.llm.corpus import (
    BitmapFilter,
    select_keyed_texts,
    number_duplicates,
    collapse_whitespace,
    texts,
    row_struct,
)
from comove.operators.joins import HotKeys, salted_join
from comove.workspace import materialize

ContentHash = Callable[[Column], Column]


def first_128_bits(text_sha256: Column) -> Column:
    return F.substring(text_sha256, 1, 32)


def find_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = first_128_bits
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Each duplicate group keeps exactly one row, the one with the smallest id, even if that id is repeated. Null and
    empty texts compare equal. Null ids sort last, so ``keep_id`` is null only if every id in the group is null.
    """
    rows = texts(docs)
    hashes, duplicate_hashes, id_filter = _find_duplicate_hashes(rows, content_hash)
    candidates = materialize(
        _with_content_hash(id_filter.passed(rows), content_hash), "possible-copies"
    )
    groups = candidates.groupBy("hash", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("size")
    )
    members = salted_join(
        candidates,
        groups,
        HotKeys(duplicate_hashes, "hash", counted=True),
        ["doc_id"],
        on=["content"],
    )

    numbered = number_duplicates(
        members.select(
            "doc_id", "keep_id", F.col("size").alias("group_size"), "text_sha256"
        )
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    verified = numbered.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )
    return verified.union(
        id_filter.stopped(hashes).select(
            "doc_id", "doc_id", F.lit(1), F.lit(True), "text_sha256"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = first_128_bits
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    rows = select_keyed_texts(docs, row_struct())
    _, _, id_filter = _find_duplicate_hashes(rows, content_hash)
    first_row = F.min_by(
        "row", F.struct(F.isnull("doc_id"), "doc_id", "version")
    ).alias("row")
    deduplicated = (
        _with_content_hash(id_filter.passed(rows), content_hash)
        .groupBy("hash", "content")
        .agg(first_row)
    )
    return (
        id_filter.stopped(rows)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _with_content_hash(rows: DataFrame, content_hash: ContentHash) -> DataFrame:
    normalised = rows.withColumn(
        "content", collapse_whitespace(F.col("text")).cast("binary")
    ).drop("text")
    hashed = normalised.withColumn("text_sha256", F.sha2("content", 256))
    return hashed.withColumn("hash", content_hash(F.col("text_sha256")))


def _find_duplicate_hashes(
    rows: DataFrame, content_hash: ContentHash
) -> tuple[DataFrame, DataFrame, BitmapFilter]:
    """Return per-row hashes, duplicate hashes with counts, and a filter that passes every row with a duplicate hash."""
    hashes = materialize(
        _with_content_hash(rows, content_hash).select("doc_id", "hash", "text_sha256"),
        "content-hashes",
    )
    duplicate_hashes = materialize(
        hashes.groupBy("hash").count().where(F.col("count") > 1), "repeated-hashes"
    )
    members = salted_join(
        hashes,
        duplicate_hashes,
        HotKeys(duplicate_hashes, "hash", counted=True),
        ["doc_id"],
        how="left_semi",
    )
    return (
        hashes,
        duplicate_hashes,
        BitmapFilter(
            materialize(members.select("doc_id"), "repeated-hash-ids"), "doc_id"
        ),
    )
