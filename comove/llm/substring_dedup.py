"""Remove long passages that already appear in an earlier document, using a compressed FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content. Each window of
words has an *anchor* (minimizer), the minimum hash of its shorter word n-grams. Consecutive windows with the same
anchor form a *passage*. Identical windows have identical anchors, so a passage is sent only to its anchor's shard,
and is skipped if no other document has that anchor.

Each shard indexes its distinct passages and queries the index with them. The matching statistics against earlier
documents determine the intervals to remove.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.errors import SetupError
from comove.llm.batches import Columns, map_groups, map_slices, slice_batches
from comove.llm.corpus import (
    DOC_KEY,
    BitmapFilter,
    join_group_counts,
    select_keyed_texts,
    row_struct,
)
from comove.llm.fm_index import FMIndex
from comove.llm.ragged import parent_indices, find_run_offsets
from comove.llm.words import RollingHash, Words
from comove.operators.joins import HotKeys, salted_join
from comove.operators.partitioning import partition_by
from comove.workspace import materialize

WINDOW_WORDS = 50
SHARD_BYTES = 2 << 20
# An anchor with roughly this many distinct passages would skew its shard, so its windows are sharded individually.
MAX_ANCHOR_PASSAGES = 512

_OCCURRENCES_SCHEMA = (
    "anchor bigint, digest bigint, doc_id bigint, version bigint, start int, end int"
)
_PASSAGES_SCHEMA = (
    "anchor bigint, digest bigint, doc_id bigint, last_id bigint, text binary"
)
_MATCHES_SCHEMA = "anchor bigint, digest bigint, first_id bigint, first_start int, first_end int, later_start int, later_end int"


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find the word ``spans`` covered by windows of ``window`` words that also occur in a document with a lower ID.

    Returns one row per text with such spans, including ``doc_id``, ``version`` and their word count, ``n_removed``.
    Spans are sorted, disjoint, zero-based word ranges with an exclusive ``end``. Words are split on ASCII whitespace
    and compared without normalization. Duplicates within a text, or between rows with the same ID, are ignored.
    Rows with a null ID are excluded from both sides of the comparison.
    """
    if window < 1:
        raise SetupError("A window needs at least one word.")
    corpus = select_keyed_texts(docs).where(F.col("doc_id").isNotNull())
    list_passages = partial(
        _list_passages, window=window, anchor_words=max(1, window // 3)
    )
    all_occurrences = materialize(
        map_slices(
            corpus.withColumn("start", F.lit(0)), list_passages, _OCCURRENCES_SCHEMA
        ),
        "passages",
    )
    anchors = materialize(_find_shared_anchors(all_occurrences), "shared-anchors")
    occurrences = materialize(
        join_group_counts(all_occurrences, anchors, "anchor", DOC_KEY),
        "shared-passages",
    )
    if not anchors.where("is_crowded").isEmpty():
        skewed_passages = _with_text(occurrences.where("is_crowded"), corpus)
        windows = materialize(
            map_slices(
                skewed_passages,
                partial(_list_windows, window=window),
                _OCCURRENCES_SCHEMA,
            ),
            "crowded-windows",
        )
        occurrences = occurrences.where("NOT is_crowded").unionByName(
            windows.withColumn("is_crowded", F.lit(True))
        )

    passages = materialize(_deduplicate_passages(occurrences), "distinct-passages")
    passage_texts = map_slices(
        _with_text(passages.drop("count"), corpus), _extract_spans, _PASSAGES_SCHEMA
    )
    shards = partition_by(passage_texts, "anchor").sortWithinPartitions("anchor")
    matches = map_groups(
        shards,
        "anchor",
        partial(_search_shard, window=window),
        _MATCHES_SCHEMA,
        SHARD_BYTES,
    )

    hot_keys = HotKeys(passages, "digest", counted=True)
    hits = salted_join(occurrences, matches, hot_keys, DOC_KEY, on=["anchor"])
    start, end = (
        F.expr(f"start + if(doc_id = first_id, first_{bound}, later_{bound})")
        for bound in ("start", "end")
    )
    return materialize(
        _merge_intervals(hits.select(*DOC_KEY, start.alias("start"), end.alias("end"))),
        "repeated-spans",
    )


def cut_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_removed`` and the original ``row`` for each input row.

    Each word found by :func:`find_repeated_spans` is removed with its trailing whitespace; the rest is preserved.
    Nothing is removed from texts that are null, empty or shorter than a window. A text may have all its words removed.
    """
    spans = find_repeated_spans(docs, window)
    keyed_docs = select_keyed_texts(docs, row_struct())
    bitmap_filter = BitmapFilter(spans, "doc_id")
    deduped_text = F.arrow_udf(_remove_spans, "binary")("text", "spans").cast("string")
    deduped_docs = (
        bitmap_filter.passed(keyed_docs)
        .join(spans, DOC_KEY, "left")
        .withColumn("text", deduped_text)
    )
    all_docs = deduped_docs.unionByName(
        bitmap_filter.stopped(keyed_docs), allowMissingColumns=True
    )
    return all_docs.select(
        "doc_id", "text", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "row"
    )


def drop_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return all rows and columns of ``docs``, replacing the texts shortened by :func:`cut_repeated_spans`."""
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row.text"))
    return (
        cut_repeated_spans(docs, window)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _find_shared_anchors(occurrences: DataFrame) -> DataFrame:
    """Find anchors in multiple documents, flagging those with many distinct passages via 64-bit linear counting."""
    digest_bit = F.expr("shiftleft(1L, int(pmod(digest, 64)))")
    skew_threshold_bits = round(64 * (1 - math.exp(-MAX_ANCHOR_PASSAGES / 64)))
    anchors = occurrences.groupBy("anchor").agg(
        F.count("*").alias("count"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        (F.bit_count(F.bit_or(digest_bit)) >= skew_threshold_bits).alias("is_crowded"),
    )
    return anchors.where("is_shared").drop("is_shared")


def _deduplicate_passages(occurrences: DataFrame) -> DataFrame:
    """Keep the first occurrence of each passage, so that heavily duplicated text is indexed only once.

    An individually sharded window is its own anchor, so it cannot match and is dropped if only one document has it.
    """
    passages = occurrences.groupBy("anchor", "digest", "is_crowded").agg(
        F.min(F.struct(*DOC_KEY, "start", "end")).alias("first"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("count"),
    )
    may_match = ~F.col("is_crowded") | (F.col("first.doc_id") < F.col("last_id"))
    return passages.where(may_match).select(
        "anchor", "digest", "first.*", "last_id", "count"
    )


def _with_text(spans: DataFrame, corpus: DataFrame) -> DataFrame:
    """Join each ``text`` to an array of its ``spans``, so that it is shuffled and split into words only once."""
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct(*spans.columns)).alias("spans")
    )
    return (
        BitmapFilter(spans, "doc_id")
        .passed(corpus)
        .join(spans_by_doc, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("text", "spans")
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each text's intervals into disjoint spans, ignoring empty intervals."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = intervals.withColumn("is_new", F.col("start") > prev_max_end)
    numbered = numbered.withColumn("span", F.count_if("is_new").over(doc_window))
    spans = numbered.groupBy(*DOC_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans = spans.where(F.col("start") < F.col("end"))
    return spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_removed"),
    )


def _list_passages(batch: pa.RecordBatch, window: int, anchor_words: int) -> Columns:
    """Split texts into passages that cover every window. ``start`` is each text's word offset in its document."""
    words = Words(batch["text"])
    rolling_hash = RollingHash(words)
    ngrams_per_window = window - anchor_words + 1
    window_starts, offsets = words.windows(window)
    ngram_hashes = rolling_hash.of(
        np.arange(len(words.starts) - anchor_words + 1), anchor_words
    )
    anchors, text_indices = _sliding_minimum(ngram_hashes, ngrams_per_window)[
        window_starts
    ], parent_indices(offsets)

    # Repetitive text can keep the same anchor indefinitely, so split long runs.
    run_offsets = find_run_offsets(text_indices, anchors)
    first_windows = np.flatnonzero(
        (
            np.arange(len(window_starts))
            - np.repeat(run_offsets[:-1], np.diff(run_offsets))
        )
        % ngrams_per_window
        == 0
    )
    lengths, text_indices = (
        np.diff(first_windows, append=len(window_starts)) + window - 1,
        text_indices[first_windows],
    )
    starts = (
        window_starts[first_windows]
        - words.offsets[text_indices]
        + batch["start"].to_numpy()[text_indices]
    )
    return {
        "anchor": anchors[first_windows].view(np.int64),
        "digest": rolling_hash.of(window_starts[first_windows], lengths).view(np.int64),
        **{name: batch[name].take(text_indices) for name in DOC_KEY},
        "start": starts,
        "end": starts + lengths,
    }


def _list_windows(batch: pa.RecordBatch, window: int) -> Columns:
    """List the individual windows in each text's spans, using the hash of the whole window as its anchor."""
    return _list_passages(
        pa.record_batch(_extract_spans(batch)), window, anchor_words=window
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    spans = batch["spans"].flatten()
    base_offsets = np.repeat(
        words.offsets[:-1], pc.list_value_length(batch["spans"]).to_numpy()
    )
    starts, ends = (
        base_offsets + spans.field(bound).to_numpy() for bound in ("start", "end")
    )
    span_texts = [
        words.data[start:end]
        for start, end in zip(words.starts[starts], words.ends[ends - 1], strict=True)
    ]
    return {
        **{field.name: spans.field(field.name) for field in spans.type},
        "text": span_texts,
    }


def _search_shard(shard: pa.RecordBatch, window: int) -> Columns:
    """Query each passage once for its first document and once for all later documents, which share a result.

    Returns one row per matched passage. A passage is shorter than two windows, so all matches of a query overlap
    and form a single interval, which is empty if the query has no matches.
    """
    words = Words(shard["text"])
    symbols = words.numbered()
    first_ids = shard["doc_id"].to_numpy()
    last_ids = shard["last_id"].to_numpy()
    index = FMIndex(symbols, words.offsets, first_ids)

    shared_passages = np.flatnonzero(first_ids < last_ids)
    query_passages = np.append(np.arange(len(shard)), shared_passages)
    query_doc_ids = np.append(first_ids, first_ids[shared_passages] + 1)
    query_starts = words.offsets[query_passages]
    query_indices, starts, ends = index.long_matches(
        symbols, query_starts, words.offsets[query_passages + 1], query_doc_ids, window
    )

    matched_passages, row_indices = np.unique(
        query_passages[query_indices], return_inverse=True
    )
    interval_indices = ((query_indices >= len(shard)).astype(int), row_indices)
    min_starts = np.full((2, len(matched_passages)), 2 * window)
    max_ends = np.zeros((2, len(matched_passages)), int)
    np.minimum.at(min_starts, interval_indices, starts - query_starts[query_indices])
    np.maximum.at(max_ends, interval_indices, ends - query_starts[query_indices])
    return {
        **{name: shard[name].take(matched_passages) for name in ("anchor", "digest")},
        "first_id": first_ids[matched_passages],
        **dict(
            zip(
                ("first_start", "later_start"),
                np.minimum(min_starts, max_ends),
                strict=True,
            )
        ),
        **dict(zip(("first_end", "later_end"), max_ends, strict=True)),
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    deduped_texts = []
    for batch in slice_batches([pa.record_batch({"text": texts, "spans": spans})]):
        words = Words(batch["text"])
        for row_idx, row_spans in enumerate(batch["spans"].to_pylist()):
            start, end = words.text_offsets[row_idx : row_idx + 2]
            word_boundaries = np.append(
                words.starts[words.offsets[row_idx] : words.offsets[row_idx + 1]], end
            )
            split_points = [
                start,
                *(
                    word_boundaries[span[bound]]
                    for span in row_spans or ()
                    for bound in ("start", "end")
                ),
                end,
            ]
            deduped_texts.append(
                b"".join(
                    words.data[split_points[i] : split_points[i + 1]]
                    for i in range(0, len(split_points), 2)
                )
            )
    return pa.array(deduped_texts, pa.binary())
