"""Detect license notices by diagonal voting, as used in sequence alignment search.

Each document's word n-grams are joined to the template n-grams on their rolling hash. Each hit votes for its
diagonal (text position minus template position), so a verbatim copy lies on a single diagonal. Insertions and
deletions shift the diagonal slightly, so nearby diagonals are merged into bands. Spans with enough votes are then
verified by aligning their actual words with the template.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comove.errors import SetupError
from comove.llm.batches import Columns, to_list_array, map_slices
from comove.llm.corpus import (
    DOC_KEY,
    MAX_BROADCAST_BYTES,
    BitmapFilter,
    select_keyed_texts,
)
from comove.llm.license_templates import TEMPLATES, Template
from comove.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges
from comove.llm.words import NOT_ALPHANUMERIC, RollingHash, Words
from comove.workspace import materialize

_MATCHES_SCHEMA = (
    "doc_id bigint, n_words bigint, "
    "matches array<struct<label: string, is_name: boolean, start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class ScanRules:
    """Templates and match thresholds for a license scan.

    A template allows a drift of one diagonal per ``words_per_drift`` words; shorter templates must match exactly.
    Otherwise a span must match a ``min_votes`` fraction of the template's n-grams and ``min_score`` of its words.
    """

    templates: Sequence[Template] = TEMPLATES
    gram_words: int = 3
    words_per_drift: int = 8
    min_votes: float = 0.3
    min_score: float = 0.8


def scan_licenses(docs: DataFrame, rules: ScanRules = ScanRules()) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all verified ``matches``, sorted by start, for each input row.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Each match has its template's
    ``label`` and ``is_name``, a word range from ``start`` to ``end`` (exclusive), and a ``score``: the fraction of
    template words found in order. Matches of different templates may overlap. Null and empty texts have no matches.
    Duplicate rows and rows with a null id each get the matches for their own text.
    """
    corpus = select_keyed_texts(docs)
    spans = materialize(
        _find_candidate_spans(_collect_diagonal_hits(corpus, rules), rules),
        "license-spans",
    )
    id_filter = BitmapFilter(spans, "doc_id")
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"found_{name}")) for name in DOC_KEY
    ]
    renamed_spans = spans.withColumnsRenamed(
        {name: f"found_{name}" for name in DOC_KEY}
    )
    candidates = id_filter.passed(corpus).join(renamed_spans, join_condition, "left")
    all_docs = candidates.unionByName(
        id_filter.stopped(corpus), allowMissingColumns=True
    )
    return map_slices(
        all_docs.select("doc_id", "text", "spans"),
        partial(_verify_candidates, rules=rules),
        _MATCHES_SCHEMA,
    )


def _build_template_ngrams(
    spark: SparkSession, rules: ScanRules
) -> tuple[DataFrame, list[int]]:
    """Return all template n-grams and their distinct sizes in words. A template shorter than n yields one n-gram."""
    words = _words(
        pa.array([template.text for template in rules.templates], pa.string())
    )
    if not len(words.counts) or not words.counts.all():
        raise SetupError(
            "A license scan needs templates, and each of them needs a word."
        )
    sizes = np.minimum(words.counts, rules.gram_words)
    ngram_counts = words.counts - sizes + 1
    starts = concat_ranges(words.offsets[:-1], ngram_counts)
    template_ids = parent_indices(lengths_to_offsets(ngram_counts))
    table = pa.table(
        {
            "gram": RollingHash(words).of(starts, sizes[template_ids]).view(np.int64),
            "template": template_ids,
            "place": starts - words.offsets[template_ids],
            "n_grams": ngram_counts[template_ids],
            "length": words.counts[template_ids],
        }
    )
    ngrams = spark.createDataFrame(table)
    return (
        F.broadcast(ngrams) if table.nbytes <= MAX_BROADCAST_BYTES else ngrams
    ), np.unique(sizes).tolist()


def _collect_diagonal_hits(corpus: DataFrame, rules: ScanRules) -> DataFrame:
    """Collect the matched template positions for each document and diagonal. Only hits are shuffled."""
    template_ngrams, sizes = _build_template_ngrams(corpus.sparkSession, rules)
    hashed = map_slices(
        corpus,
        partial(_hash_ngrams, sizes=sizes),
        "doc_id bigint, version bigint, grams array<bigint>",
    )
    hits = hashed.select(*DOC_KEY, F.posexplode("grams").alias("slot", "gram")).join(
        template_ngrams, "gram"
    )
    diagonal = (F.floor(F.col("slot") / len(sizes)) - F.col("place")).alias("diagonal")
    return hits.groupBy(*DOC_KEY, "template", "n_grams", "length", diagonal).agg(
        F.collect_set("place").alias("places")
    )


def _find_candidate_spans(diagonal_hits: DataFrame, rules: ScanRules) -> DataFrame:
    max_drift = F.floor(F.col("length") / rules.words_per_drift)
    diagonal_window = Window.partitionBy(*DOC_KEY, "template").orderBy("diagonal")
    is_new_band = (
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_drift
    )
    flagged = diagonal_hits.repartition(*DOC_KEY).withColumn("is_apart", is_new_band)
    bands = flagged.withColumn("band", F.count_if("is_apart").over(diagonal_window))
    merged = bands.groupBy(*DOC_KEY, "template", "n_grams", "length", "band").agg(
        F.sum(F.size("places")).alias("votes"),
        F.min("diagonal").alias("lowest"),
        F.max("diagonal").alias("highest"),
    )
    span = F.struct(
        F.greatest(F.col("lowest") - max_drift, F.lit(0)).alias("start"),
        (F.col("highest") + F.col("length") + max_drift).alias("end"),
        "template",
    )
    candidates = merged.where(
        F.col("votes")
        >= F.col("n_grams") * F.when(max_drift > 0, rules.min_votes).otherwise(1)
    )
    return candidates.groupBy(*DOC_KEY).agg(F.collect_list(span).alias("spans"))


def _words(texts: pa.Array) -> Words:
    return Words(texts, NOT_ALPHANUMERIC, lower=True)


def _get_span_words(
    words: Words, text_index: int, start: int = 0, end: int | None = None
) -> list[bytes]:
    word_indices = range(words.offsets[text_index], words.offsets[text_index + 1])[
        start:end
    ]
    return [words.data[words.starts[i] : words.ends[i]] for i in word_indices]


def _hash_ngrams(batch: pa.RecordBatch, sizes: list[int]) -> Columns:
    """Hash the n-gram of each size starting at each word, using 0 where it would run past the end of the text."""
    words = _words(batch["text"])
    hasher = RollingHash(words)
    hashes = np.zeros((len(words.starts), len(sizes)), np.int64)
    for column, size in enumerate(sizes):
        starts, _ = words.windows(size)
        hashes[starts, column] = hasher.of(starts, size).view(np.int64)
    return {"grams": to_list_array(hashes.ravel(), words.offsets * len(sizes))}


def _verify_candidates(batch: pa.RecordBatch, rules: ScanRules) -> Columns:
    words = _words(batch["text"])
    all_template_words = _words(
        pa.array([template.text for template in rules.templates])
    )
    matches_per_doc = []
    for text_index, spans in enumerate(batch["spans"].to_pylist()):
        matches = []
        for span in spans or ():
            template, template_words = rules.templates[
                span["template"]
            ], _get_span_words(all_template_words, span["template"])
            span_words = _get_span_words(words, text_index, span["start"], span["end"])
            *blocks, _ = SequenceMatcher(
                None, span_words, template_words, autojunk=False
            ).get_matching_blocks()
            score = sum(block.size for block in blocks) / len(template_words)
            if blocks and score >= (
                rules.min_score if len(template_words) >= rules.words_per_drift else 1
            ):
                start = span["start"] + blocks[0].a
                end = span["start"] + blocks[-1].a + blocks[-1].size
                matches.append((template.label, template.is_name, start, end, score))
        matches_per_doc.append(sorted(matches, key=lambda match: (match[2:], match[0])))
    return {"n_words": words.counts, "matches": matches_per_doc}
